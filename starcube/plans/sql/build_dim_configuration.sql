-- Distinct equipment periods with configuration and provider keys.
WITH registry AS (
    SELECT station, network, network_name,
           CASE WHEN lat_raw IS NOT NULL AND lat_raw <> '???' AND regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(lat_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS latitude,
           CASE WHEN long_raw IS NOT NULL AND long_raw <> '???' AND regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(long_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS longitude,
           CASE WHEN alt_raw IS NOT NULL AND alt_raw <> '???' AND regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(alt_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS altitude,
           place, state, sensor, sensor_type, sensor_serial, das, das_serial,
           CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END AS valid_from,
           CASE WHEN regexp_full_match(CAST(to_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(to_raw AS VARCHAR), '%Y%m%d') AS DATE) END AS valid_to,
           active
    FROM data_provider
    WHERE (lat_raw IS NULL OR lat_raw = '???' OR regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (long_raw IS NULL OR long_raw = '???' OR regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (alt_raw IS NULL OR alt_raw = '???' OR regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)'))
      AND (from_raw IS NULL OR CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL) AND (to_raw IS NULL OR CASE WHEN regexp_full_match(CAST(to_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(to_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL)
)
SELECT station, network_name, sensor, sensor_type, sensor_serial, das, das_serial, valid_from, valid_to, active,
       CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 OR length(coalesce(strftime(valid_from, '%Y-%m-%d'), '')) > 0 OR length(coalesce(strftime(valid_to, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) || '|' || (coalesce(strftime(valid_from, '%Y-%m-%d'), '')) || '|' || (coalesce(strftime(valid_to, '%Y-%m-%d'), ''))) END AS configuration_key,
       CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END)) END AS provider_key
FROM (SELECT DISTINCT station, network_name, sensor, sensor_type, sensor_serial, das, das_serial, valid_from, valid_to,
                      active, latitude, longitude, altitude FROM registry)
