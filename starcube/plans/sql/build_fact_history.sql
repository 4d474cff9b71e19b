-- Fact rows with the span of time in which each was known, across registry exports.
WITH lake_tagged AS (
    SELECT *, CASE WHEN regexp_full_match(starttime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(starttime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS start_ts, CASE WHEN regexp_full_match(endtime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(endtime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS end_ts
    FROM metadatalake
),
lake AS (
    SELECT filename, station, network, start_ts, end_ts, npts, delta, sampling_rate, calib, received_at
    FROM lake_tagged
    WHERE (starttime IS NULL OR start_ts IS NOT NULL) AND (endtime IS NULL OR end_ts IS NOT NULL)
),
registry AS (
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
),
updates AS (
    SELECT station, network, network_name,
           CASE WHEN lat_raw IS NOT NULL AND lat_raw <> '???' AND regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(lat_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS latitude,
           CASE WHEN long_raw IS NOT NULL AND long_raw <> '???' AND regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(long_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS longitude,
           CASE WHEN alt_raw IS NOT NULL AND alt_raw <> '???' AND regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(alt_raw, '^([^,]*),', '\1.') AS DOUBLE) END AS altitude,
           place, state, sensor, sensor_type, sensor_serial, das, das_serial,
           CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END AS valid_from,
           CASE WHEN regexp_full_match(CAST(to_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(to_raw AS VARCHAR), '%Y%m%d') AS DATE) END AS valid_to,
           active, exported_at
    FROM provider_updates
    WHERE (lat_raw IS NULL OR lat_raw = '???' OR regexp_full_match(regexp_replace(lat_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (long_raw IS NULL OR long_raw = '???' OR regexp_full_match(regexp_replace(long_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AND (alt_raw IS NULL OR alt_raw = '???' OR regexp_full_match(regexp_replace(alt_raw, '^([^,]*),', '\1.'), '[+-]?(\d+(\.\d*)?|\.\d+)'))
      AND (from_raw IS NULL OR CASE WHEN regexp_full_match(CAST(from_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(from_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL) AND (to_raw IS NULL OR CASE WHEN regexp_full_match(CAST(to_raw AS VARCHAR), '\d{8}') THEN CAST(try_strptime(CAST(to_raw AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL)
),
delivered AS (
    SELECT DISTINCT *, NULL::TIMESTAMPTZ AS recorded_from FROM registry
    UNION ALL
    SELECT DISTINCT * EXCLUDE (exported_at), exported_at::TIMESTAMPTZ FROM updates
),
periods AS (
    SELECT d, station, network, valid_from, recorded_from, CAST(d AS VARCHAR) AS content
    FROM (SELECT station, network, valid_from, recorded_from, {'network_name': network_name, 'latitude': latitude,
                 'longitude': longitude, 'altitude': altitude, 'place': place, 'state': state, 'sensor': sensor,
                 'sensor_type': sensor_type, 'sensor_serial': sensor_serial, 'das': das, 'das_serial': das_serial,
                 'valid_to': valid_to, 'active': active} AS d
          FROM delivered)
    WHERE station IS NOT NULL AND network IS NOT NULL AND valid_from IS NOT NULL
),
sets AS (
    SELECT station, network, valid_from, recorded_from, list(d ORDER BY content) AS members, list(content ORDER BY content) AS contents
    FROM periods GROUP BY ALL
),
versions AS (
    SELECT *, lead(recorded_from) OVER (PARTITION BY station, network, valid_from ORDER BY recorded_from NULLS FIRST) AS recorded_to
    FROM (SELECT * FROM sets QUALIFY contents IS DISTINCT FROM lag(contents) OVER (
              PARTITION BY station, network, valid_from ORDER BY recorded_from NULLS FIRST))
),
history AS (
    SELECT station, network, d.network_name, d.latitude, d.longitude, d.altitude, d.place, d.state, d.sensor, d.sensor_type,
           d.sensor_serial, d.das, d.das_serial, valid_from, d.valid_to, d.active, recorded_from, recorded_to
    FROM (SELECT *, unnest(members) AS d FROM versions)
),
usable AS (
    SELECT * FROM history
    WHERE valid_to IS NOT NULL OR (active IS NOT NULL AND active <> 'Não')
),
pairs AS (
    SELECT l.*, r.station AS r_station, r.network AS r_network, r.network_name, r.latitude, r.longitude, r.altitude,
           r.sensor, r.sensor_serial, r.valid_from, r.valid_to, r.active,
           greatest(l.received_at::TIMESTAMPTZ, r.recorded_from) AS known_from, r.recorded_to AS known_to
    FROM lake l JOIN usable r
      ON l.station = r.station AND l.network = r.network
     AND CAST(l.start_ts AS DATE) >= r.valid_from
     AND (CAST(l.start_ts AS DATE) <= r.valid_to OR r.active = 'Sim')
),
fact AS (
    SELECT *, CAST(npts * 32 AS INTEGER) AS size FROM pairs WHERE (npts IS NULL OR npts * 32 <= 2147483647) AND (known_to IS NULL OR known_to > known_from)
)
SELECT CASE WHEN length(CASE WHEN start_ts IS NULL THEN '' ELSE strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(start_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(start_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN start_ts IS NULL THEN '' ELSE strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(start_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(start_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS start_time_key,
           CASE WHEN length(CASE WHEN end_ts IS NULL THEN '' ELSE strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(end_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(end_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN end_ts IS NULL THEN '' ELSE strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(end_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(end_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS end_time_key,
           CASE WHEN length(coalesce(strftime(CAST(start_ts AS DATE), '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(CAST(start_ts AS DATE), '%Y-%m-%d'), ''))) END AS start_date_key,
           CASE WHEN length(coalesce(strftime(CAST(end_ts AS DATE), '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(CAST(end_ts AS DATE), '%Y-%m-%d'), ''))) END AS end_date_key,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END)) END AS provider_key,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 OR length(coalesce(strftime(valid_from, '%Y-%m-%d'), '')) > 0 OR length(coalesce(strftime(valid_to, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) || '|' || (coalesce(strftime(valid_from, '%Y-%m-%d'), '')) || '|' || (coalesce(strftime(valid_to, '%Y-%m-%d'), ''))) END AS configuration_key, size, npts, delta, sampling_rate, calib AS calibration, filename AS object_id, known_from, known_to FROM fact
