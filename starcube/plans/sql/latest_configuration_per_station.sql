-- The most recent usable equipment period of each station and network.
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
),
usable AS (
    SELECT * FROM registry
    WHERE valid_to IS NOT NULL OR (active IS NOT NULL AND active <> 'Não')
)
SELECT station, network, sensor, sensor_serial, das, das_serial, valid_from, valid_to, active
FROM usable
WHERE station IS NOT NULL AND network IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, network
                           ORDER BY valid_from DESC, valid_to IS NULL DESC, valid_to DESC,
                                    sensor ASC NULLS FIRST, sensor_serial ASC NULLS FIRST,
                                    das ASC NULLS FIRST, das_serial ASC NULLS FIRST) = 1
