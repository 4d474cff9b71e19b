-- For each file, the usable period that most recently started on or before its UTC start date.
WITH lake_tagged AS (
    SELECT *, CASE WHEN regexp_full_match(starttime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(starttime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS start_ts, CASE WHEN regexp_full_match(endtime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(endtime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS end_ts
    FROM metadatalake
),
lake AS (
    SELECT filename, station, network, start_ts, end_ts, npts, delta, sampling_rate, calib, received_at
    FROM lake_tagged
    WHERE (starttime IS NULL OR start_ts IS NOT NULL) AND (endtime IS NULL OR end_ts IS NOT NULL)
),
current AS (
    SELECT DISTINCT * FROM lake QUALIFY received_at = max(received_at) OVER (PARTITION BY filename)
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
usable AS (
    SELECT * FROM registry
    WHERE valid_to IS NOT NULL OR (active IS NOT NULL AND active <> 'Não')
),
best AS (
    SELECT * FROM usable WHERE station IS NOT NULL AND network IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, network, valid_from
        ORDER BY valid_to IS NULL DESC, valid_to DESC, sensor ASC NULLS FIRST, sensor_serial ASC NULLS FIRST,
                 das ASC NULLS FIRST, das_serial ASC NULLS FIRST) = 1
)
SELECT c.filename, c.start_ts, b.sensor, b.sensor_serial, b.valid_from, b.valid_to
FROM current c LEFT JOIN best b
  ON c.station = b.station AND c.network = b.network AND b.valid_from <= CAST(c.start_ts AS DATE)
WHERE c.start_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.filename ORDER BY b.valid_from DESC NULLS LAST) = 1
