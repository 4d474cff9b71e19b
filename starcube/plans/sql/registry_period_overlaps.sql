-- Overlapping equipment periods of one station and network.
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
),
periods AS (
    SELECT DISTINCT station, network, valid_from,
           CASE WHEN valid_to IS NULL OR active = 'Sim' THEN NULL ELSE valid_to END AS end_day
    FROM usable WHERE valid_from IS NOT NULL
)
SELECT a.station, a.network, a.valid_from AS from_a, a.end_day AS end_a, b.valid_from AS from_b, b.end_day AS end_b,
       CAST(CASE WHEN a.end_day IS NULL AND b.end_day IS NULL THEN NULL
                 ELSE date_diff('day', b.valid_from, least(coalesce(a.end_day, b.end_day), coalesce(b.end_day, a.end_day))) + 1
            END AS INTEGER) AS overlap_days
FROM periods a JOIN periods b
  ON a.station = b.station AND a.network = b.network
 AND (a.valid_from < b.valid_from
      OR (a.valid_from = b.valid_from
          AND (coalesce(a.end_day, DATE '9999-12-31') < coalesce(b.end_day, DATE '9999-12-31')
               OR (coalesce(a.end_day, DATE '9999-12-31') = coalesce(b.end_day, DATE '9999-12-31')
                   AND a.end_day IS NOT NULL AND b.end_day IS NULL))))
 AND (a.end_day IS NULL OR b.valid_from <= a.end_day)
