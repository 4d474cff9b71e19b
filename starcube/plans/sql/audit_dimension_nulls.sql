-- Null counts per dimension table and column, for columns that have any.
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
provider_members AS (
    SELECT DISTINCT state,
           CASE WHEN strpos(place, ',') > 0 THEN regexp_replace(substr(place, 1, strpos(place, ',') - 1), '^\s+|\s+$', '', 'g') END AS locality,
           CASE WHEN strpos(place, ',') > 0 THEN regexp_replace(substr(place, strpos(place, ',') + 1), '^\s+|\s+$', '', 'g') ELSE place END AS city,
           station, network_name, latitude, longitude, altitude, 'Brasil' AS country
    FROM registry
),
dim_provider AS (
    SELECT *, CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END)) END AS provider_key FROM provider_members
),
dim_configuration_full AS (
    SELECT station, network_name, sensor, sensor_type, sensor_serial, das, das_serial, valid_from, valid_to, active,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 OR length(coalesce(strftime(valid_from, '%Y-%m-%d'), '')) > 0 OR length(coalesce(strftime(valid_to, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) || '|' || (coalesce(strftime(valid_from, '%Y-%m-%d'), '')) || '|' || (coalesce(strftime(valid_to, '%Y-%m-%d'), ''))) END AS configuration_key,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END)) END AS provider_key
    FROM (SELECT DISTINCT station, network_name, sensor, sensor_type, sensor_serial, das, das_serial, valid_from, valid_to,
                          active, latitude, longitude, altitude FROM registry)
),
dim_start_date AS (
    SELECT date, day(date) AS day, month(date) AS month, year(date) AS year, CASE WHEN length(coalesce(strftime(date, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(date, '%Y-%m-%d'), ''))) END AS start_date_key
    FROM (SELECT DISTINCT CAST(start_ts AS DATE) AS date FROM lake)
),
dim_end_date AS (
    SELECT date, day(date) AS day, month(date) AS month, year(date) AS year, CASE WHEN length(coalesce(strftime(date, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(date, '%Y-%m-%d'), ''))) END AS end_date_key
    FROM (SELECT DISTINCT CAST(end_ts AS DATE) AS date FROM lake)
),
dim_start_time AS (
    SELECT ts, hour(ts) AS hour, minute(ts) AS minute, second(ts) AS second, CASE WHEN length(CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS start_time_key
    FROM (SELECT DISTINCT start_ts AS ts FROM lake)
),
dim_end_time AS (
    SELECT ts, hour(ts) AS hour, minute(ts) AS minute, second(ts) AS second, CASE WHEN length(CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS end_time_key
    FROM (SELECT DISTINCT end_ts AS ts FROM lake)
)
SELECT * FROM (
    SELECT 'dim_provider' AS "table", 'state' AS "column", count(*) FILTER (WHERE state IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'locality' AS "column", count(*) FILTER (WHERE locality IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'city' AS "column", count(*) FILTER (WHERE city IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'station' AS "column", count(*) FILTER (WHERE station IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'network_name' AS "column", count(*) FILTER (WHERE network_name IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'latitude' AS "column", count(*) FILTER (WHERE latitude IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'longitude' AS "column", count(*) FILTER (WHERE longitude IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'altitude' AS "column", count(*) FILTER (WHERE altitude IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'country' AS "column", count(*) FILTER (WHERE country IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_provider' AS "table", 'provider_key' AS "column", count(*) FILTER (WHERE provider_key IS NULL) AS nulls FROM dim_provider
    UNION ALL SELECT 'dim_configuration' AS "table", 'station' AS "column", count(*) FILTER (WHERE station IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'network_name' AS "column", count(*) FILTER (WHERE network_name IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'sensor' AS "column", count(*) FILTER (WHERE sensor IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'sensor_type' AS "column", count(*) FILTER (WHERE sensor_type IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'sensor_serial' AS "column", count(*) FILTER (WHERE sensor_serial IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'das' AS "column", count(*) FILTER (WHERE das IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'das_serial' AS "column", count(*) FILTER (WHERE das_serial IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'valid_from' AS "column", count(*) FILTER (WHERE valid_from IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'valid_to' AS "column", count(*) FILTER (WHERE valid_to IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'active' AS "column", count(*) FILTER (WHERE active IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'configuration_key' AS "column", count(*) FILTER (WHERE configuration_key IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_configuration' AS "table", 'provider_key' AS "column", count(*) FILTER (WHERE provider_key IS NULL) AS nulls FROM dim_configuration_full
    UNION ALL SELECT 'dim_start_date' AS "table", 'date' AS "column", count(*) FILTER (WHERE date IS NULL) AS nulls FROM dim_start_date
    UNION ALL SELECT 'dim_start_date' AS "table", 'day' AS "column", count(*) FILTER (WHERE day IS NULL) AS nulls FROM dim_start_date
    UNION ALL SELECT 'dim_start_date' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL) AS nulls FROM dim_start_date
    UNION ALL SELECT 'dim_start_date' AS "table", 'year' AS "column", count(*) FILTER (WHERE year IS NULL) AS nulls FROM dim_start_date
    UNION ALL SELECT 'dim_start_date' AS "table", 'start_date_key' AS "column", count(*) FILTER (WHERE start_date_key IS NULL) AS nulls FROM dim_start_date
    UNION ALL SELECT 'dim_end_date' AS "table", 'date' AS "column", count(*) FILTER (WHERE date IS NULL) AS nulls FROM dim_end_date
    UNION ALL SELECT 'dim_end_date' AS "table", 'day' AS "column", count(*) FILTER (WHERE day IS NULL) AS nulls FROM dim_end_date
    UNION ALL SELECT 'dim_end_date' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL) AS nulls FROM dim_end_date
    UNION ALL SELECT 'dim_end_date' AS "table", 'year' AS "column", count(*) FILTER (WHERE year IS NULL) AS nulls FROM dim_end_date
    UNION ALL SELECT 'dim_end_date' AS "table", 'end_date_key' AS "column", count(*) FILTER (WHERE end_date_key IS NULL) AS nulls FROM dim_end_date
    UNION ALL SELECT 'dim_start_time' AS "table", 'ts' AS "column", count(*) FILTER (WHERE ts IS NULL) AS nulls FROM dim_start_time
    UNION ALL SELECT 'dim_start_time' AS "table", 'hour' AS "column", count(*) FILTER (WHERE hour IS NULL) AS nulls FROM dim_start_time
    UNION ALL SELECT 'dim_start_time' AS "table", 'minute' AS "column", count(*) FILTER (WHERE minute IS NULL) AS nulls FROM dim_start_time
    UNION ALL SELECT 'dim_start_time' AS "table", 'second' AS "column", count(*) FILTER (WHERE second IS NULL) AS nulls FROM dim_start_time
    UNION ALL SELECT 'dim_start_time' AS "table", 'start_time_key' AS "column", count(*) FILTER (WHERE start_time_key IS NULL) AS nulls FROM dim_start_time
    UNION ALL SELECT 'dim_end_time' AS "table", 'ts' AS "column", count(*) FILTER (WHERE ts IS NULL) AS nulls FROM dim_end_time
    UNION ALL SELECT 'dim_end_time' AS "table", 'hour' AS "column", count(*) FILTER (WHERE hour IS NULL) AS nulls FROM dim_end_time
    UNION ALL SELECT 'dim_end_time' AS "table", 'minute' AS "column", count(*) FILTER (WHERE minute IS NULL) AS nulls FROM dim_end_time
    UNION ALL SELECT 'dim_end_time' AS "table", 'second' AS "column", count(*) FILTER (WHERE second IS NULL) AS nulls FROM dim_end_time
    UNION ALL SELECT 'dim_end_time' AS "table", 'end_time_key' AS "column", count(*) FILTER (WHERE end_time_key IS NULL) AS nulls FROM dim_end_time
) WHERE nulls > 0
