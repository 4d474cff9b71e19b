-- Row counts of the thirteen warehouse tables.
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
usable AS (
    SELECT * FROM registry
    WHERE valid_to IS NOT NULL OR (active IS NOT NULL AND active <> 'Não')
),
pairs AS (
    SELECT l.*, r.station AS r_station, r.network AS r_network, r.network_name, r.latitude, r.longitude, r.altitude,
           r.sensor, r.sensor_serial, r.valid_from, r.valid_to, r.active
    FROM lake l JOIN usable r
      ON l.station = r.station AND l.network = r.network
     AND CAST(l.start_ts AS DATE) >= r.valid_from
     AND (CAST(l.start_ts AS DATE) <= r.valid_to OR r.active = 'Sim')
),
fact AS (
    SELECT *, CAST(npts * 32 AS INTEGER) AS size FROM pairs WHERE npts IS NULL OR npts * 32 <= 2147483647
),
labelled AS (
    SELECT *,
           row_number() OVER (ORDER BY filename NULLS FIRST, start_ts NULLS FIRST, valid_from NULLS FIRST,
                                       valid_to NULLS FIRST, network_name NULLS FIRST, latitude NULLS FIRST,
                                       longitude NULLS FIRST, altitude NULLS FIRST, calib NULLS FIRST,
                                       npts NULLS FIRST) - 1 AS position,
           count(*) OVER () AS n
    FROM fact
),
labels AS (
    SELECT *,
           CASE WHEN position >= n - 10 THEN 'apagado' ELSE 'ativo' END AS status,
           CASE WHEN position >= n - 50 THEN 'MIT License' ELSE 'Creative Commons BY 2.0 Brasil' END AS licence_type,
           CASE WHEN position < 12000 THEN 'leitor' ELSE 'admin' END AS required_role,
           CASE WHEN position < 6000 THEN 'nao' WHEN position < 12000 THEN 'sim' ELSE 'nao' END AS anonymize,
           CASE WHEN position < 6000 THEN DATE '2025-08-10' WHEN position < 12000 THEN DATE '2025-08-15'
                ELSE DATE '2025-07-01' END AS collection_date,
           CASE WHEN position < 6000 THEN TIMESTAMP '2025-08-10 23:59:59.995'
                WHEN position < 12000 THEN TIMESTAMP '2025-08-15 12:30:33.995'
                ELSE TIMESTAMP '2025-07-01 20:50:00.995' END AS collection_ts
    FROM labelled
),
fact_keyed AS (
    SELECT CASE WHEN length(CASE WHEN start_ts IS NULL THEN '' ELSE strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(start_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(start_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN start_ts IS NULL THEN '' ELSE strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(start_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(start_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS start_time_key,
           CASE WHEN length(CASE WHEN end_ts IS NULL THEN '' ELSE strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(end_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(end_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN end_ts IS NULL THEN '' ELSE strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(end_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(end_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS end_time_key,
           CASE WHEN length(coalesce(strftime(CAST(start_ts AS DATE), '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(CAST(start_ts AS DATE), '%Y-%m-%d'), ''))) END AS start_date_key,
           CASE WHEN length(coalesce(strftime(CAST(end_ts AS DATE), '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(CAST(end_ts AS DATE), '%Y-%m-%d'), ''))) END AS end_date_key,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END)) END AS provider_key,
           CASE WHEN length(coalesce(station, '')) > 0 OR length(coalesce(network_name, '')) > 0 OR length(CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) > 0 OR length(CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) > 0 OR length(CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) > 0 OR length(coalesce(strftime(valid_from, '%Y-%m-%d'), '')) > 0 OR length(coalesce(strftime(valid_to, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(station, '')) || '|' || (coalesce(network_name, '')) || '|' || (CASE WHEN latitude IS NULL OR isnan(latitude) THEN '' ELSE CAST(latitude AS VARCHAR) END) || '|' || (CASE WHEN longitude IS NULL OR isnan(longitude) THEN '' ELSE CAST(longitude AS VARCHAR) END) || '|' || (CASE WHEN altitude IS NULL OR isnan(altitude) THEN '' ELSE CAST(altitude AS VARCHAR) END) || '|' || (coalesce(strftime(valid_from, '%Y-%m-%d'), '')) || '|' || (coalesce(strftime(valid_to, '%Y-%m-%d'), ''))) END AS configuration_key,
           CASE WHEN length(coalesce(status, '')) > 0 THEN sha256((coalesce(status, ''))) END AS status_key,
           CASE WHEN length(coalesce(licence_type, '')) > 0 THEN sha256((coalesce(licence_type, ''))) END AS licence_key,
           CASE WHEN length(coalesce(required_role, '')) > 0 OR length(coalesce(anonymize, '')) > 0 THEN sha256((coalesce(required_role, '')) || '|' || (coalesce(anonymize, ''))) END AS permissions_key,
           CASE WHEN length(coalesce(strftime(collection_date, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(collection_date, '%Y-%m-%d'), ''))) END AS collection_date_key,
           CASE WHEN length(CASE WHEN collection_ts IS NULL THEN '' ELSE strftime(collection_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(collection_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(collection_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN collection_ts IS NULL THEN '' ELSE strftime(collection_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(collection_ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(collection_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS collection_time_key,
           size, npts, delta, sampling_rate, calib AS calibration, filename AS object_id,
           status, licence_type, required_role, anonymize, start_ts, end_ts
    FROM labels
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
SELECT 'dim_provider' AS "table", count(*) AS rows FROM dim_provider
UNION ALL SELECT 'dim_configuration', count(*) FROM dim_configuration_full
UNION ALL SELECT 'dim_start_date', count(*) FROM dim_start_date
UNION ALL SELECT 'dim_end_date', count(*) FROM dim_end_date
UNION ALL SELECT 'dim_start_time', count(*) FROM dim_start_time
UNION ALL SELECT 'dim_end_time', count(*) FROM dim_end_time
UNION ALL SELECT 'dim_collection_date', 3
UNION ALL SELECT 'dim_collection_time', 3
UNION ALL SELECT 'dim_status', 2
UNION ALL SELECT 'dim_licence', 2
UNION ALL SELECT 'dim_permissions', 3
UNION ALL SELECT 'dim_data_object', count(DISTINCT filename) FROM lake
UNION ALL SELECT 'fact_measurement', count(*) FROM fact_keyed
