-- Members of the five one-level dimensions with their typed attributes.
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
),
config_first AS (
    SELECT * EXCLUDE (provider_key) FROM dim_configuration_full WHERE configuration_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY configuration_key
        ORDER BY station NULLS FIRST, network_name NULLS FIRST, sensor NULLS FIRST, sensor_type NULLS FIRST,
                 sensor_serial NULLS FIRST, das NULLS FIRST, das_serial NULLS FIRST, valid_from NULLS FIRST,
                 valid_to NULLS FIRST, active NULLS FIRST) = 1
),
lic AS (
    SELECT *, sha256(licence_type) AS licence_key FROM (VALUES ('Creative Commons BY 2.0 Brasil', 'Permite copiar, distribuir e adaptar a obra, inclusive para fins comerciais, desde que o autor original seja creditado.', 'https://creativecommons.org/licenses/by/2.0/br/'), ('MIT License', 'Permite usar, copiar, modificar e distribuir o software livremente, desde que o aviso de direitos autorais e esta permissão acompanhem as cópias.', 'https://opensource.org/licenses/MIT')) AS t(licence_type, description, url)
),
perm AS (
    SELECT *, sha256(required_role || '|' || anonymize) AS permissions_key
    FROM (VALUES ('leitor', 'sim'), ('admin', 'nao'), ('leitor', 'nao')) AS t(required_role, anonymize)
),
stat AS (SELECT status, sha256(status) AS status_key FROM (VALUES ('ativo'), ('apagado')) AS t(status)),
objects AS (SELECT DISTINCT filename AS object_id FROM lake WHERE filename IS NOT NULL)
SELECT * FROM (
SELECT 'http://example.org/dw/member/status/' || status_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelStatus' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM stat
UNION ALL SELECT 'http://example.org/dw/member/status/' || status_key AS subject, 'http://example.org/dw_ontology#statusSource' AS predicate, status AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM stat
UNION ALL SELECT 'http://example.org/dw/member/licence/' || licence_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelLicence' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM lic
UNION ALL SELECT 'http://example.org/dw/member/licence/' || licence_key AS subject, 'http://example.org/dw_ontology#licenceType' AS predicate, licence_type AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM lic
UNION ALL SELECT 'http://example.org/dw/member/licence/' || licence_key AS subject, 'http://example.org/dw_ontology#description' AS predicate, description AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM lic
UNION ALL SELECT 'http://example.org/dw/member/licence/' || licence_key AS subject, 'http://example.org/dw_ontology#licenceURL' AS predicate, url AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#anyURI' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM lic
UNION ALL SELECT 'http://example.org/dw/member/permissions/' || permissions_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelPermissions' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM perm
UNION ALL SELECT 'http://example.org/dw/member/permissions/' || permissions_key AS subject, 'http://example.org/dw_ontology#role' AS predicate, required_role AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM perm
UNION ALL SELECT 'http://example.org/dw/member/permissions/' || permissions_key AS subject, 'http://example.org/dw_ontology#anom' AS predicate, CASE WHEN lower(anonymize) IN ('sim', 'true') THEN 'true' WHEN lower(anonymize) IN ('nao', 'não', 'false') THEN 'false' END AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#boolean' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM perm
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelConfiguration' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://example.org/dw_ontology#sensor' AS predicate, sensor AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://example.org/dw_ontology#sensorType' AS predicate, sensor_type AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://example.org/dw_ontology#sensorNumber' AS predicate, sensor_serial AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://example.org/dw_ontology#das' AS predicate, das AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/configuration/' || configuration_key AS subject, 'http://example.org/dw_ontology#dasNumber' AS predicate, das_serial AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM config_first
UNION ALL SELECT 'http://example.org/dw/member/dataobject/' || list_aggregate(list_transform(string_split(object_id, ''), lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9._~-]') OR (unicode(c) >= 160 AND NOT (unicode(c) BETWEEN 55296 AND 63743) AND NOT (unicode(c) BETWEEN 64976 AND 65007) AND NOT (unicode(c) BETWEEN 65520 AND 65535)) THEN c
         ELSE regexp_replace(upper(hex(encode(c))), '(..)', '%\1', 'g') END), 'string_agg', '') AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelDataObject' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM objects
UNION ALL SELECT 'http://example.org/dw/member/dataobject/' || list_aggregate(list_transform(string_split(object_id, ''), lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9._~-]') OR (unicode(c) >= 160 AND NOT (unicode(c) BETWEEN 55296 AND 63743) AND NOT (unicode(c) BETWEEN 64976 AND 65007) AND NOT (unicode(c) BETWEEN 65520 AND 65535)) THEN c
         ELSE regexp_replace(upper(hex(encode(c))), '(..)', '%\1', 'g') END), 'string_agg', '') AS subject, 'http://example.org/dw_ontology#sourceID' AS predicate, object_id AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM objects
) WHERE subject IS NOT NULL AND object IS NOT NULL
