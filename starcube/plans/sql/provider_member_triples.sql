-- Station, locality, city, state and country members with attributes and roll-up links.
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
provider_first AS (
    SELECT * FROM dim_provider WHERE provider_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider_key
        ORDER BY state NULLS FIRST, locality NULLS FIRST, city NULLS FIRST, station NULLS FIRST,
                 network_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, altitude NULLS FIRST) = 1
),
keyed AS (SELECT * FROM dim_provider WHERE provider_key IS NOT NULL)
SELECT DISTINCT * FROM (
SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelStation' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#station' AS predicate, station AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#network' AS predicate, network_name AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#latitude' AS predicate, CASE WHEN latitude IS NULL OR isnan(CAST(latitude AS DOUBLE)) OR isinf(CAST(latitude AS DOUBLE)) THEN NULL ELSE CAST(latitude AS VARCHAR) END AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#longitude' AS predicate, CASE WHEN longitude IS NULL OR isnan(CAST(longitude AS DOUBLE)) OR isinf(CAST(longitude AS DOUBLE)) THEN NULL ELSE CAST(longitude AS VARCHAR) END AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#height' AS predicate, CASE WHEN altitude IS NULL OR isnan(CAST(altitude AS DOUBLE)) OR isinf(CAST(altitude AS DOUBLE)) THEN NULL ELSE CAST(altitude AS VARCHAR) END AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM provider_first
UNION ALL SELECT 'http://example.org/dw/member/station/' || provider_key AS subject, 'http://example.org/dw_ontology#inLocal' AS predicate, 'http://example.org/dw/member/' || 'locality/' || sha256(to_json([country, state, city, locality])) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'locality/' || sha256(to_json([country, state, city, locality])) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelLocality' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'locality/' || sha256(to_json([country, state, city, locality])) AS subject, 'http://example.org/dw_ontology#locality' AS predicate, locality AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'locality/' || sha256(to_json([country, state, city, locality])) AS subject, 'http://example.org/dw_ontology#inCity' AS predicate, 'http://example.org/dw/member/' || 'city/' || sha256(to_json([country, state, city])) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'city/' || sha256(to_json([country, state, city])) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelCity' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'city/' || sha256(to_json([country, state, city])) AS subject, 'http://example.org/dw_ontology#city' AS predicate, city AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'city/' || sha256(to_json([country, state, city])) AS subject, 'http://example.org/dw_ontology#inState' AS predicate, 'http://example.org/dw/member/' || 'state/' || sha256(to_json([country, state])) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'state/' || sha256(to_json([country, state])) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelState' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'state/' || sha256(to_json([country, state])) AS subject, 'http://example.org/dw_ontology#state' AS predicate, state AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'state/' || sha256(to_json([country, state])) AS subject, 'http://example.org/dw_ontology#inCountry' AS predicate, 'http://example.org/dw/member/' || 'country/' || sha256(to_json([country])) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'country/' || sha256(to_json([country])) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelCountry' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
UNION ALL SELECT 'http://example.org/dw/member/' || 'country/' || sha256(to_json([country])) AS subject, 'http://example.org/dw_ontology#country' AS predicate, country AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM keyed
) WHERE subject IS NOT NULL AND object IS NOT NULL
