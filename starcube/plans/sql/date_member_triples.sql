-- Day, month and year members of the start date with numbers and roll-up links.
WITH lake_tagged AS (
    SELECT *, CASE WHEN regexp_full_match(starttime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(starttime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS start_ts, CASE WHEN regexp_full_match(endtime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(endtime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS end_ts
    FROM metadatalake
),
lake AS (
    SELECT filename, station, network, start_ts, end_ts, npts, delta, sampling_rate, calib, received_at
    FROM lake_tagged
    WHERE (starttime IS NULL OR start_ts IS NOT NULL) AND (endtime IS NULL OR end_ts IS NOT NULL)
),
d AS (
    SELECT date, day(date) AS day, month(date) AS month, year(date) AS year, CASE WHEN length(coalesce(strftime(date, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(date, '%Y-%m-%d'), ''))) END AS start_date_key
    FROM (SELECT DISTINCT CAST(start_ts AS DATE) AS date FROM lake) WHERE date IS NOT NULL
)
SELECT DISTINCT * FROM (
SELECT 'http://example.org/dw/member/day/' || start_date_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelDay' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/day/' || start_date_key AS subject, 'http://example.org/dw_ontology#dayNum' AS predicate, CAST(day AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/day/' || start_date_key AS subject, 'http://example.org/dw_ontology#date' AS predicate, strftime(date, '%Y-%m-%d') AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#date' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/day/' || start_date_key AS subject, 'http://example.org/dw_ontology#inMonth' AS predicate, 'http://example.org/dw/member/month/' || printf('%04d-%02d', year, month) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/month/' || printf('%04d-%02d', year, month) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelMonth' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/month/' || printf('%04d-%02d', year, month) AS subject, 'http://example.org/dw_ontology#monthNum' AS predicate, CAST(month AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/month/' || printf('%04d-%02d', year, month) AS subject, 'http://example.org/dw_ontology#inYear' AS predicate, 'http://example.org/dw/member/year/' || printf('%04d', year) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/year/' || printf('%04d', year) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelYear' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
UNION ALL SELECT 'http://example.org/dw/member/year/' || printf('%04d', year) AS subject, 'http://example.org/dw_ontology#yearNum' AS predicate, CAST(year AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM d
)
