-- Second, minute and hour members of the start time with numbers and roll-up links.
WITH lake_tagged AS (
    SELECT *, CASE WHEN regexp_full_match(starttime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(starttime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS start_ts, CASE WHEN regexp_full_match(endtime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(endtime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS end_ts
    FROM metadatalake
),
lake AS (
    SELECT filename, station, network, start_ts, end_ts, npts, delta, sampling_rate, calib, received_at
    FROM lake_tagged
    WHERE (starttime IS NULL OR start_ts IS NOT NULL) AND (endtime IS NULL OR end_ts IS NOT NULL)
),
t AS (
    SELECT ts, hour(ts) AS hour, minute(ts) AS minute, second(ts) AS second, CASE WHEN length(CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS start_time_key
    FROM (SELECT DISTINCT start_ts AS ts FROM lake) WHERE ts IS NOT NULL
)
SELECT DISTINCT * FROM (
SELECT 'http://example.org/dw/member/second/' || start_time_key AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelSecond' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/second/' || start_time_key AS subject, 'http://example.org/dw_ontology#secondNum' AS predicate, CAST(second AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/second/' || start_time_key AS subject, 'http://example.org/dw_ontology#timestamp' AS predicate, strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#dateTime' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/second/' || start_time_key AS subject, 'http://example.org/dw_ontology#inMinute' AS predicate, 'http://example.org/dw/member/minute/' || printf('%02d-%02d', hour, minute) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/minute/' || printf('%02d-%02d', hour, minute) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelMinute' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/minute/' || printf('%02d-%02d', hour, minute) AS subject, 'http://example.org/dw_ontology#minuteNum' AS predicate, CAST(minute AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/minute/' || printf('%02d-%02d', hour, minute) AS subject, 'http://example.org/dw_ontology#inHour' AS predicate, 'http://example.org/dw/member/hour/' || printf('%02d', hour) AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/hour/' || printf('%02d', hour) AS subject, 'http://purl.org/qb4olap/cubes#memberOf' AS predicate, 'http://example.org/dw_ontology#LevelHour' AS object, 'iri' AS kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
UNION ALL SELECT 'http://example.org/dw/member/hour/' || printf('%02d', hour) AS subject, 'http://example.org/dw_ontology#hourNum' AS predicate, CAST(hour AS VARCHAR) AS object, 'literal' AS kind, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang FROM t
)
