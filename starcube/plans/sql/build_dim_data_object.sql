-- One member per distinct file name of the cleaned lake.
WITH lake_tagged AS (
    SELECT *, CASE WHEN regexp_full_match(starttime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(starttime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS start_ts, CASE WHEN regexp_full_match(endtime, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})') THEN timezone('UTC', try_strptime(regexp_replace(regexp_replace(endtime, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([+-]\d{2}):?(\d{2})$', '\1.\2000000\3:\4'), '^(.{19}\.\d{6})\d*', '\1'), '%Y-%m-%d %H:%M:%S.%f%z')) END AS end_ts
    FROM metadatalake
),
lake AS (
    SELECT filename, station, network, start_ts, end_ts, npts, delta, sampling_rate, calib, received_at
    FROM lake_tagged
    WHERE (starttime IS NULL OR start_ts IS NOT NULL) AND (endtime IS NULL OR end_ts IS NOT NULL)
)
SELECT DISTINCT filename AS object_id FROM lake
