-- Pairs of files of one station, network and channel whose intervals overlap.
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
files AS (
    SELECT filename, station, network, start_ts, end_ts,
           string_split(regexp_extract(filename, '[^/]*$'), '.')[4] AS channel
    FROM current
    WHERE station IS NOT NULL AND network IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
)
SELECT a.station, a.network, a.channel, a.filename AS file_a, b.filename AS file_b,
       (epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts))) / 1e6 AS overlap_s
FROM files a JOIN files b
  ON a.station = b.station AND a.network = b.network AND a.channel = b.channel AND a.filename < b.filename
 AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
WHERE a.channel IS NOT NULL
