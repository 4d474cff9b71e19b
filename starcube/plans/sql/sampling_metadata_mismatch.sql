-- Files whose delta is not the inverse of the rate, or whose duration disagrees with npts.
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
)
SELECT filename, issue, delta, sampling_rate, npts FROM (
    SELECT *, 'rate_delta' AS issue FROM current
    WHERE delta IS NOT NULL AND NOT isnan(delta) AND sampling_rate IS NOT NULL AND NOT isnan(sampling_rate)
      AND abs(delta * sampling_rate - 1) > 1e-6
    UNION ALL
    SELECT *, 'duration' FROM current
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND npts IS NOT NULL AND delta IS NOT NULL AND NOT isnan(delta)
      AND abs((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 - (npts - 1) * delta) > delta)
