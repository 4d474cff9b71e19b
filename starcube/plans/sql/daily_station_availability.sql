-- Share of each UTC day covered by the union of a station's recordings.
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
intervals AS (
    SELECT station, network, start_ts, end_ts FROM current
    WHERE station IS NOT NULL AND network IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
      AND end_ts >= start_ts
),
islands AS (
    SELECT station, network, min(start_ts) AS island_start, max(end_ts) AS island_end
    FROM (
        SELECT *, sum(CASE WHEN reach IS NULL OR start_ts > reach THEN 1 ELSE 0 END)
                      OVER (PARTITION BY station, network ORDER BY start_ts, end_ts
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
        FROM (SELECT *, max(end_ts) OVER (PARTITION BY station, network ORDER BY start_ts, end_ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
              FROM intervals))
    GROUP BY station, network, island
)
SELECT station, network, day, sum(covered) AS covered_s, sum(covered) / 86400.0 AS availability
FROM (
    SELECT station, network, CAST(d AS DATE) AS day,
           (epoch_us(least(island_end, d + INTERVAL 1 DAY)) - epoch_us(greatest(island_start, d))) / 1e6 AS covered
    FROM islands, unnest(generate_series(date_trunc('day', island_start), date_trunc('day', island_end),
                                         INTERVAL 1 DAY)) AS g(d)
)
GROUP BY station, network, day
