-- The three collection band instants with their parts and keys.
SELECT ts, hour(ts) AS hour, minute(ts) AS minute, second(ts) AS second, CASE WHEN length(CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END) > 0 THEN sha256((CASE WHEN ts IS NULL THEN '' ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END)) END AS collection_time_key
FROM (VALUES (TIMESTAMP '2025-08-10 23:59:59.995'), (TIMESTAMP '2025-08-15 12:30:33.995'),
             (TIMESTAMP '2025-07-01 20:50:00.995')) AS t(ts)
