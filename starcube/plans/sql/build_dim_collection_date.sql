-- The three collection band dates with their parts and keys.
SELECT date, day(date) AS day, month(date) AS month, year(date) AS year, CASE WHEN length(coalesce(strftime(date, '%Y-%m-%d'), '')) > 0 THEN sha256((coalesce(strftime(date, '%Y-%m-%d'), ''))) END AS collection_date_key
FROM (VALUES (DATE '2025-08-10'), (DATE '2025-08-15'), (DATE '2025-07-01')) AS t(date)
