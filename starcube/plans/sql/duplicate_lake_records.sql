-- Files delivered more than once: copies, distinct versions, last arrival.
SELECT filename, sum(n) AS copies, count(*) AS versions, max(received_at) AS last_received
FROM (SELECT filename, received_at, count(*) AS n FROM metadatalake GROUP BY ALL)
GROUP BY filename
HAVING sum(n) > 1
