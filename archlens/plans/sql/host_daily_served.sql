-- Downloads and bytes per UTC day and serving host, over the view accesses.
SELECT CAST(ts AS DATE) AS day, host, count(*) AS downloads, CAST(sum(size) AS BIGINT) AS bytes
FROM accesses GROUP BY ALL
