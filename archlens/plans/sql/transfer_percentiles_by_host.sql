-- Nearest-rank median and 95th percentile and the largest transfer seconds per UTC day and host,
-- over the view timed_downloads.
WITH ranked AS (
    SELECT CAST(ts AS DATE) AS day, host, seconds,
           row_number() OVER (PARTITION BY CAST(ts AS DATE), host ORDER BY seconds) AS pos,
           count(*) OVER (PARTITION BY CAST(ts AS DATE), host) AS n
    FROM timed_downloads WHERE seconds IS NOT NULL
)
SELECT day, host, n,
       max(CASE WHEN pos = ceil(0.5 * n) THEN seconds END) AS p50,
       max(CASE WHEN pos = ceil(0.95 * n) THEN seconds END) AS p95,
       max(seconds) AS max_s
FROM ranked GROUP BY day, host, n
