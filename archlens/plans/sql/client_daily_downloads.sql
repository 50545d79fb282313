-- Downloads, bytes and distinct files per UTC day and client address, over the view accesses.
SELECT CAST(ts AS DATE) AS day, ip, count(*) AS downloads, CAST(sum(size) AS BIGINT) AS bytes,
       count(DISTINCT file) AS files
FROM accesses GROUP BY ALL
