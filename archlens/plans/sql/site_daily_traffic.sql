-- Downloads, bytes and distinct hosts per UTC day and site of the serving host, over the view accesses.
SELECT CAST(a.ts AS DATE) AS day, h.site, count(*) AS downloads, CAST(sum(a.size) AS BIGINT) AS bytes,
       count(DISTINCT a.host) AS hosts
FROM accesses a LEFT JOIN archive_hosts h ON h.host_id = a.host
GROUP BY ALL
