-- One row of download activity per UTC day, over the view accesses.
SELECT CAST(ts AS DATE) AS day, count(*) AS downloads, CAST(sum(size) AS BIGINT) AS bytes,
       count(DISTINCT ip) AS clients, count(DISTINCT file) AS files,
       count(*) FILTER (WHERE redirected) AS redirected, count(*) FILTER (WHERE host IS NULL) AS hostless,
       (count(*) FILTER (WHERE redirected)) / count(*) AS redirected_share,
       (count(*) FILTER (WHERE host IS NULL)) / count(*) AS hostless_share
FROM accesses GROUP BY ALL
