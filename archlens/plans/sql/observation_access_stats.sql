-- Per downloaded observation: downloads, distinct clients, bytes, first and last download, over the view accesses.
SELECT obs_id, count(*) AS downloads, count(DISTINCT ip) AS clients, CAST(sum(size) AS BIGINT) AS bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM accesses GROUP BY ALL
