-- Downloads served by hosts that are unregistered or decommissioned, over the view accesses.
SELECT a.host, CASE WHEN h.host_id IS NULL THEN 'unknown' ELSE 'inactive' END AS status,
       count(*) AS downloads, CAST(sum(a.size) AS BIGINT) AS bytes, min(a.ts) AS first_ts, max(a.ts) AS last_ts
FROM accesses a LEFT JOIN archive_hosts h ON h.host_id = a.host
WHERE a.host IS NOT NULL AND (h.host_id IS NULL OR NOT h.active)
GROUP BY ALL
