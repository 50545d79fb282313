-- Rows an import into empty tables stores: both fact kinds, one row per (doc_type, ts, thread, file),
-- the largest size winning, then the smallest source_file; over the views accesses and ingests.
WITH u AS (
    SELECT 'access' AS doc_type, ts, ip, host, size, file, obs_id, obs_ts, redirected, source_file, thread FROM accesses
    UNION ALL
    SELECT 'ingest', ts, ip, NULL, size, file, obs_id, obs_ts, NULL, source_file, thread FROM ingests
)
SELECT doc_type, ts, ip, host, size, file, obs_id, obs_ts, redirected, source_file, thread, CAST(ts AS DATE) AS day
FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_type, ts, thread, file
                                 ORDER BY size DESC NULLS LAST, source_file) AS rn
    FROM u
) WHERE rn = 1
