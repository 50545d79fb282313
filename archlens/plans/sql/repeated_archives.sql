-- Files with two or more distinct successful uploads (source_file, thread, ts), over the views archive_requests and archived_files.
WITH s AS (
    SELECT DISTINCT f.file, r.source_file, r.thread, r.ts
    FROM archive_requests r JOIN archived_files f USING (source_file, thread)
)
SELECT file, count(*) AS n_uploads, min(ts) AS first_ts, max(ts) AS last_ts FROM s GROUP BY file HAVING count(*) >= 2
