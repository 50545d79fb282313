-- Per UTC day: upload requests, how many logged a successful archive, and the failed share, over the views archive_requests and archived_files.
WITH ok AS (
    SELECT DISTINCT source_file, thread FROM archived_files
), d AS (
    SELECT CAST(r.ts AS DATE) AS day, count(*) AS requests, count(ok.thread) AS succeeded
    FROM archive_requests r LEFT JOIN ok USING (source_file, thread) GROUP BY ALL
)
SELECT day, requests, succeeded, requests - succeeded AS failed, (requests - succeeded) / requests AS failed_share FROM d
