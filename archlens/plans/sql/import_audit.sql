-- What became of every request line, per log file and direction; over request_fragments, retrieve_requests,
-- archive_requests, data_replies, archived_files and stored_facts.
WITH lines AS (
    SELECT f.source_file, f.thread, 'access' AS doc_type, r.ts, r.file, r.line_no IS NULL AS bad
    FROM request_fragments f LEFT JOIN retrieve_requests r USING (source_file, line_no) WHERE f.is_retrieve
    UNION ALL
    SELECT f.source_file, f.thread, 'ingest', a.ts, NULL, a.line_no IS NULL
    FROM request_fragments f LEFT JOIN archive_requests a USING (source_file, line_no) WHERE f.is_archive
), done AS (
    SELECT 'access' AS doc_type, source_file, thread FROM data_replies
    UNION SELECT 'ingest', source_file, thread FROM archived_files
), judged AS (
    SELECT source_file, doc_type, CASE
        WHEN bad THEN 'rejected'
        WHEN (doc_type, source_file, thread) NOT IN (SELECT (doc_type, source_file, thread) FROM done) THEN 'unsuccessful'
        WHEN EXISTS (SELECT 1 FROM stored_facts s WHERE s.doc_type = l.doc_type AND s.source_file = l.source_file
                     AND s.thread = l.thread AND s.ts = l.ts AND (l.doc_type = 'ingest' OR s.file = l.file)) THEN 'stored'
        ELSE 'merged' END AS outcome
    FROM lines l
)
SELECT source_file, doc_type, count(*) AS lines, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'unsuccessful') AS unsuccessful, count(*) FILTER (outcome = 'merged') AS merged,
       count(*) FILTER (outcome = 'stored') AS stored
FROM judged GROUP BY ALL
