-- Thread names carrying two or more download or upload request lines in one file, over the view request_fragments.
SELECT source_file, thread, count(*) AS n_requests, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM request_fragments WHERE is_retrieve OR is_archive
GROUP BY source_file, thread HAVING count(*) >= 2
