-- Request lines that carry a kind's marker but do not parse as that kind, one row per line and
-- kind; over the views request_fragments, retrieve_requests, archive_requests and archived_files.
WITH f AS (SELECT * FROM request_fragments)
SELECT source_file, line_no, 'retrieve' AS kind, line FROM f
WHERE is_retrieve AND NOT EXISTS (
    SELECT 1 FROM retrieve_requests r WHERE r.source_file = f.source_file AND r.line_no = f.line_no)
UNION ALL
SELECT source_file, line_no, 'archive', line FROM f
WHERE is_archive AND NOT EXISTS (
    SELECT 1 FROM archive_requests a WHERE a.source_file = f.source_file AND a.line_no = f.line_no)
UNION ALL
SELECT source_file, line_no, 'data_reply', line FROM f WHERE is_data_reply AND size IS NULL
UNION ALL
SELECT source_file, line_no, 'archive_size', line FROM f WHERE is_archive_size AND size IS NULL
UNION ALL
SELECT source_file, line_no, 'archive_ok', line FROM f
WHERE is_archive_ok AND NOT EXISTS (
    SELECT 1 FROM archived_files a WHERE a.source_file = f.source_file AND a.line_no = f.line_no)
UNION ALL
SELECT source_file, line_no, 'http_reply', line FROM f
WHERE is_http_reply AND regexp_extract(before, '^.*HTTP reply sent to: \(''([^'']+)', 1) = ''
