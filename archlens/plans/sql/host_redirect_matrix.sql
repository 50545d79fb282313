-- Redirected downloads per day, server and target; over the views request_fragments and retrieve_requests.
WITH addressed AS (
    SELECT source_file, thread, regexp_split_to_array(line, 'https?://') AS parts, before
    FROM request_fragments WHERE is_redirect
), t AS (
    SELECT source_file, thread,
           nullif(regexp_extract(parts[len(regexp_split_to_array(before, 'https?://'))], '^[^/?\s]*'), '') AS to_host,
           len(regexp_split_to_array(before, 'https?://')) > 1 AS has_address
    FROM addressed
), pairs AS (
    SELECT DISTINCT r.source_file, r.thread, r.ts, r.file, CASE WHEN has_address THEN to_host END AS to_host
    FROM t JOIN retrieve_requests r USING (source_file, thread)
)
SELECT CAST(ts AS DATE) AS day, split_part(source_file, '/', 1) AS from_node, to_host, count(*) AS downloads
FROM pairs GROUP BY ALL
