-- Request lines and error lines per node and UTC day, with errors per request, over the views request_fragments and error_counts_hourly.
WITH req AS (
    SELECT DISTINCT source_file, line_no,
           CASE WHEN regexp_matches(left(line, 23), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$')
                THEN try_strptime(left(line, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS ts
    FROM request_fragments WHERE is_retrieve OR is_archive
), r AS (
    SELECT split_part(source_file, '/', 1) AS node, CAST(ts AS DATE) AS day, count(*) AS requests
    FROM req WHERE ts IS NOT NULL GROUP BY ALL
), e AS (
    SELECT node, CAST(hour AS DATE) AS day, sum(n) AS errors
    FROM error_counts_hourly WHERE level IN ('ERROR', 'CRITICAL') GROUP BY ALL
)
SELECT node, day, coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors,
       CASE WHEN coalesce(requests, 0) > 0 THEN coalesce(errors, 0) / requests END AS error_rate
FROM r FULL JOIN e USING (node, day)
