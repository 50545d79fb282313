-- Per file of the raw table: rows, distinct line numbers, re-delivered rows, lines equal to the line before them.
WITH d AS (SELECT DISTINCT source_file, line_no, line FROM log_lines),
rep AS (
    SELECT a.source_file, count(*) AS n_repeated
    FROM d a JOIN d b ON a.source_file = b.source_file AND b.line_no = a.line_no - 1 AND a.line = b.line
    GROUP BY a.source_file
), c AS (
    SELECT source_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM log_lines GROUP BY source_file
)
SELECT c.source_file, n_rows, n_lines, n_rows - n_lines AS n_redelivered, coalesce(n_repeated, 0) AS n_repeated
FROM c LEFT JOIN rep USING (source_file)
WHERE n_rows - n_lines > 0 OR coalesce(n_repeated, 0) > 0
