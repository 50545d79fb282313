-- Per log file: lines, untimed lines, first and last timed instant, warnings and errors, over the view scanned_lines.
WITH t AS (
    SELECT source_file,
           CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3} \[')
                THEN try_strptime(left(line, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS ts,
           line
    FROM scanned_lines
), l AS (
    SELECT source_file, ts,
           CASE WHEN ts IS NOT NULL AND contains(substr(line, 26), ']') THEN split_part(substr(line, 26), ']', 1) END AS level
    FROM t
)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE ts IS NULL) AS n_untimed,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE level = 'WARNING') AS n_warning,
       count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS n_error
FROM l GROUP BY source_file
