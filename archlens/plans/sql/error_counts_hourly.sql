-- Warning and error lines per node, UTC hour and level, over the view scanned_lines.
WITH t AS (
    SELECT split_part(source_file, '/', 1) AS node,
           try_strptime(left(line, 23), '%Y-%m-%dT%H:%M:%S.%g') AS ts,
           regexp_extract(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3} \[(WARNING|ERROR|CRITICAL)\]', 1) AS level
    FROM scanned_lines
)
SELECT node, date_trunc('hour', ts) AS hour, level, count(*) AS n
FROM t WHERE level <> '' AND ts IS NOT NULL GROUP BY ALL
