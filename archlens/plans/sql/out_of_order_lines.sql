-- Timed lines stamped earlier than the latest stamp of an earlier line of the same file, over the view scanned_lines.
WITH t AS (
    SELECT source_file, line_no, try_strptime(left(line, 23), '%Y-%m-%dT%H:%M:%S.%g') AS ts
    FROM scanned_lines
    WHERE regexp_matches(left(line, 23), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$')
), p AS (
    SELECT *, max(ts) OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
    FROM t WHERE ts IS NOT NULL
)
SELECT source_file, line_no, ts, prev_max_ts, CAST(epoch_ms(prev_max_ts) - epoch_ms(ts) AS BIGINT) AS lag_ms
FROM p WHERE ts < prev_max_ts
