-- Lines of log files: suffix .nglog, last path element not starting with '.' or '_', copies removed.
SELECT DISTINCT source_file, line_no, line
FROM log_lines
WHERE source_file LIKE '%.nglog' AND NOT regexp_matches(source_file, '(^|/)[._][^/]*$')
