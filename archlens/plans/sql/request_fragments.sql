-- Request fragments of the log files, stated directly in DuckDB SQL over log_lines.
-- Used as a view named request_fragments by accesses.sql and ingests.sql.
WITH lines AS (
    SELECT DISTINCT source_file, line_no, line
    FROM log_lines
    WHERE source_file LIKE '%.nglog'
      AND NOT regexp_matches(source_file, '(^|/)[._][^/]*$')
      AND contains(line, '[INFO]') AND contains(line, 'Thread-')
), split AS (
    SELECT source_file, line_no, line,
           regexp_extract(line, '^.*Thread-(.*)$', 1) AS thread,
           regexp_extract(line, '^(.*)Thread-', 1) AS before
    FROM lines
)
SELECT source_file, line_no, thread, line, before,
       contains(line, 'path=|RETRIEVE?') AS is_retrieve,
       contains(line, 'Located suitable file for request') AS is_located,
       contains(line, 'NGAMS_INFO_REDIRECT') AS is_redirect,
       contains(line, 'Sending data back to requestor') AS is_data_reply,
       contains(line, 'path=|QARCHIVE|') AS is_archive,
       contains(line, 'Archive Push/Pull') AS is_archive_size,
       contains(line, 'Successfully handled Archive') AS is_archive_ok,
       contains(line, 'HTTP reply sent to:') AS is_http_reply,
       TRY_CAST(nullif(regexp_extract(before, '^.*[sS]ize:\s(\d+)', 1), '') AS BIGINT) AS size
FROM split
