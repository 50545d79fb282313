-- Each download with its client, host and the largest transfer time and rate of its request key,
-- over the views scanned_lines and accesses.
WITH tl AS (
    SELECT source_file, regexp_extract(line, '^.*Thread-(.*)$', 1) AS thread,
           regexp_extract(regexp_extract(line, '^(.*)Thread-', 1),
                          '^.*Total time for handling request: (\d+(?:\.\d+)?) s(?:, rate: (\d+(?:\.\d+)?) MB/s)?',
                          ['s', 'r']) AS m
    FROM scanned_lines
    WHERE contains(line, '[INFO]') AND contains(line, 'Thread-') AND contains(line, 'Total time for handling request: ')
), k AS (
    SELECT source_file, thread, max(CAST(m.s AS DOUBLE)) AS seconds, max(CAST(nullif(m.r, '') AS DOUBLE)) AS rate
    FROM tl WHERE m.s <> '' GROUP BY ALL
)
SELECT a.source_file, a.thread, a.ts, a.file, a.size, k.seconds, k.rate, a.ip, a.host
FROM accesses a LEFT JOIN k USING (source_file, thread)
