-- One download per request millisecond: the largest size wins, then the smallest source_file,
-- thread and file, over the view accesses.
SELECT ts, ip, host, size, file, obs_id, obs_ts, redirected, source_file, thread FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY size DESC NULLS LAST, source_file, thread, file) AS rn
    FROM accesses
) WHERE rn = 1
