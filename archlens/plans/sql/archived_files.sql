-- Stored file names of successful uploads and their observation, over the view request_fragments.
SELECT source_file, line_no, thread, file, obs_id,
       try_strptime(regexp_extract(file, '^\d+_(\d+)', 1), '%Y%m%d%H%M%S') AS obs_ts
FROM (
    SELECT source_file, line_no, thread, file, TRY_CAST(regexp_extract(file, '^(\d+)_', 1) AS BIGINT) AS obs_id
    FROM (
        SELECT source_file, line_no, thread, nullif(regexp_extract(before, '^.*URI:\s(\d+_\d+\S+)', 1), '') AS file
        FROM request_fragments WHERE is_archive_ok
    ) WHERE file IS NOT NULL
) WHERE obs_id IS NOT NULL
