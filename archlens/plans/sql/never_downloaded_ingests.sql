-- Archived files that no download names, over the views ingests and accesses.
SELECT file, ts, ip, size, obs_id FROM ingests WHERE file NOT IN (SELECT file FROM accesses)
