-- Downloads of requests that have no redirect line, over the view accesses.
SELECT ts, ip, host, size, file, obs_id, obs_ts, source_file, thread FROM accesses WHERE NOT redirected
