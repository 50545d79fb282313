-- Each download with the largest transfer time and rate of its request key, over the view timed_downloads.
SELECT source_file, thread, ts, file, size, seconds, rate
FROM timed_downloads
