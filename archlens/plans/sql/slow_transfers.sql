-- Downloads of at least 100,000,000 bytes that moved slower than 1 MB/s, over the view timed_downloads.
SELECT source_file, thread, ts, file, ip, host, size, seconds, size / 1000000 / seconds AS effective_rate,
       rate AS reported_rate
FROM timed_downloads
WHERE size >= 100000000 AND seconds > 0 AND size / 1000000 / seconds < 1.0
