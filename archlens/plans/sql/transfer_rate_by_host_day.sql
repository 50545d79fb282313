-- Transfers, bytes, seconds, throughput (MB/s) and mean reported rate per UTC day and host, over the view timed_downloads.
SELECT CAST(ts AS DATE) AS day, host, count(*) AS transfers, sum(size) AS bytes, sum(seconds) AS seconds,
       sum(size) / 1000000 / sum(seconds) AS throughput, avg(rate) AS mean_reported_rate
FROM timed_downloads WHERE seconds > 0 GROUP BY ALL
