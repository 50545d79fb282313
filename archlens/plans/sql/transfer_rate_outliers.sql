-- Downloads far slower than the median of their host and day, by robust z-score of the logarithm; over timed_downloads.
WITH r AS (
    SELECT * REPLACE (size / 1e6 / seconds AS rate), ln(size / 1e6 / seconds) AS l, CAST(ts AS DATE) AS day
    FROM timed_downloads WHERE size > 0 AND seconds > 0
), m AS (SELECT *, median(l) OVER (PARTITION BY day, host) AS m, count(*) OVER (PARTITION BY day, host) AS n FROM r),
d AS (SELECT *, median(abs(l - m)) OVER (PARTITION BY day, host) AS mad FROM m)
SELECT source_file, thread, ts, file, ip, host, size, seconds, rate, exp(m) AS usual_rate, n, 0.6745 * (l - m) / mad AS z
FROM d WHERE mad > 0 AND 0.6745 * (l - m) / mad < -3.5
