-- Client days with downloads above the client's mean plus three population standard deviations,
-- for clients with at least seven active days; over the view client_daily_downloads.
WITH d AS (
    SELECT ip, day, downloads,
           count(*) OVER (PARTITION BY ip) AS active_days,
           avg(downloads) OVER (PARTITION BY ip) AS mean,
           stddev_pop(downloads) OVER (PARTITION BY ip) AS std
    FROM client_daily_downloads
)
SELECT ip, day, downloads, mean, std, (downloads - mean) / std AS z
FROM d WHERE active_days >= 7 AND std > 0 AND downloads > mean + 3 * std
