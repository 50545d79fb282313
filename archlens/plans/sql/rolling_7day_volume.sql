-- Daily and trailing seven-day download volume over every day of the period, over the view accesses.
WITH d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS downloads, sum(size) AS bytes FROM accesses GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (
    SELECT cal.day, CAST(coalesce(d.downloads, 0) AS BIGINT) AS downloads, CAST(coalesce(d.bytes, 0) AS BIGINT) AS bytes
    FROM cal LEFT JOIN d USING (day)
)
SELECT day, downloads, bytes,
       CAST(sum(downloads) OVER w AS BIGINT) AS downloads_7d, CAST(sum(bytes) OVER w AS BIGINT) AS bytes_7d
FROM s WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
