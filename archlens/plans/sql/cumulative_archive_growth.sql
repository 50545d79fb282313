-- Files and bytes archived per day over every day of the period, with running totals, over the view ingests.
WITH d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS files, sum(size) AS bytes FROM ingests GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (
    SELECT cal.day, CAST(coalesce(d.files, 0) AS BIGINT) AS files, CAST(coalesce(d.bytes, 0) AS BIGINT) AS bytes
    FROM cal LEFT JOIN d USING (day)
)
SELECT day, files, bytes,
       CAST(sum(files) OVER w AS BIGINT) AS total_files, CAST(sum(bytes) OVER w AS BIGINT) AS total_bytes
FROM s WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
