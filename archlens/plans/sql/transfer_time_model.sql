-- Per host, the least-squares line seconds = intercept + slope * size_mb, with its r2,
-- over the view timed_downloads.
WITH pts AS (
    SELECT host, seconds AS y, size / 1000000 AS x,
           avg(size / 1000000) OVER (PARTITION BY host) AS mx, avg(seconds) OVER (PARTITION BY host) AS my
    FROM timed_downloads WHERE seconds IS NOT NULL AND size IS NOT NULL
), s AS (
    SELECT host, count(*) AS n, any_value(mx) AS mx, any_value(my) AS my, sum((x - mx) * (y - my)) AS sxy,
           sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
    FROM pts GROUP BY host
), fit AS (
    SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM s
)
SELECT host, n, slope,
       CASE WHEN slope IS NOT NULL THEN my - slope * mx END AS intercept,
       CASE WHEN slope IS NOT NULL AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM fit
