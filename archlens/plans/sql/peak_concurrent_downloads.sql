-- The most downloads under way at once per host and UTC day, by counting at the start of each, and the length of the
-- stretches that they cover; over the view timed_downloads.
WITH spans AS (
    SELECT host, epoch_us(ts) AS b, epoch_us(ts) + CAST(round(CAST(seconds AS DECIMAL(30, 9)), 3) * 1000000 AS BIGINT) AS e
    FROM timed_downloads WHERE round(CAST(seconds AS DECIMAL(30, 9)), 3) > 0
), days AS (
    SELECT host, b, e, unnest(range(b // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM spans
), clipped AS (
    SELECT host, d, greatest(b, d * 86400000000) AS b, least(e, (d + 1) * 86400000000) AS e FROM days
), counts AS (
    SELECT s.host, s.d, s.b, count(*) AS n
    FROM (SELECT DISTINCT host, d, b FROM clipped) s JOIN clipped o ON o.host IS NOT DISTINCT FROM s.host AND o.d = s.d AND o.b <= s.b AND o.e > s.b
    GROUP BY ALL
), peaks AS (
    SELECT host, d, max(n) AS peak, arg_min(b, (-n, b)) AS at FROM counts GROUP BY ALL
), fresh AS (
    SELECT host, d, e - greatest(b, coalesce(max(e) OVER (PARTITION BY host, d ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), b)) AS added
    FROM clipped
), busy AS (SELECT host, d, sum(greatest(added, 0)) / 1000000 AS busy_s FROM fresh GROUP BY ALL)
SELECT p.host, DATE '1970-01-01' + CAST(p.d AS INTEGER) AS day, p.peak, make_timestamp(p.at) AS peak_ts, b.busy_s
FROM peaks p JOIN busy b ON b.host IS NOT DISTINCT FROM p.host AND b.d = p.d
