-- Client download sessions: a new session at a client's first download and after every gap of
-- more than thirty minutes; downloads at equal times stay together; over the view accesses.
WITH t AS (
    SELECT ip, ts, size, file,
           lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev_ts
    FROM accesses
), s AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts > prev_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM t
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS downloads,
       CAST(sum(size) AS BIGINT) AS bytes, count(DISTINCT file) AS files
FROM s GROUP BY ip, session_no
