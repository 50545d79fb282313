-- Hits of caches of several sizes, by adding up the distinct files between each two downloads of a file; over accesses.
WITH a AS (
    SELECT file, size, max(size) OVER (PARTITION BY file) AS weight, row_number() OVER (ORDER BY ts, source_file, thread, file) AS pos
    FROM accesses
), s AS (SELECT *, lag(pos) OVER (PARTITION BY file ORDER BY pos) AS before FROM a),
needed AS (
    SELECT pos, any_value(size) AS size, sum(weight) AS needed
    FROM (SELECT DISTINCT s.pos, s.size, b.file, b.weight FROM s JOIN a b ON b.pos > s.before AND b.pos <= s.pos)
    GROUP BY pos
)
SELECT capacity, (SELECT count(*) FROM accesses) AS downloads, count(pos) AS hits,
       count(pos) / nullif((SELECT count(*) FROM accesses), 0) AS hit_share, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes_saved
FROM (SELECT CAST(unnest([1e10, 1e11, 1e12, 1e13, 1e14]) AS BIGINT) AS capacity) c LEFT JOIN needed ON needed <= capacity
GROUP BY capacity
