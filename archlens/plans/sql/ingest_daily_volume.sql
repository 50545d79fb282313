-- Daily uploads, bytes, uploads of unknown size and observations touched, over the view ingests.
SELECT CAST(ts AS DATE) AS day, count(*) AS uploads, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size IS NULL) AS unknown_size, count(DISTINCT obs_id) AS observations
FROM ingests GROUP BY ALL
