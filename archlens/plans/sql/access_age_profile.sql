-- Downloads per band of observation age at download time, over the view accesses.
WITH s AS (SELECT obs_id, min(obs_start) AS obs_start FROM observations GROUP BY obs_id),
a AS (
    SELECT a.*, CAST(floor((epoch_us(a.ts) - epoch_us(s.obs_start)) / 86400000000) AS BIGINT) AS age
    FROM accesses a JOIN s USING (obs_id)
)
SELECT CASE WHEN age < 0 THEN 'before_start' WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29'
            WHEN age < 90 THEN '30-89' WHEN age < 365 THEN '90-364' ELSE '365+' END AS band,
       count(*) AS downloads, CAST(sum(size) AS BIGINT) AS bytes, count(DISTINCT obs_id) AS observations
FROM a GROUP BY ALL
