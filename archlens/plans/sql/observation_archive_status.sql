-- Per catalogued observation, its archived files and the delay from its start to the first upload; over the view ingests.
WITH o AS (SELECT obs_id, min(obs_start) AS obs_start FROM observations GROUP BY obs_id)
SELECT o.obs_id, o.obs_start, count(i.file) AS files, CAST(coalesce(sum(i.size), 0) AS BIGINT) AS bytes,
       min(i.ts) AS first_archived, max(i.ts) AS last_archived, (epoch_us(min(i.ts)) - epoch_us(o.obs_start)) / 1e6 AS delay_s
FROM o LEFT JOIN ingests i USING (obs_id) GROUP BY o.obs_id, o.obs_start
