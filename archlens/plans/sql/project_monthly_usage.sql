-- Monthly downloads per owning project (single normalised code per observation, else NULL), over the view accesses.
WITH p AS (
    SELECT obs_id, CASE WHEN count(DISTINCT upper(trim(project_code))) = 1 THEN min(upper(trim(project_code))) END AS project_code
    FROM observations GROUP BY obs_id
)
SELECT CAST(date_trunc('month', a.ts) AS DATE) AS month, p.project_code, count(*) AS downloads,
       CAST(sum(a.size) AS BIGINT) AS bytes, count(DISTINCT a.ip) AS clients, count(DISTINCT a.obs_id) AS observations
FROM accesses a LEFT JOIN p USING (obs_id) GROUP BY ALL
