-- Observation ids whose catalogue rows disagree after normalising project codes.
SELECT obs_id, count(*) AS rows,
       count(DISTINCT (upper(trim(project_code)), obs_start, duration_s, obs_mode)) AS distinct_rows,
       count(DISTINCT upper(trim(project_code))) AS projects
FROM observations GROUP BY obs_id
HAVING count(DISTINCT (upper(trim(project_code)), obs_start, duration_s, obs_mode)) > 1
