-- Observation ids of stored facts missing from the catalogue, over the view stored_facts.
SELECT obs_id, count(*) FILTER (WHERE doc_type = 'access') AS downloads,
       count(*) FILTER (WHERE doc_type = 'ingest') AS uploads, count(DISTINCT file) AS files,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_facts
WHERE obs_id IS NOT NULL AND obs_id NOT IN (SELECT obs_id FROM observations)
GROUP BY obs_id
