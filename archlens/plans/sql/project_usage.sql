-- Downloads and uploads per owning project, over the view stored_facts.
WITH p AS (
    SELECT obs_id, CASE WHEN count(DISTINCT upper(trim(project_code))) = 1 THEN min(upper(trim(project_code))) END AS project_code
    FROM observations GROUP BY obs_id
)
SELECT p.project_code,
       count(*) FILTER (WHERE doc_type = 'access') AS downloads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'access'), 0) AS BIGINT) AS download_bytes,
       count(*) FILTER (WHERE doc_type = 'ingest') AS uploads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'ingest'), 0) AS BIGINT) AS upload_bytes,
       count(DISTINCT ip) AS clients
FROM stored_facts f LEFT JOIN p USING (obs_id) GROUP BY ALL
