-- Downloads and uploads per capture mode (one distinct mode per observation, else NULL), over the view stored_facts.
WITH m AS (
    SELECT obs_id, CASE WHEN count(DISTINCT obs_mode) = 1 THEN min(obs_mode) END AS obs_mode
    FROM observations GROUP BY obs_id
)
SELECT m.obs_mode,
       count(*) FILTER (WHERE doc_type = 'access') AS downloads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'access'), 0) AS BIGINT) AS download_bytes,
       count(*) FILTER (WHERE doc_type = 'ingest') AS uploads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'ingest'), 0) AS BIGINT) AS upload_bytes,
       count(DISTINCT f.obs_id) AS observations
FROM stored_facts f LEFT JOIN m USING (obs_id) GROUP BY ALL
