-- Downloads and uploads with their bytes per UTC hour, over the view stored_facts.
SELECT date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE doc_type = 'access') AS downloads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'access'), 0) AS BIGINT) AS download_bytes,
       count(*) FILTER (WHERE doc_type = 'ingest') AS uploads,
       CAST(coalesce(sum(size) FILTER (WHERE doc_type = 'ingest'), 0) AS BIGINT) AS upload_bytes
FROM stored_facts GROUP BY ALL
