-- Weekly (Monday 00:00 UTC) events, bytes, clients, files and events without a client per direction, over the view stored_facts.
SELECT date_trunc('week', ts) AS bucket_start, doc_type, count(*) AS events,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients, count(DISTINCT file) AS files,
       count(*) FILTER (WHERE ip IS NULL) AS unknown_ip
FROM stored_facts GROUP BY ALL
