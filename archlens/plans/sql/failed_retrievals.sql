-- Per UTC day: parsed download requests, how many sent data back, and the failed share, over the views retrieve_requests and request_fragments.
WITH served AS (
    SELECT DISTINCT source_file, thread FROM request_fragments WHERE is_data_reply AND size IS NOT NULL
), d AS (
    SELECT CAST(r.ts AS DATE) AS day, count(*) AS requests, count(s.thread) AS served
    FROM retrieve_requests r LEFT JOIN served s USING (source_file, thread) GROUP BY ALL
)
SELECT day, requests, served, requests - served AS failed, (requests - served) / requests AS failed_share FROM d
