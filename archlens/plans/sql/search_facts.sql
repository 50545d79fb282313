-- Stored facts from 2024-02-01 (inclusive) to 2024-02-08 (exclusive) UTC whose client is a valid
-- dotted IPv4 address inside 172.16.0.0/12 (172.16.0.0 to 172.31.255.255); over the view stored_facts.
WITH v AS (
    SELECT *, string_split(ip, '.') AS o FROM stored_facts
    WHERE ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-02-08 00:00:00+00'
      AND regexp_matches(ip, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
)
SELECT doc_type, ts, ip, host, size, file, obs_id, thread
FROM v
WHERE greatest(CAST(o[1] AS INTEGER), CAST(o[2] AS INTEGER), CAST(o[3] AS INTEGER), CAST(o[4] AS INTEGER)) <= 255
  AND CAST(o[1] AS INTEGER) = 172 AND CAST(o[2] AS INTEGER) BETWEEN 16 AND 31
