-- Downloads, bytes and distinct clients per client /24 network of valid IPv4 addresses, over the view accesses.
WITH v AS (
    SELECT *, string_split(ip, '.') AS o FROM accesses
    WHERE regexp_matches(ip, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
)
SELECT CAST(o[1] AS INTEGER) || '.' || CAST(o[2] AS INTEGER) || '.' || CAST(o[3] AS INTEGER) || '.0/24' AS network,
       count(*) AS downloads, CAST(sum(size) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients
FROM v
WHERE greatest(CAST(o[1] AS INTEGER), CAST(o[2] AS INTEGER), CAST(o[3] AS INTEGER), CAST(o[4] AS INTEGER)) <= 255
GROUP BY ALL
