-- The ten clients with the most bytes downloaded, ranked, over the view accesses.
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, ip) AS INTEGER) AS rank, ip, bytes, downloads FROM (
    SELECT ip, CAST(sum(size) AS BIGINT) AS bytes, count(*) AS downloads FROM accesses GROUP BY ip
) ORDER BY bytes DESC, ip LIMIT 10
