-- The five most downloaded files of each UTC month, over the view accesses.
SELECT month, CAST(rank AS INTEGER) AS rank, file, downloads, bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY downloads DESC, bytes DESC, file) AS rank
    FROM (
        SELECT CAST(date_trunc('month', ts) AS DATE) AS month, file, count(*) AS downloads,
               CAST(sum(size) AS BIGINT) AS bytes
        FROM accesses GROUP BY ALL
    )
) WHERE rank <= 5
