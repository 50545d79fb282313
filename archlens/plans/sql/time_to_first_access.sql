-- Delay from each upload to the first download of the same file at or after it, over the views ingests and accesses.
SELECT i.file, i.ts AS ingest_ts, min(a.ts) AS first_access_ts,
       (epoch_ms(min(a.ts)) - epoch_ms(i.ts)) / 1000.0 AS delay_s
FROM ingests i JOIN accesses a ON a.file = i.file AND a.ts >= i.ts
GROUP BY i.file, i.ts
