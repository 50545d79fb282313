-- Uploads of files archived at least twice, numbered per file and address; over archive_requests, archived_files and reply_ips.
WITH r AS (SELECT source_file, thread, ts, min(ip) AS ip FROM archive_requests GROUP BY ALL),
p AS (SELECT source_file, thread, min(ip) AS reply_ip FROM reply_ips GROUP BY ALL),
u AS (
    SELECT DISTINCT f.file, coalesce(r.ip, p.reply_ip) AS ip, r.ts, source_file, thread
    FROM r JOIN archived_files f USING (source_file, thread) LEFT JOIN p USING (source_file, thread)
), several AS (
    SELECT file, count(DISTINCT coalesce(ip, '')) AS clients FROM u GROUP BY file HAVING count(*) >= 2
)
SELECT file, ip, row_number() OVER chain AS attempt, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER chain)) / 1e6 AS gap_s,
       count(*) OVER (PARTITION BY file, ip) AS attempts, clients, source_file, thread
FROM u JOIN several USING (file)
WINDOW chain AS (PARTITION BY file, ip ORDER BY ts, source_file, thread)
