-- Addresses upload replies were sent to, as written, over the view request_fragments.
SELECT source_file, line_no, thread, ip FROM (
    SELECT source_file, line_no, thread,
           nullif(regexp_extract(before, '^.*HTTP reply sent to: \(''([^'']+)', 1), '') AS ip
    FROM request_fragments WHERE is_http_reply
) WHERE ip IS NOT NULL
