-- Storage host named after the last 'Host ID/IP: ' up to the next '/', NULL when empty, over the view request_fragments.
SELECT source_file, line_no, thread,
       nullif(split_part(regexp_extract(before, '^.*Host ID/IP: (.*)$', 1), '/', 1), '') AS host
FROM request_fragments WHERE is_located AND contains(before, 'Host ID/IP: ')
