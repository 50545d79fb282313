-- INFO lines naming a thread that carry a request marker, with the thread key and one flag per kind, over the view request_fragments.
SELECT source_file, line_no, thread, is_retrieve, is_located, is_redirect, is_data_reply, is_archive,
       is_archive_size, is_archive_ok, is_http_reply
FROM request_fragments
WHERE is_retrieve OR is_located OR is_redirect OR is_data_reply OR is_archive OR is_archive_size
   OR is_archive_ok OR is_http_reply
