-- Redirect lines of download requests, over the view request_fragments.
SELECT source_file, line_no, thread FROM request_fragments WHERE is_redirect
