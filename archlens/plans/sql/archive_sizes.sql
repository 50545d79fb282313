-- Sizes of uploads, over the view request_fragments.
SELECT source_file, line_no, thread, size FROM request_fragments WHERE is_archive_size AND size IS NOT NULL
