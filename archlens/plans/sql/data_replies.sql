-- Sizes of data sent back to downloading clients, over the view request_fragments.
SELECT source_file, line_no, thread, size FROM request_fragments WHERE is_data_reply AND size IS NOT NULL
