-- Lines of log files, one row per (source_file, line_no), over the view scanned_lines.
SELECT source_file, line_no, line FROM scanned_lines
