"""Sources: the log tree (text files or a table of lines), its listing, and JSON records."""
