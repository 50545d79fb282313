"""End-to-end jobs over tables of log lines and the fact tables built from them."""
