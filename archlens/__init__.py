"""archlens: Spark jobs that rebuild downloads and uploads from the text logs of
file-archive servers, store them as day-partitioned fact tables, and report on them.

Modules:
    functions   column expressions for the log-line grammar and UTC calendar helpers
    sources     scans of the log tree (text files or a table of lines) and JSON records
    operators   extraction of request fragments, correlation, dedup, sketches, graphs
    plans       end-to-end jobs: facts, the import, reports
    sinks       fact tables with keyed upsert, search-index export
    streaming   the import and alerts as Structured Streaming queries
"""

__version__ = "0.1.0"
