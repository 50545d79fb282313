"""Grammar of archive-server log lines, written as Spark column expressions.

A request is spread over several lines that end in the same ``[Thread-N]``.  A line
is a request line when it contains ``[INFO]`` and ``Thread-``; its kind is decided by
case-sensitive marker substrings, and a line can be of several kinds.  Every field
must appear before the last ``Thread-`` of the line, and where a label repeats the
last occurrence that still lets the line match wins (greedy gaps).  Each field is
therefore extracted from the text before the last ``Thread-`` with a pattern that
starts with a greedy ``^.*`` gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFO_TAG = "[INFO]"
THREAD_TAG = "Thread-"

# Marker substrings of the request kinds (case-sensitive), in the order the kinds are listed.
MARKERS: dict[str, str] = {
    "retrieve": "path=|RETRIEVE?",
    "located": "Located suitable file for request",
    "redirect": "NGAMS_INFO_REDIRECT",
    "data_reply": "Sending data back to requestor",
    "archive": "path=|QARCHIVE|",
    "archive_size": "Archive Push/Pull",
    "archive_ok": "Successfully handled Archive",
    "http_reply": "HTTP reply sent to:",
}
KINDS = list(MARKERS)
DOWNLOAD_KINDS = ["retrieve", "located", "redirect", "data_reply"]
UPLOAD_KINDS = ["archive", "archive_size", "archive_ok", "http_reply"]

TRANSFER_TAG = "Total time for handling request: "
LOCATED_TAG = "Host ID/IP: "

# Field patterns.
TS_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}"
IPV4_SHAPE_RE = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
HOST_FIELD_RE = r"host=(\S+)"
FILE_FIELD_RE = r"file_id=(\d+_\d+[^|]+)"
CLIENT_FIELD_RE = rf"client_address=\('({IPV4_SHAPE_RE})"
CLIENT_IP_RE = rf"^.*{CLIENT_FIELD_RE}"
SIZE_RE = r"^.*[sS]ize:\s(\d+)"
ARCHIVED_FILE_RE = r"^.*URI:\s(\d+_\d+\S+)"
REPLY_IP_RE = r"^.*HTTP reply sent to: \('([^']+)"
TRANSFER_RE = r"^.*Total time for handling request: (\d+(?:\.\d+)?) s(?:, rate: (\d+(?:\.\d+)?) MB/s)?"
OBS_PARTS_RE = r"^(\d+)_(\d+)"
LEVEL_RE = rf"^{TS_RE} \[([^\]]*)\]"


def thread_of(line: Column) -> Column:
    """All text after the last ``Thread-``, kept verbatim (closing bracket included)."""
    return F.substring_index(line, THREAD_TAG, -1)


def before_last_thread(line: Column) -> Column:
    """The text before the last ``Thread-``, where every field of a request line lives."""
    return F.left(line, F.length(line) - F.length(thread_of(line)) - F.lit(len(THREAD_TAG)))


def utc_instant(text: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSS") -> Column:
    """Parse a zone-less stamp as a UTC instant; NULL unless it is a real calendar instant."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def line_instant(line: Column) -> Column:
    """Instant of the first 23 characters (yyyy-MM-ddTHH:mm:ss.SSS, UTC); NULL when not a real one."""
    head = F.left(line, F.lit(23))
    return F.when(head.rlike(f"^{TS_RE}$"), utc_instant(head))


def line_level(line: Column) -> Column:
    """Level of a timed line: the text between the stamp's ``[`` and the next ``]``; NULL if untimed."""
    level = F.regexp_extract(line, LEVEL_RE, 1)
    return F.when(line_instant(line).isNotNull() & line.rlike(LEVEL_RE), level)


def before_last(text: Column, field: str) -> Column:
    """The text before the last match of ``field``; empty if there is none."""
    return F.regexp_extract(text, f"^(.*){field}", 1)


def field_after(text: Column, before: Column, field: str) -> Column:
    """Group 1 of ``field``, which stands in ``text`` right after ``before``."""
    return F.regexp_extract(F.substr(text, F.length(before) + 1), f"^{field}", 1)


def last_group(text: Column, pattern: str) -> Column:
    """Group 1 of a ``^.*``-prefixed pattern (its last occurrence), NULL when absent or empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def to_long(digits: Column) -> Column:
    """Digits as a signed 64-bit integer; NULL when they do not fit."""
    return digits.try_cast("bigint")


def obs_id_of(file: Column) -> Column:
    """Observation id: the first digit run of a file name, NULL when it does not fit a long."""
    return to_long(F.regexp_extract(file, OBS_PARTS_RE, 1))


def obs_ts_of(file: Column) -> Column:
    """Observation instant: the whole second digit run as yyyyMMddHHmmss, NULL if not a real instant."""
    return utc_instant(F.regexp_extract(file, OBS_PARTS_RE, 2), "yyyyMMddHHmmss")


def located_host(before_thread: Column) -> Column:
    """Host after the last ``Host ID/IP: ``, up to the next ``/``; NULL when empty or absent."""
    tail = F.substring_index(before_thread, LOCATED_TAG, -1)
    host = F.substring_index(tail, "/", 1)
    return F.when(before_thread.contains(LOCATED_TAG), F.nullif(host, F.lit("")))


def node_of(source_file: Column) -> Column:
    """Server node: the path up to its first ``/``."""
    return F.substring_index(source_file, "/", 1)


def is_log_file(source_file: Column, suffix: str = ".nglog") -> Column:
    """Log files by suffix (case-sensitive), leaving out hidden names starting with ``.`` or ``_``."""
    name = F.substring_index(source_file, "/", -1)
    return source_file.endswith(suffix) & ~name.startswith(".") & ~name.startswith("_")


def valid_ipv4(ip: Column) -> Column:
    """True for a dotted IPv4 address: four decimal octets of 1-3 digits, each 0-255."""
    parts = F.split(ip, r"\.")
    shaped = F.coalesce(ip.rlike(rf"^{IPV4_SHAPE_RE}$"), F.lit(False))
    in_range = F.greatest(*[parts[i].cast("int") for i in range(4)]) <= 255
    return shaped & F.coalesce(in_range, F.lit(False))


def ipv4_to_long(ip: Column) -> Column:
    """A valid dotted IPv4 address as an unsigned 32-bit number in a long; NULL otherwise."""
    parts = F.split(ip, r"\.")
    value = (
        F.shiftleft(parts[0].cast("bigint"), 24)
        + F.shiftleft(parts[1].cast("bigint"), 16)
        + F.shiftleft(parts[2].cast("bigint"), 8)
        + parts[3].cast("bigint")
    )
    return F.when(valid_ipv4(ip), value)
