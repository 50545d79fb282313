"""One wide record per request, keeping apart requests that reuse a thread name.

Within a request key ``(source_file, thread)`` lines are ordered by line number; each
download or upload request line opens a request that owns it and the following lines
up to the next request line.  The owner of every line is a running maximum of request
line numbers along the key (``operators.ordered``), computed in blocks of line numbers
so a key reused for thousands of requests is still spread over many tasks.  A grouped
aggregate per owner then assembles the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.operators.extract import KEY
from archlens.operators.ordered import running_max

LINE_BLOCK = 1 << 16

_COLUMNS = [
    "source_file", "line_no", "thread", "is_retrieve", "is_archive", "is_redirect", "is_data_reply",
    "is_archive_size", "is_archive_ok", "is_located", "r_ok", "r_ts", "r_ip", "r_file", "r_host",
    "a_ts", "a_ip", "loc_host", "size", "af_file", "af_ok",
]

def assemble_requests(frags: DataFrame) -> DataFrame:
    """``source_file, line_no, thread, kind, ts, ip, file, host, size, redirected, ok, n_lines``
    for every request line, from the fragments of ``extract.fragments``."""
    c = F.col
    lines = frags.select(*_COLUMNS).dropDuplicates(["source_file", "line_no"])
    is_request = c("is_retrieve") | c("is_archive")
    block = F.floor(c("line_no") / F.lit(LINE_BLOCK))
    owned = running_max(
        lines, KEY, "line_no", F.when(is_request, c("line_no")), block, "owner", inclusive=True
    ).where(c("owner").isNotNull())
    own = c("line_no") == c("owner")
    retrieve = own & c("is_retrieve")
    archive = own & ~c("is_retrieve") & c("is_archive")
    served = c("is_data_reply") & c("size").isNotNull()
    archived = c("is_archive_ok") & c("af_ok")
    per_request = owned.groupBy(*KEY, "owner").agg(
        F.bool_or(retrieve).alias("_retrieve"),
        F.max(F.when(retrieve & c("r_ok"), F.struct("r_ts", "r_ip", "r_file", "r_host"))).alias("_r"),
        F.max(F.when(archive & c("a_ts").isNotNull(), F.struct("a_ts", "a_ip"))).alias("_a"),
        F.max_by(F.when(archived, c("af_file")), F.when(archived, c("line_no"))).alias("_af"),
        F.min_by(F.when(c("is_located") & c("loc_host").isNotNull(), c("loc_host")),
                 F.when(c("is_located") & c("loc_host").isNotNull(), c("line_no"))).alias("_loc"),
        F.max(F.when(served, c("size"))).alias("_served"),
        F.max(F.when(c("is_archive_size"), c("size"))).alias("_upsize"),
        F.bool_or(c("is_redirect")).alias("redirected"),
        F.bool_or(archived).alias("_archived"),
        F.count("*").alias("n_lines"),
    )
    is_r = c("_retrieve")
    return per_request.select(
        "source_file",
        c("owner").alias("line_no"),
        "thread",
        F.when(is_r, F.lit("retrieve")).otherwise(F.lit("archive")).alias("kind"),
        F.when(is_r, c("_r.r_ts")).otherwise(c("_a.a_ts")).alias("ts"),
        F.when(is_r, c("_r.r_ip")).otherwise(c("_a.a_ip")).alias("ip"),
        F.when(is_r, c("_r.r_file")).otherwise(c("_af")).alias("file"),
        F.coalesce(F.when(is_r, c("_r.r_host")), c("_loc")).alias("host"),
        F.when(is_r, c("_served")).otherwise(c("_upsize")).alias("size"),
        "redirected",
        F.when(is_r, c("_served").isNotNull()).otherwise(c("_archived")).alias("ok"),
        "n_lines",
    )
