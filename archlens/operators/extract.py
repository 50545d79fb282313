"""Narrow the log to request lines and parse them into typed request fragments.

``request_lines`` keeps INFO lines that name a thread and carry at least one marker,
and flags every kind a line carries.  ``fragments`` parses, in one narrow projection,
the fields of every kind a line carries; each field is only evaluated on lines of its
kind.  The per-kind tables (``retrieve_requests`` ... ``reply_ips``) and the rejects
are filters and projections of the fragments, so any set of them costs one scan.
All parsing uses built-in expressions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import (
    ARCHIVED_FILE_RE,
    CLIENT_FIELD_RE,
    CLIENT_IP_RE,
    FILE_FIELD_RE,
    HOST_FIELD_RE,
    INFO_TAG,
    LOCATED_TAG,
    MARKERS,
    REPLY_IP_RE,
    SIZE_RE,
    THREAD_TAG,
    TRANSFER_RE,
    TRANSFER_TAG,
    TS_RE,
    before_last,
    before_last_thread,
    field_after,
    last_group,
    line_instant,
    located_host,
    obs_id_of,
    obs_ts_of,
    thread_of,
    to_long,
    utc_instant,
)

KEY = ["source_file", "thread"]
FLAGS = [f"is_{kind}" for kind in MARKERS]


def _flag(kind: str) -> Column:
    return F.col(f"is_{kind}")


def request_lines(lines: DataFrame, distinct: bool = True, keep_line: bool = False) -> DataFrame:
    """INFO lines that name a thread and carry a marker, with the thread key and one flag per kind.

    ``thread`` is all text after the last ``Thread-`` (closing bracket and blanks kept).
    With ``distinct`` rows repeated at the same ``(source_file, line_no)`` appear once;
    the filter runs first, so only request lines reach that shuffle.
    """
    line = F.col("line")
    any_marker = reduce(or_, [line.contains(m) for m in MARKERS.values()])
    out = lines.where(line.contains(INFO_TAG) & line.contains(THREAD_TAG) & any_marker).select(
        "source_file",
        "line_no",
        thread_of(line).alias("thread"),
        *[line.contains(m).alias(f"is_{k}") for k, m in MARKERS.items()],
        "line",
    )
    if distinct:
        out = out.dropDuplicates(["source_file", "line_no"])
    return out if keep_line else out.drop("line")


def fragments(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Request lines with every field of every kind they carry parsed (NULL where not parsed).

    Columns: ``source_file, line_no, thread, line`` and the ``is_*`` flags, then
    ``r_ts, r_ip, r_file, r_host, r_ok`` (retrieve), ``a_ts, a_ip`` (archive),
    ``loc_present, loc_host`` (located), ``size`` (data reply or archive size),
    ``af_file, af_ok`` (archive ok) and ``reply_ip`` (HTTP reply).
    """
    rl = request_lines(lines, distinct=distinct, keep_line=True)
    line = F.col("line")
    before = before_last_thread(line)
    return _with_download_request(rl).select(
        *rl.columns,
        "r_ts",
        "r_ip",
        "r_file",
        "r_host",
        "r_ok",
        F.when(_flag("archive"), line_instant(line)).alias("a_ts"),
        F.when(_flag("archive"), last_group(before, CLIENT_IP_RE)).alias("a_ip"),
        (_flag("located") & before.contains(LOCATED_TAG)).alias("loc_present"),
        F.when(_flag("located"), located_host(before)).alias("loc_host"),
        F.when(_flag("data_reply") | _flag("archive_size"), to_long(F.regexp_extract(before, SIZE_RE, 1))).alias("size"),
        F.when(_flag("archive_ok"), last_group(before, ARCHIVED_FILE_RE)).alias("af_file"),
        F.when(_flag("http_reply"), last_group(before, REPLY_IP_RE)).alias("reply_ip"),
    ).withColumn("af_ok", F.col("af_file").isNotNull() & obs_id_of(F.col("af_file")).isNotNull())


def _with_download_request(rl: DataFrame) -> DataFrame:
    """Time, client address, file and host of download requests, as ``r_ts, r_ip, r_file, r_host``, and ``r_ok``.

    The fields come in this order, so each is searched for in the text before the next one,
    from the last to the first.  A host that stands before the file is not the request's.  Every
    step is a column that later steps use, and the results leave through ``inline``: Spark would
    otherwise copy the steps into each other, and into filters on the results.
    """
    text = F.when(_flag("retrieve"), before_last_thread(F.col("line")))
    steps = rl.withColumn("_text", text).withColumn("_before_host", before_last(F.col("_text"), HOST_FIELD_RE))
    has_host = F.col("_before_host").rlike(FILE_FIELD_RE)
    steps = steps.withColumn("_has_host", has_host).withColumn("_named", F.when(F.col("_has_host"), F.col("_before_host")).otherwise(F.col("_text")))
    steps = steps.withColumn("_before_file", before_last(F.col("_named"), FILE_FIELD_RE))
    steps = steps.withColumn("_before_client", before_last(F.col("_before_file"), CLIENT_FIELD_RE))
    parsed = steps.select(
        *rl.columns,
        F.when(F.col("_before_client").rlike(f"^{TS_RE}"), utc_instant(F.left("_before_client", F.lit(23)))).alias("_ts"),
        field_after(F.col("_before_file"), F.col("_before_client"), CLIENT_FIELD_RE).alias("_ip"),
        field_after(F.col("_named"), F.col("_before_file"), FILE_FIELD_RE).alias("_file"),
        F.when(F.col("_has_host"), field_after(F.col("_text"), F.col("_before_host"), HOST_FIELD_RE)).alias("_host"),
    )
    ts = F.col("_ts")
    fields = [F.when(ts.isNotNull(), F.col(f"_{name}")).alias(f"r_{name}") for name in ("ts", "ip", "file", "host")]
    ok = F.coalesce(ts.isNotNull() & obs_id_of(F.col("_file")).isNotNull(), F.lit(False))
    return parsed.select(*rl.columns, F.inline(F.array(F.struct(*fields, ok.alias("r_ok")))))


def _distinct_lines(frags: DataFrame, cols: list[str]) -> DataFrame:
    return frags.select(*cols).dropDuplicates(["source_file", "line_no"])


def retrieve_requests(frags: DataFrame) -> DataFrame:
    """Download requests that parse: time, client address, file, observation and optional host."""
    out = frags.where(_flag("retrieve") & F.col("r_ok")).select(
        "source_file",
        "line_no",
        "thread",
        F.col("r_ts").alias("ts"),
        F.col("r_ip").alias("ip"),
        F.col("r_file").alias("file"),
        obs_id_of(F.col("r_file")).alias("obs_id"),
        obs_ts_of(F.col("r_file")).alias("obs_ts"),
        F.col("r_host").alias("host"),
    )
    return out.dropDuplicates(["source_file", "line_no"])


def located_hosts(frags: DataFrame) -> DataFrame:
    """Storage host on which a requested file was found (NULL when the text is empty)."""
    out = frags.where(F.col("loc_present")).select("source_file", "line_no", "thread", F.col("loc_host").alias("host"))
    return out.dropDuplicates(["source_file", "line_no"])


def redirects(frags: DataFrame) -> DataFrame:
    """Lines saying that a request was redirected to another host."""
    return _distinct_lines(frags.where(_flag("redirect")), ["source_file", "line_no", "thread"])


def data_replies(frags: DataFrame) -> DataFrame:
    """Bytes sent back to a downloading client (last ``size: N`` before the thread)."""
    out = frags.where(_flag("data_reply") & F.col("size").isNotNull())
    return _distinct_lines(out, ["source_file", "line_no", "thread", "size"])


def archive_requests(frags: DataFrame) -> DataFrame:
    """Upload requests with a real time stamp, and the client address when logged."""
    out = frags.where(_flag("archive") & F.col("a_ts").isNotNull()).select(
        "source_file", "line_no", "thread", F.col("a_ts").alias("ts"), F.col("a_ip").alias("ip")
    )
    return out.dropDuplicates(["source_file", "line_no"])


def archive_sizes(frags: DataFrame) -> DataFrame:
    """Size of an upload, read as on data replies."""
    out = frags.where(_flag("archive_size") & F.col("size").isNotNull())
    return _distinct_lines(out, ["source_file", "line_no", "thread", "size"])


def archived_files(frags: DataFrame) -> DataFrame:
    """Stored file name of a successful upload and its observation."""
    out = frags.where(_flag("archive_ok") & F.col("af_ok")).select(
        "source_file",
        "line_no",
        "thread",
        F.col("af_file").alias("file"),
        obs_id_of(F.col("af_file")).alias("obs_id"),
        obs_ts_of(F.col("af_file")).alias("obs_ts"),
    )
    return out.dropDuplicates(["source_file", "line_no"])


def reply_ips(frags: DataFrame) -> DataFrame:
    """Address an upload's reply went to, kept as written."""
    out = frags.where(_flag("http_reply") & F.col("reply_ip").isNotNull()).select(
        "source_file", "line_no", "thread", F.col("reply_ip").alias("ip")
    )
    return out.dropDuplicates(["source_file", "line_no"])


def _failed_kinds() -> list[tuple[str, Column]]:
    """Each rejectable kind with the condition under which a line of that kind fails to parse."""
    return [
        ("retrieve", _flag("retrieve") & ~F.col("r_ok")),
        ("archive", _flag("archive") & F.col("a_ts").isNull()),
        ("data_reply", _flag("data_reply") & F.col("size").isNull()),
        ("archive_size", _flag("archive_size") & F.col("size").isNull()),
        ("archive_ok", _flag("archive_ok") & ~F.col("af_ok")),
        ("http_reply", _flag("http_reply") & F.col("reply_ip").isNull()),
    ]


def any_failed(frags: DataFrame) -> Column:
    """True for fragments that fail the pattern of at least one kind they carry."""
    return reduce(or_, [cond for _, cond in _failed_kinds()])


def parse_rejects(frags: DataFrame) -> DataFrame:
    """Lines that carry a kind's marker but fail its pattern, one row per (line, kind).

    Located and redirect lines are never rejected; an invalid observation stamp does
    not reject.  Repeated rows of one line are reduced before the rejects are expanded.
    """
    failed = _failed_kinds()
    kinds = F.filter(F.array(*[F.when(cond, F.lit(kind)) for kind, cond in failed]), lambda k: k.isNotNull())
    narrowed = frags.where(any_failed(frags)).select("source_file", "line_no", "line", kinds.alias("_kinds"))
    return narrowed.dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", F.explode("_kinds").alias("kind"), "line"
    )


def transfer_lines(lines: DataFrame) -> DataFrame:
    """INFO lines naming a thread that report a transfer: ``KEY, seconds, rate`` (rate optional)."""
    line = F.col("line")
    before = before_last_thread(line)
    narrowed = lines.where(line.contains(INFO_TAG) & line.contains(THREAD_TAG) & line.contains(TRANSFER_TAG))
    parsed = narrowed.select(
        "source_file",
        thread_of(line).alias("thread"),
        F.nullif(F.regexp_extract(before, TRANSFER_RE, 1), F.lit("")).cast("double").alias("seconds"),
        F.nullif(F.regexp_extract(before, TRANSFER_RE, 2), F.lit("")).cast("double").alias("rate"),
    )
    return parsed.where(F.col("seconds").isNotNull())
