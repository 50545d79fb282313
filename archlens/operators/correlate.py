"""Correlate request fragments into downloads and uploads.

Every fragment carries the request key ``(source_file, thread)``.  The lookup sides of
the correlation (data-reply sizes, located hosts, redirects, upload sizes, reply
addresses, the first upload request) each reduce to one value per key, so they are
computed together in a single grouped aggregation, ``key_summary``, which Spark
pre-aggregates on the map side before its one shuffle on the key.  Requests and
archived-file lines then meet that summary in one equi-join on the key.  No side of a
join is ever multiplied by another: a key that reuses its thread name for thousands of
requests still produces one summary row, so no pair explosion can happen.

All functions take the fragment table of ``extract.fragments`` (or the same columns
from the JSON record import) and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import MARKERS, obs_id_of, obs_ts_of
from archlens.functions.time import utc_day
from archlens.operators.dedup import keep_first

KEY = ["source_file", "thread"]

ACCESS_COLUMNS = ["ts", "ip", "host", "size", "file", "obs_id", "obs_ts", "redirected", "source_file", "thread"]
INGEST_COLUMNS = ["ts", "ip", "size", "file", "obs_id", "obs_ts", "source_file", "thread"]
FACT_COLUMNS = [
    "doc_type", "ts", "ip", "host", "size", "file", "obs_id", "obs_ts", "redirected", "source_file", "thread", "day",
]
FACT_KEY = ["doc_type", "ts", "thread", "file"]


def key_summary(frags: DataFrame) -> DataFrame:
    """One row per request key with every lookup value the correlations need.

    ``served_size`` largest data-reply size, ``located`` smallest non-empty located host,
    ``redirected`` any redirect line, ``upload_size`` largest archive size, ``reply_ip``
    smallest reply address, ``has_archived`` any parsed archive-ok line, ``first_upload``
    the earliest upload request as ``struct(ts, ip)`` (a logged address preferred on equal
    times).  All aggregates are idempotent, so repeated rows of a line change nothing.  Lines that
    are download requests and nothing else add no value, and keys that have only these get no row.
    """
    c = F.col
    frags = frags.where(reduce(or_, [c(f"is_{kind}") for kind in MARKERS if kind != "retrieve"]))
    first_upload = F.when(
        c("is_archive") & c("a_ts").isNotNull(),
        F.struct(c("a_ts").alias("ts"), c("a_ip").isNull().alias("_no_ip"), c("a_ip").alias("ip")),
    )
    return frags.groupBy(*KEY).agg(
        F.max(F.when(c("is_data_reply"), c("size"))).alias("served_size"),
        F.min(F.when(c("is_located"), c("loc_host"))).alias("located"),
        F.bool_or(c("is_redirect")).alias("redirected"),
        F.max(F.when(c("is_archive_size"), c("size"))).alias("upload_size"),
        F.min(F.when(c("is_http_reply"), c("reply_ip"))).alias("reply_ip"),
        F.bool_or(c("is_archive_ok") & c("af_ok")).alias("has_archived"),
        F.min(first_upload).alias("first_upload"),
    )


def retrieve_rows(frags: DataFrame) -> DataFrame:
    """Parsed download requests: ``KEY, ts, ip, file, obs_id, obs_ts, own_host`` (repeats kept)."""
    c = F.col
    return frags.where(c("is_retrieve") & c("r_ok")).select(
        *KEY,
        c("r_ts").alias("ts"),
        c("r_ip").alias("ip"),
        c("r_file").alias("file"),
        obs_id_of(c("r_file")).alias("obs_id"),
        obs_ts_of(c("r_file")).alias("obs_ts"),
        c("r_host").alias("own_host"),
    )


def accesses_from(frags: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Completed downloads: parsed requests whose key has a data reply with a size.

    ``size`` is the key's largest reply size, ``host`` the request's own host or else the
    key's smallest located host, ``redirected`` whether the key has a redirect line (the
    request is kept either way).  One row per ``(source_file, thread, ts, file)``; where
    several request lines give one, the smallest ip wins, then the smallest host.
    """
    summary = key_summary(frags) if summary is None else summary
    served = summary.where(F.col("served_size").isNotNull()).select(*KEY, "served_size", "located", "redirected")
    joined = retrieve_rows(frags).join(served, KEY, "inner")
    host = F.coalesce(F.col("own_host"), F.col("located"))
    pick = F.min(F.struct(F.col("ip"), host.isNull().alias("_no_host"), host.alias("host")))
    # The join leaves rows hash-partitioned on KEY, which already clusters this grouping.
    reduced = joined.groupBy(*KEY, "ts", "file").agg(
        pick.alias("_pick"),
        F.first("served_size").alias("size"),
        F.first("obs_id").alias("obs_id"),
        F.first("obs_ts").alias("obs_ts"),
        F.first("redirected").alias("redirected"),
    )
    return reduced.select(
        "ts",
        F.col("_pick.ip").alias("ip"),
        F.col("_pick.host").alias("host"),
        "size",
        "file",
        "obs_id",
        "obs_ts",
        F.coalesce(F.col("redirected"), F.lit(False)).alias("redirected"),
        *KEY,
    )


def ingest_successes(frags: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Every success of an upload, before one is chosen per file.

    Each parsed archive-ok line of a key with an upload request is a success of its file,
    dated by the key's earliest upload request; its ``ip`` is the request's address or else
    the key's smallest reply address.  Columns ``ts, ip, size, file, source_file, thread``.
    """
    summary = key_summary(frags) if summary is None else summary
    c = F.col
    requested = summary.where(c("first_upload").isNotNull()).select(*KEY, "first_upload", "upload_size", "reply_ip")
    files = frags.where(c("is_archive_ok") & c("af_ok")).select(*KEY, c("af_file").alias("file"))
    return files.join(requested, KEY, "inner").select(
        c("first_upload.ts").alias("ts"),
        F.coalesce(c("first_upload.ip"), c("reply_ip")).alias("ip"),
        c("upload_size").alias("size"),
        "file",
        *KEY,
    )


def choose_ingests(successes: DataFrame) -> DataFrame:
    """One success per file: the first by ``ts, source_file, thread, size desc (NULL last)``."""
    c = F.col
    kept = keep_first(successes, ["file"], [("ts", "asc"), ("source_file", "asc"), ("thread", "asc"), ("size", "desc")])
    return kept.select(
        "ts", "ip", "size", "file", obs_id_of(c("file")).alias("obs_id"), obs_ts_of(c("file")).alias("obs_ts"), *KEY
    )


def ingests_from(frags: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Successful uploads, one row per archived file (``ingest_successes``, then ``choose_ingests``)."""
    return choose_ingests(ingest_successes(frags, summary))


def facts_from(accesses: DataFrame, ingests: DataFrame) -> DataFrame:
    """Both fact kinds as one table with ``doc_type`` and the UTC ``day`` partition column."""
    access = accesses.select(F.lit("access").alias("doc_type"), *ACCESS_COLUMNS)
    ingest = ingests.select(
        F.lit("ingest").alias("doc_type"),
        *[F.col(n) if n in INGEST_COLUMNS else F.lit(None).cast(t).alias(n) for n, t in _ACCESS_TYPES],
    )
    return access.unionByName(ingest).withColumn("day", utc_day(F.col("ts"))).select(*FACT_COLUMNS)


_ACCESS_TYPES = [
    ("ts", "timestamp"),
    ("ip", "string"),
    ("host", "string"),
    ("size", "bigint"),
    ("file", "string"),
    ("obs_id", "bigint"),
    ("obs_ts", "timestamp"),
    ("redirected", "boolean"),
    ("source_file", "string"),
    ("thread", "string"),
]


def reduce_stored(facts: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per stored key (default ``doc_type, ts, thread, file``): the largest size
    (NULL last), then the smallest ``source_file``, then ``thread``, then ``file``."""
    key = FACT_KEY if key is None else key
    order = [("size", "desc"), ("source_file", "asc"), ("thread", "asc"), ("file", "asc")]
    return keep_first(facts, key, [o for o in order if o[0] not in key]).select(*facts.columns)


def request_outcomes(frags: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Every distinct request line with whether its key was completed.

    Columns ``source_file, line_no, thread, kind ('retrieve' | 'archive'), ts, ok``:
    a download request is ok when its key has a data reply with a size, an upload request
    when its key has a parsed archived file.
    """
    summary = key_summary(frags) if summary is None else summary
    c = F.col
    retrieve = frags.where(c("is_retrieve") & c("r_ok")).select(
        *KEY, "line_no", F.lit("retrieve").alias("kind"), c("r_ts").alias("ts")
    )
    archive = frags.where(c("is_archive") & c("a_ts").isNotNull()).select(
        *KEY, "line_no", F.lit("archive").alias("kind"), c("a_ts").alias("ts")
    )
    lines = retrieve.unionByName(archive).dropDuplicates(["source_file", "line_no", "kind"])
    flags = summary.select(
        *KEY, c("served_size").isNotNull().alias("_served"), F.coalesce(c("has_archived"), F.lit(False)).alias("_archived")
    )
    joined = lines.join(flags, KEY, "left")
    ok = F.when(c("kind") == "retrieve", c("_served")).otherwise(c("_archived"))
    return joined.select("source_file", "line_no", "thread", "kind", "ts", F.coalesce(ok, F.lit(False)).alias("ok"))


def repeated_archives_from(frags: DataFrame) -> DataFrame:
    """Files archived successfully more than once.

    A success pairs an upload request with an archive-ok line of the same key.  The
    distinct ``(source_file, thread, ts)`` of a file's successes are counted by adding,
    over the keys that archived the file, the number of distinct request times of each
    key, so no request is ever paired with each archive-ok line.
    """
    c = F.col
    per_ts = frags.where(c("is_archive") & c("a_ts").isNotNull()).select(*KEY, "a_ts").distinct()
    per_key = per_ts.groupBy(*KEY).agg(
        F.count("*").alias("n_ts"), F.min("a_ts").alias("first_ts"), F.max("a_ts").alias("last_ts")
    )
    files = frags.where(c("is_archive_ok") & c("af_ok")).select(*KEY, c("af_file").alias("file")).dropDuplicates()
    per_file = files.join(per_key, KEY, "inner").groupBy("file").agg(
        F.sum("n_ts").alias("n_uploads"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    return per_file.where(c("n_uploads") >= 2).select("file", "n_uploads", "first_ts", "last_ts")
