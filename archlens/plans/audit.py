"""Reports that follow single requests through the import: what became of every request
line, which hosts downloads were redirected to, and repeated uploads of one file.

All take request fragments (``operators.extract.fragments``).  They read them several
times, so callers pass staged ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import node_of
from archlens.functions.time import utc_day
from archlens.operators import correlate
from archlens.operators.asof import first_after
from archlens.operators.correlate import KEY
from archlens.operators.ordered import running_max, running_totals
from archlens.plans.facts import stored_facts_from

# Host of the last web address that stands before the last thread name of a line.
REDIRECT_TARGET_RE = r"(?s)^.*https?://(?=.*Thread-)([^/?\s]*)"
ATTEMPTS_PER_CHUNK = 65_536


def import_audit(frags: DataFrame) -> DataFrame:
    """Per log file and direction, how many request lines were rejected, unsuccessful, merged or stored.

    A line is rejected if it does not parse, unsuccessful if its request sent no data or
    archived no file, stored if the import has its row, and merged if another row took
    its place.  A line with both request markers counts for both directions.
    """
    c = F.col
    summary = correlate.key_summary(frags)
    # An upload request names no file, so uploads are looked up without one.
    stored = stored_facts_from(frags).select(
        "doc_type", *KEY, "ts", F.when(c("doc_type") == "access", c("file")).otherwise("").alias("file")
    ).distinct().withColumn("_stored", F.lit(True))
    download = F.struct(F.lit("access").alias("doc_type"), c("r_ok").alias("ok"), c("r_ts").alias("ts"), c("r_file").alias("file"))
    upload = F.struct(F.lit("ingest").alias("doc_type"), c("a_ts").isNotNull().alias("ok"), c("a_ts").alias("ts"), F.lit("").alias("file"))
    both = F.array_compact(F.array(F.when(c("is_retrieve"), download), F.when(c("is_archive"), upload)))
    requests = frags.where(c("is_retrieve") | c("is_archive")).select(*KEY, "line_no", F.inline(both)).dropDuplicates(
        ["source_file", "line_no", "doc_type"]
    )
    finished = summary.select(*KEY, c("served_size").isNotNull().alias("_served"), "has_archived")
    success = F.coalesce(F.when(c("doc_type") == "access", c("_served")).otherwise(c("has_archived")), F.lit(False))
    outcome = (
        F.when(~c("ok"), "rejected").when(~success, "unsuccessful").when(c("_stored"), "stored").otherwise("merged")
    )
    judged = requests.join(finished, KEY, "left").join(stored, ["doc_type", *KEY, "ts", "file"], "left").withColumn("_outcome", outcome)
    return judged.groupBy("source_file", "doc_type").agg(
        F.count("*").alias("lines"),
        *[F.count_if(c("_outcome") == name).alias(name) for name in ("rejected", "unsuccessful", "merged", "stored")],
    )


def redirect_targets(frags: DataFrame) -> DataFrame:
    """The distinct hosts each request key was redirected to: ``source_file, thread, to_host``."""
    target = F.nullif(F.regexp_extract("line", REDIRECT_TARGET_RE, 1), F.lit(""))
    return frags.where("is_redirect").select(*KEY, target.alias("to_host")).distinct()


def host_redirect_matrix(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Downloads per UTC day, redirecting server and target host.

    ``requests`` are parsed download requests, ``targets`` those of ``redirect_targets``.
    Requests are counted per key and day first, so a key with many requests and many
    redirects is never expanded into pairs.
    """
    per_key = requests.select(*KEY, "ts", "file").distinct().groupBy(*KEY, utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("_n")
    )
    return per_key.join(targets, KEY).groupBy("day", node_of(F.col("source_file")).alias("from_node"), "to_host").agg(
        F.sum("_n").alias("downloads")
    )


def upload_retry_chains(frags: DataFrame) -> DataFrame:
    """Every upload of the files that were archived more than once, in order for each client.

    ``attempt`` numbers the uploads of one file by one address, ``gap_s`` is the time since
    the one before, ``attempts`` their number and ``clients`` the number of addresses.
    Uploads without a known address form a chain of their own.
    """
    c = F.col
    requests = frags.where(c("is_archive") & c("a_ts").isNotNull()).groupBy(*KEY, c("a_ts").alias("ts")).agg(
        F.min("a_ip").alias("_ip")
    )
    files = frags.where(c("is_archive_ok") & c("af_ok")).select(*KEY, c("af_file").alias("file")).distinct()
    replies = frags.where("is_http_reply").groupBy(*KEY).agg(F.min("reply_ip").alias("_reply_ip"))
    # Logged addresses are never empty, so an empty one stands for an unknown one.
    uploads = requests.join(files, KEY).join(replies, KEY, "left").select(
        "file", F.coalesce("_ip", "_reply_ip", F.lit("")).alias("ip"), "ts", *KEY
    )
    chains = uploads.groupBy("file", "ip").agg(F.count("*").alias("attempts"))
    repeated = chains.groupBy("file").agg(F.count("*").alias("clients"), F.sum("attempts").alias("_uploads")).where("_uploads > 1")
    rows = uploads.join(repeated.drop("_uploads"), "file").join(chains, ["file", "ip"])
    numbered = running_totals(rows, ["file", "ip"], ["ts", *KEY], {"attempt": F.lit(1)}, utc_day(c("ts")))
    block = F.floor(c("attempt") / F.lit(ATTEMPTS_PER_CHUNK))
    gaps = running_max(numbered, ["file", "ip"], "attempt", c("ts"), block, "_before", inclusive=False)
    return gaps.select(
        "file", F.nullif("ip", F.lit("")).alias("ip"), "attempt", "ts",
        ((F.unix_micros("ts") - F.unix_micros("_before")) / F.lit(1_000_000)).alias("gap_s"),
        "attempts", "clients", *KEY,
    )


def redirected_requests(frags: DataFrame) -> DataFrame:
    """Download requests that were redirected, with the server they were sent to: ``KEY, ts, file, ip, to_node``.

    ``to_node`` is the smallest target's name without its port, NULL if the redirects name none.
    """
    node = redirect_targets(frags).groupBy(*KEY).agg(F.substring_index(F.min("to_host"), ":", 1).alias("to_node"))
    requests = frags.where(F.col("is_retrieve") & F.col("r_ok")).groupBy(*KEY, F.col("r_ts").alias("ts"), F.col("r_file").alias("file"))
    return requests.agg(F.min("r_ip").alias("ip")).join(node, KEY)


def redirect_answers(requests: DataFrame, answers: DataFrame, within_s: int = 60) -> DataFrame:
    """What became of redirected requests at the server that they were sent to.

    ``answers`` (``ip, file, to_node, answer_ts, size``) come from the other servers' logs, which
    share no thread or request id with the first.  A request is answered by the earliest answer
    to the same client for the same file within ``within_s`` seconds, if any.
    """
    found = first_after(requests, answers, ["ip", "file", "to_node"], "ts", "answer_ts", within_s, "size")
    wait = (F.unix_micros("answer_ts") - F.unix_micros("ts")) / F.lit(1_000_000)
    return found.select(*KEY, "ts", "file", "ip", "to_node", "answer_ts", wait.alias("wait_s"), "size")
