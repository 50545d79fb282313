"""Downloads and uploads rebuilt from a table of log lines, and the reports that need the
request key rather than the finished facts.

Every function takes the raw lines ``(source_file, line_no, line)`` and returns a lazy
DataFrame.  Lines are parsed once into narrow fragments; the raw text never reaches a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.functions.time import utc_day
from archlens.operators import correlate, extract
from archlens.operators.correlate import ACCESS_COLUMNS, KEY
from archlens.sources.log_tree import scan_log_tree


def log_fragments(lines: DataFrame) -> DataFrame:
    """Request fragments of the log files in ``lines``.

    Copies of a line are not removed here: every correlation reduces with idempotent
    aggregates or a final one-row-per-key step, so the shuffle that removing them would
    cost is skipped.
    """
    return extract.fragments(scan_log_tree(lines, distinct=False))


def accesses(lines: DataFrame) -> DataFrame:
    """Every completed download: who fetched which file, when, how large, from which host."""
    return correlate.accesses_from(log_fragments(lines))


def ingests(lines: DataFrame) -> DataFrame:
    """Every successful upload, one row per archived file."""
    return correlate.ingests_from(log_fragments(lines))


def stored_facts_from(frags: DataFrame) -> DataFrame:
    """The rows an import into empty tables stores: one per ``(doc_type, ts, thread, file)``.

    The fragments are used four times; pass staged ones to read and parse the logs only once.
    """
    summary = correlate.key_summary(frags)
    facts = correlate.facts_from(correlate.accesses_from(frags, summary), correlate.ingests_from(frags, summary))
    return correlate.reduce_stored(facts)


def stored_facts(lines: DataFrame) -> DataFrame:
    """``stored_facts_from`` over the request fragments of ``lines``."""
    return stored_facts_from(log_fragments(lines))


def served_not_redirected(lines: DataFrame) -> DataFrame:
    """Downloads served directly: requests with a redirect line of their key are left out."""
    return accesses(lines).where(~F.col("redirected")).drop("redirected")


def accesses_by_millisecond(lines: DataFrame) -> DataFrame:
    """The search store's view of downloads, whose document id is the request time: one row per
    millisecond, the largest size winning, then the smallest source_file, thread and file."""
    return correlate.reduce_stored(accesses(lines), key=["ts"]).select(*ACCESS_COLUMNS)


def failed_retrievals(lines: DataFrame) -> DataFrame:
    """Per UTC day: download requests, how many sent data back, and the failed share."""
    outcomes = correlate.request_outcomes(log_fragments(lines)).where(F.col("kind") == "retrieve")
    return _daily_failures(outcomes, "served")


def failed_archives(lines: DataFrame) -> DataFrame:
    """Per UTC day: upload requests, how many logged a successful archive, and the failed share."""
    outcomes = correlate.request_outcomes(log_fragments(lines)).where(F.col("kind") == "archive")
    return _daily_failures(outcomes, "succeeded")


def _daily_failures(outcomes: DataFrame, ok_name: str) -> DataFrame:
    daily = outcomes.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("ok")).alias(ok_name)
    )
    failed = F.col("requests") - F.col(ok_name)
    return daily.select("day", "requests", ok_name, failed.alias("failed"), (failed / F.col("requests")).alias("failed_share"))


def repeated_archives(lines: DataFrame) -> DataFrame:
    """Files archived successfully more than once, with the first and last upload time."""
    return correlate.repeated_archives_from(log_fragments(lines))


def reused_threads(lines: DataFrame) -> DataFrame:
    """Thread names that carry two or more request lines within one log file."""
    rl = extract.request_lines(scan_log_tree(lines, distinct=False), distinct=False)
    requests = rl.where(F.col("is_retrieve") | F.col("is_archive")).select(*KEY, "line_no").distinct()
    per_key = requests.groupBy(*KEY).agg(
        F.count("*").alias("n_requests"), F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no")
    )
    return per_key.where(F.col("n_requests") >= 2)


def transfer_stats(lines: DataFrame) -> DataFrame:
    """Each completed download with the transfer time and reported rate of its request key.

    ``seconds`` and ``rate`` are the largest values of the key's transfer lines, NULL when
    it has none.  The transfer side is reduced to one row per key before the join.
    """
    scanned = scan_log_tree(lines, distinct=False)
    per_key = extract.transfer_lines(scanned).groupBy(*KEY).agg(
        F.max("seconds").alias("seconds"), F.max("rate").alias("rate")
    )
    facts_ = correlate.accesses_from(extract.fragments(scanned))
    return facts_.join(per_key, KEY, "left").select(
        *KEY, "ts", "file", "size", "seconds", "rate", "ip", "host"
    )
