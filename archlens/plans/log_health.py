"""Health reports over the raw log lines: per-file summaries, duplicated content, lines
written late, and warning and error counts per node.

All reports read the lines table directly.  Where a report must remove copies of a line
(rows equal in ``source_file, line_no``), it first narrows the lines to the few columns
and rows it needs, so the de-duplicating shuffle carries as little as possible.  None of
them partitions by file alone: the live, never-rotated file holds a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import TS_RE, is_log_file, line_instant, node_of
from archlens.functions.time import utc_day, utc_hour
from archlens.operators import extract
from archlens.operators.ordered import running_max
from archlens.sources.log_tree import scan_log_tree

ALERT_LEVELS = ["WARNING", "ERROR", "CRITICAL"]
ERROR_LEVELS = ["ERROR", "CRITICAL"]
LINE_BLOCK = 1 << 16


def stamped_level(line: Column) -> Column:
    """Level of a line that starts with a real instant followed by `` [``: the text up to the
    next ``]``; NULL for untimed lines."""
    timed = line_instant(line).isNotNull() & (F.substring(line, 24, 2) == F.lit(" ["))
    rest = F.substring(line, 26, F.length(line))
    return F.when(timed & rest.contains("]"), F.substring_index(rest, "]", 1))


def is_timed(line: Column) -> Column:
    """Starts with a real instant ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by `` [``."""
    return line_instant(line).isNotNull() & (F.substring(line, 24, 2) == F.lit(" ["))


def log_file_summary(lines: DataFrame) -> DataFrame:
    """Per log file: lines, untimed lines, first and last timed instant, warnings and errors."""
    line = F.col("line")
    parsed = (
        lines.where(is_log_file(F.col("source_file")))
        .select(
            "source_file",
            "line_no",
            is_timed(line).alias("_timed"),
            F.when(is_timed(line), line_instant(line)).alias("_ts"),
            stamped_level(line).alias("_level"),
        )
        .dropDuplicates(["source_file", "line_no"])
    )
    return parsed.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("_timed")).alias("n_untimed"),
        F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts"),
        F.count_if(F.col("_level") == "WARNING").alias("n_warning"),
        F.count_if(F.col("_level").isin(*ERROR_LEVELS)).alias("n_error"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per file (any name): rows, distinct line numbers, re-delivered rows, and lines equal to
    the line just before them.

    The comparison with the previous line is an equi-join on ``(source_file, line_no)``
    against the table shifted by one line, on a SHA-256 digest of the text, so a busy file
    is spread over many tasks by line number and the text itself is not shuffled.
    """
    digest = lines.select("source_file", "line_no", F.sha2(F.col("line"), 256).alias("_h"))
    per_line = digest.dropDuplicates(["source_file", "line_no"])
    shifted = per_line.select("source_file", (F.col("line_no") + 1).alias("line_no"), "_h")
    repeated = per_line.join(shifted, ["source_file", "line_no", "_h"], "inner").groupBy("source_file").agg(
        F.count("*").alias("n_repeated")
    )
    counts = lines.groupBy("source_file").agg(
        F.count("*").alias("n_rows"), F.count_distinct("line_no").alias("n_lines")
    )
    joined = counts.join(repeated, "source_file", "left").select(
        "source_file",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"),
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
    )
    return joined.where((F.col("n_redelivered") > 0) | (F.col("n_repeated") > 0))


def out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Timed lines stamped earlier than some line before them in the same file, with the
    latest earlier stamp and the lag in milliseconds.

    The latest earlier stamp is a running maximum along line numbers, computed per block
    of 65,536 line numbers so the live file is spread over many tasks.
    """
    stamped = lines.where(is_log_file(F.col("source_file"))).select(
        "source_file", "line_no", line_instant(F.col("line")).alias("ts")
    )
    timed = stamped.where(F.col("ts").isNotNull()).dropDuplicates(["source_file", "line_no"])
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    with_prev = running_max(timed, ["source_file"], "line_no", F.col("ts"), block, "prev_max_ts", inclusive=False)
    late = with_prev.where(F.col("ts") < F.col("prev_max_ts"))
    return late.select(
        "source_file", "line_no", "ts", "prev_max_ts",
        (F.unix_millis("prev_max_ts") - F.unix_millis("ts")).alias("lag_ms"),
    )


def alert_lines(lines: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Log-file lines stamped with one of ``levels`` (exact, case-sensitive), one row per line:
    ``source_file, line_no, node, ts, level``.  The level filter runs before copies are removed."""
    levels = ALERT_LEVELS if levels is None else levels
    line = F.col("line")
    pattern = rf"^{TS_RE} \[({'|'.join(levels)})\]"
    narrowed = lines.where(is_log_file(F.col("source_file")) & line.rlike(pattern)).select(
        "source_file", "line_no", line_instant(line).alias("ts"), F.regexp_extract(line, pattern, 1).alias("level")
    )
    return (
        narrowed.where(F.col("ts").isNotNull())
        .dropDuplicates(["source_file", "line_no"])
        .select("source_file", "line_no", node_of(F.col("source_file")).alias("node"), "ts", "level")
    )


def error_counts_hourly(lines: DataFrame) -> DataFrame:
    """Warnings and errors per (node, UTC hour, level)."""
    return alert_lines(lines).groupBy("node", utc_hour(F.col("ts")).alias("hour"), "level").agg(
        F.count("*").alias("n")
    )


def error_rate_by_node(lines: DataFrame) -> DataFrame:
    """Per (node, UTC day): request lines handled, error lines, and errors per request."""
    errors = alert_lines(lines, ERROR_LEVELS).groupBy("node", utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("errors")
    )
    rl = extract.request_lines(scan_log_tree(lines, distinct=False), distinct=False, keep_line=True)
    requests = (
        rl.where(F.col("is_retrieve") | F.col("is_archive"))
        .select("source_file", "line_no", line_instant(F.col("line")).alias("ts"))
        .where(F.col("ts").isNotNull())
        .dropDuplicates(["source_file", "line_no"])
        .select(node_of(F.col("source_file")).alias("node"), "ts")
        .groupBy("node", utc_day(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("requests"))
    )
    joined = requests.join(errors, ["node", "day"], "full")
    req = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    err = F.coalesce(F.col("errors"), F.lit(0)).cast("bigint")
    return joined.select(
        "node", "day", req.alias("requests"), err.alias("errors"),
        F.when(req > 0, err / req).alias("error_rate"),
    )
