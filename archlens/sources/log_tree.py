"""Scans of the log tree.

Logs arrive either as a directory tree of text files or as a table of lines
``(source_file, line_no, line)``.  Both scans keep log files by suffix, leave out
hidden names, and tag every line with its file so that equal thread names in
different files stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archlens.functions.grammar import is_log_file

LINE_COLUMNS = ["source_file", "line_no", "line"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_log_tree(lines: DataFrame, suffix: str = ".nglog", distinct: bool = True) -> DataFrame:
    """Lines of log files only, one row per ``(source_file, line_no)`` when ``distinct``.

    Rows equal in ``(source_file, line_no)`` are copies of one line (chunks delivered
    twice).  Jobs whose aggregates ignore repeats pass ``distinct=False`` and skip the
    shuffle that removing them costs.
    """
    out = lines.select(*LINE_COLUMNS).where(is_log_file(F.col("source_file"), suffix))
    return out.dropDuplicates(["source_file", "line_no"]) if distinct else out


def files_modified_since(listing: DataFrame, epoch_s: int) -> DataFrame:
    """Paths of the listing whose mtime, cut down to whole seconds, is strictly after ``epoch_s``."""
    mtime_s = F.floor(F.unix_micros(F.col("mtime")) / F.lit(1_000_000))
    return listing.where(mtime_s > F.lit(epoch_s)).select(F.col("path").alias("source_file"))


def scan_log_tree_since(
    lines: DataFrame, listing: DataFrame, epoch_s: int, suffix: str = ".nglog", distinct: bool = True
) -> DataFrame:
    """Lines of the log files modified after ``epoch_s``; files missing from the listing are not read.

    The listing has one row per file, so the semi-join is planned as a broadcast when
    its measured size allows and as a shuffle join otherwise.
    """
    recent = files_modified_since(listing, epoch_s)
    scanned = lines.select(*LINE_COLUMNS).where(is_log_file(F.col("source_file"), suffix))
    out = scanned.join(recent, "source_file", "left_semi")
    return out.dropDuplicates(["source_file", "line_no"]) if distinct else out


def read_log_tree(spark: SparkSession, root: str, glob: str = "*.nglog", since_epoch_s: int | None = None) -> DataFrame:
    """Read a directory tree of text logs as ``(source_file, line_no, line)``.

    Files are found by ``glob`` at any depth; Spark skips names starting with ``.`` or
    ``_``.  With ``since_epoch_s`` only files whose modification time, cut to seconds,
    is after the cutoff are read; the filter on the file metadata prunes whole files.
    ``source_file`` is the path below ``root``.  ``line_no`` counts from 1: a large file is
    read in blocks, whose lines are counted first, so that each block knows those before it.
    A missing root raises an error; a tree without matching files gives an empty table.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("lineSep", "\n")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("value").alias("line"),
        )
    )
    if since_epoch_s is not None:
        df = df.where(F.col("_mtime") >= F.timestamp_seconds(F.lit(since_epoch_s + 1)))
    df = df.select("source_file", "_block", F.monotonically_increasing_id().alias("_id"), "line")
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy("source_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).select(
        "source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # Spark gives paths as URIs, with a scheme and escapes.
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
    return df.join(blocks, ["source_file", "_block"]).select(
        F.substr(path, F.instr(path, base) + F.lit(len(base))).alias("source_file"),
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line",
    )
