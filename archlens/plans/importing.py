"""The import: scan the log tree, rebuild downloads and uploads, upsert them into the fact
tables and append the lines that did not parse to the rejects table.

The raw text is read once.  Its request fragments (narrow parsed columns; the line text
only where a line is rejected) are written to a staging folder below the shared
checkpoint folder, which cuts the lineage: a lost executor costs a re-read of staged
fragments, not of the log tree, and the key summary, both correlations and the rejects
all read the staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archlens.operators import correlate, extract
from archlens.session import configure, scratch_path
from archlens.sinks import tables
from archlens.sources import structured_log
from archlens.sources.log_tree import scan_log_tree, scan_log_tree_since


def import_fragments(spark: SparkSession, frags: DataFrame, target: str) -> None:
    """Correlate staged fragments and store the results: upsert both fact tables, append rejects."""
    summary = correlate.key_summary(frags)
    access = correlate.accesses_from(frags, summary)
    ingest = correlate.ingests_from(frags, summary)
    facts_ = correlate.facts_from(access, ingest)
    for name in ("access", "ingest"):
        tables.upsert(spark, facts_.where(F.col("doc_type") == name), target, name, files_read=frags)
    tables.append_rejects(spark, extract.parse_rejects(frags), target)


def stage_fragments(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, str]:
    """Parse ``lines`` once and write the fragments to a fresh staging folder; returns (staged, path)."""
    frags = extract.fragments(lines)
    narrow = frags.withColumn("line", F.when(extract.any_failed(frags), F.col("line")))
    path = scratch_path(spark, "fragments")
    narrow.write.parquet(path)
    return spark.read.parquet(path), path


def import_logs(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    listing: DataFrame | None = None,
    since_s: int | None = None,
) -> None:
    """Import a table of log lines into the fact tables under ``target``.

    With ``since_s`` (epoch seconds) only files of ``listing`` whose mtime, cut to whole
    seconds, is after the cutoff are read, for an incremental run after a stop.  Each run
    rebuilds the facts from its own lines; the upsert makes repeating a run harmless.
    """
    configure(spark)
    tables.create_tables(spark, target)
    if since_s is None:
        scanned = scan_log_tree(lines, distinct=False)
    else:
        if listing is None:
            raise ValueError("an incremental import needs the listing of the log tree")
        scanned = scan_log_tree_since(lines, listing, since_s, distinct=False)
    staged, path = stage_fragments(spark, scanned)
    import_fragments(spark, staged, target)
    tables.remove_own_folder(spark, path)


def withdraw_log_files(spark: SparkSession, lines: DataFrame, files: DataFrame, target: str) -> None:
    """Take log files (``source_file``) back out of the tables under ``target``, as if they had never been imported.

    A stored row may have displaced one of another log file: the same request in a copied log, or
    another upload of the same file.  These come back from ``lines``, the log lines as imported,
    which are read only if the files have stored rows.  Only days on which the files had rows, or
    on which one comes back, are rewritten.  Files that were never imported change nothing.
    """
    configure(spark)
    tables.create_tables(spark, target)
    files = files.select("source_file").where("source_file IS NOT NULL").distinct()
    gone = scratch_path(spark, "withdrawn")
    for name in ("access", "ingest"):
        tables.finish_writes(spark, target, name)
    stored = tables.stored_facts(spark, target).join(files, "source_file", "left_semi")
    stored.select("doc_type", "ts", "thread", "file").write.parquet(gone)
    withdrawn = spark.read.parquet(gone)
    touched = [r["doc_type"] for r in withdrawn.select("doc_type").distinct().collect()]
    if touched:
        others = scan_log_tree(lines, distinct=False).join(files, "source_file", "left_anti")
        frags, path = stage_fragments(spark, others)
        summary = correlate.key_summary(frags)
        facts_ = correlate.facts_from(correlate.accesses_from(frags, summary), correlate.ingests_from(frags, summary))
        for name in touched:
            # An upload's file is stored once, whenever it was sent.
            key = ["ts", "thread", "file"] if name == "access" else ["file"]
            displaced = withdrawn.where(F.col("doc_type") == name).select(*key)
            back = facts_.where(F.col("doc_type") == name).join(displaced, key, "left_semi")
            tables.upsert(spark, back, target, name, files_read=files)
        tables.remove_own_folder(spark, path)
    tables.drop_rejects(spark, files, target)
    tables.remove_own_folder(spark, gone)


def import_records(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Import JSON request records into the fact tables under ``target``.

    Valid records become request fragments and go through the same correlation and
    upsert as the text lines; invalid ones are appended, with their reason, to the
    ``record_rejects`` table of the target.
    """
    configure(spark)
    tables.create_tables(spark, target)
    frags = structured_log.record_fragments(records)
    path = scratch_path(spark, "record-fragments")
    frags.write.parquet(path)
    staged = spark.read.parquet(path)
    summary = correlate.key_summary(staged)
    facts_ = correlate.facts_from(correlate.accesses_from(staged, summary), correlate.ingests_from(staged, summary))
    for name in ("access", "ingest"):
        tables.upsert(spark, facts_.where(F.col("doc_type") == name), target, name, files_read=staged)
    rejects = structured_log.structured_log_rejects(records).select(
        "source_file", "line_no", "reason", "record", F.current_date().alias("run_day")
    )
    rejects.write.mode("append").partitionBy("run_day").parquet(tables.table_path(target, "record_rejects"))
    tables.remove_own_folder(spark, path)
