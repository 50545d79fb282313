"""Search-index documents for both fact tables, and their export as bulk-API files.

The search store keys a document by its event time alone, so one document survives
per millisecond and type; the documents are built with that reduction.  The export
writes newline-delimited bulk files (one ``index`` action line, then the document line)
that a search cluster ingests as they are.  ``source_file`` and ``thread`` are never
exported, and NULL fields are left out of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.operators import correlate
from archlens.sinks.tables import child_names

STAMP = "yyyy-MM-dd'T'HH:mm:ss.SSS"
OBS_STAMP = "yyyyMMddHHmmss"
DOC_FIELDS = ["date", "ip", "host", "size", "file", "obsId", "obsDate"]


def search_docs(accesses: DataFrame, ingests: DataFrame) -> DataFrame:
    """One document per ``(doc_type, doc_id)``, ``doc_id`` being the event time to the millisecond."""
    per_ms_access = correlate.reduce_stored(accesses.select(*correlate.ACCESS_COLUMNS), key=["ts"])
    per_ms_ingest = correlate.reduce_stored(ingests.select(*correlate.INGEST_COLUMNS), key=["ts"])
    access = per_ms_access.select(F.lit("access").alias("doc_type"), "ts", "ip", "host", "size", "file", "obs_id", "obs_ts")
    ingest = per_ms_ingest.select(
        F.lit("ingest").alias("doc_type"), "ts", "ip", F.lit(None).cast("string").alias("host"),
        "size", "file", "obs_id", "obs_ts",
    )
    stamp = F.date_format("ts", STAMP)
    return access.unionByName(ingest).select(
        "doc_type",
        stamp.alias("doc_id"),
        stamp.alias("date"),
        "ip",
        "host",
        "size",
        "file",
        F.col("obs_id").alias("obsId"),
        F.date_format("obs_ts", OBS_STAMP).alias("obsDate"),
    )


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """Each document as two bulk-API lines: the ``index`` action with its id, then the document."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_type").alias("_type"), F.col("doc_id").alias("_id")).alias("index"))
    )
    body = F.to_json(F.struct(*DOC_FIELDS))
    return docs.select(F.concat_ws("\n", action, body).alias("value"))


def export_search_docs(docs: DataFrame, path: str, index: str = "archive") -> None:
    """Write the documents as newline-delimited bulk files under ``path`` (one file per task)."""
    bulk_lines(docs, index).write.mode("overwrite").text(path)


def changed_docs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Documents that differ between two states of the index, with ``change``: new, changed or deleted.

    The fields are those of the new state, all NULL for deleted documents.
    """
    key = ["doc_type", "doc_id"]
    states = [docs.select(*key, F.struct(*DOC_FIELDS).alias(name)) for docs, name in ((old, "_old"), (new, "_new"))]
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "deleted").otherwise("changed")
    return states[0].join(states[1], key, "full").where(~F.equal_null("_old", "_new")).select(*key, change.alias("change"), "_new.*")


def export_search_changes(docs: DataFrame, state: str, path: str, index: str = "archive") -> DataFrame:
    """Write bulk files that bring the index from the last exported state to ``docs``; returns the changes.

    Below ``state`` every export keeps its documents.  An export counts once it is noted as done
    there; one that was broken off is overwritten by the next, so no change is lost.  The files
    lie in ``path/export=N`` and may be applied again without harm.
    """
    spark = docs.sparkSession
    done = sorted(int(n.split("=")[1]) for n in child_names(spark, f"{state}/done") if n.startswith("export="))
    number = done[-1] + 1 if done else 0
    own = f"{state}/docs/export={number}"
    docs.write.mode("overwrite").parquet(own)
    new = spark.read.schema(docs.schema).parquet(own)
    old = spark.read.schema(docs.schema).parquet(f"{state}/docs/export={number - 1}") if done else new.limit(0)
    changes = changed_docs(old, new)
    target = F.struct(F.lit(index).alias("_index"), F.col("doc_type").alias("_type"), F.col("doc_id").alias("_id"))
    deletion = F.to_json(F.struct(target.alias("delete")))
    lines = bulk_lines(changes.where("change <> 'deleted'"), index).union(changes.where("change = 'deleted'").select(deletion))
    lines.write.mode("overwrite").text(f"{path}/export={number}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{state}/done/export={number}")
    return changes
