"""JSON request records from nodes that write a structured log, validated against the
declared record schema and turned into the same request fragments as the text lines.

A record is one JSON object with string ``ts`` (``yyyy-MM-ddTHH:mm:ss.SSS``, a real
instant), ``thread`` and ``kind``, optional ``level``, ``ip``, ``host``, ``file`` and
``message``, and an optional integer ``size`` that fits a long.  Validation uses Spark's
variant type: ``try_parse_json`` rejects text that is not JSON, and ``schema_of_variant``
gives each field's JSON type exactly, so a size written as a string or a number too
large for a long is caught instead of coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import OBS_PARTS_RE, obs_id_of, utc_instant
from archlens.operators.extract import FLAGS

STAMP_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
STRING_FIELDS = ["ts", "thread", "kind"]
REASONS = ["not_json", "missing_field", "bad_ts", "bad_size"]


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _string(v: Column, name: str) -> Column:
    return F.when(_field_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def validated_records(records: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)`` with the typed fields and ``reason`` (NULL when
    the record is valid, else the first of not_json, missing_field, bad_ts, bad_size)."""
    distinct = records.select("source_file", "line_no", "record").dropDuplicates(["source_file", "line_no"])
    v = F.try_parse_json(F.col("record"))
    typed = distinct.select(
        "source_file",
        "line_no",
        "record",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[_string(v, n).alias(n if n != "ts" else "_ts_text") for n in STRING_FIELDS],
        _string(v, "level").alias("level"),
        _string(v, "ip").alias("ip"),
        _string(v, "host").alias("host"),
        _string(v, "file").alias("file"),
        _field_type(v, "size").alias("_size_type"),
        F.variant_get(v, "$.size", "bigint").alias("_size"),
    )
    ts = F.when(F.col("_ts_text").rlike(STAMP_RE), utc_instant(F.col("_ts_text")))
    size_present = F.col("_size_type").isNotNull()
    reason = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("_ts_text").isNull() | F.col("thread").isNull() | F.col("kind").isNull(), F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(size_present & (F.col("_size_type") != "BIGINT"), F.lit("bad_size"))
    )
    return typed.select(
        "source_file", "line_no", "record", ts.alias("ts"), "thread", "kind", "level", "ip", "host", "file",
        F.when(size_present, F.col("_size")).alias("size"), reason.alias("reason"),
    )


def structured_log_rejects(records: DataFrame) -> DataFrame:
    """Every record that fails the declared schema, with the first reason that applies."""
    return validated_records(records).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "record"
    )


def _archive_name(file: Column) -> Column:
    return F.coalesce(file.rlike(OBS_PARTS_RE) & obs_id_of(file).isNotNull(), F.lit(False))


def record_fragments(records: DataFrame) -> DataFrame:
    """Valid INFO records as request fragments with the columns of ``extract.fragments``,
    so the same correlations rebuild downloads and uploads from them."""
    valid = validated_records(records).where(F.col("reason").isNull() & (F.col("level") == "INFO"))
    kind = F.col("kind")
    flags = [(kind == f[3:]).alias(f) for f in FLAGS]
    c = F.col
    retrieve_ok = (kind == "retrieve") & c("ip").isNotNull() & _archive_name(c("file"))
    return valid.select(
        "source_file",
        "line_no",
        "thread",
        F.lit(None).cast("string").alias("line"),
        *flags,
        F.when(kind == "retrieve", c("ts")).alias("r_ts"),
        F.when(kind == "retrieve", c("ip")).alias("r_ip"),
        F.when(kind == "retrieve", c("file")).alias("r_file"),
        F.when(kind == "retrieve", F.nullif(c("host"), F.lit(""))).alias("r_host"),
        retrieve_ok.alias("r_ok"),
        F.when(kind == "archive", c("ts")).alias("a_ts"),
        F.when(kind == "archive", c("ip")).alias("a_ip"),
        (kind == "located").alias("loc_present"),
        F.when(kind == "located", F.nullif(c("host"), F.lit(""))).alias("loc_host"),
        F.when(kind.isin("data_reply", "archive_size"), c("size")).alias("size"),
        F.when(kind == "archive_ok", c("file")).alias("af_file"),
        ((kind == "archive_ok") & _archive_name(c("file"))).alias("af_ok"),
        F.when(kind == "http_reply", c("ip")).alias("reply_ip"),
    )
