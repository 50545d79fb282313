"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it kept.  ``run`` writes every stage's result to the
shared checkpoint folder, so a failed stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from archlens.llm.decontamination import without_leaks
from archlens.llm.exact_dedup import without_exact_copies
from archlens.llm.jobs import packed_pieces, table
from archlens.llm.language_id import held_out, train, with_known_language
from archlens.llm.near_dedup import without_near_copies
from archlens.llm.storage import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return with_known_language(docs, train(docs.where(~held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of sequences of 1,024 tokens, each source in proportion."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
