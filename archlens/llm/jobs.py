"""One function per job over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archlens.llm.decontamination import benchmark_leaks
from archlens.llm.exact_dedup import exact_copies
from archlens.llm.html_text import page_texts
from archlens.llm.language_id import identify_languages
from archlens.llm.line_dedup import line_statistics
from archlens.llm.near_dedup import near_copies
from archlens.llm.packing import pack
from archlens.llm.secrets_scan import secret_spans
from archlens.llm.source_audit import source_divergence
from archlens.llm.substring_dedup import repeated_passages
from archlens.llm.token_records import recorded_tokens
from archlens.llm.warc import archived_pages


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, whole or in part."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    return identify_languages(table(spark, tables_dir, "documents"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size", "kept")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document shows secrets, how many of each kind openly, and where encodings hide more."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document that stays."""
    return exact_copies(table(spark, tables_dir, "documents")).drop("text_hash")


def token_record_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in files of token ids, as read back from them."""
    return recorded_tokens(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line up to one edit."""
    return line_statistics(table(spark, tables_dir, "documents"))


def archived_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all web pages hold, as read back from them."""
    return archived_pages(table(spark, tables_dir, "pages"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1,024 tokens."""
    pieces = pack(docs, tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier document has, and a digest of the rest."""
    return repeated_passages(table(spark, tables_dir, "documents"))[0]


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms and reader comments."""
    return page_texts(table(spark, tables_dir, "pages"))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words each stands out."""
    return source_divergence(table(spark, tables_dir, "documents"))
