"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Most texts are unique, so their bytes need not travel.  Every task sends the sorted 64-bit
fingerprints of its texts to their owners, each of whom has a range of fingerprints.  A sorted
list is sent as its gaps in Golomb-Rice code.  The owner answers with one bit per fingerprint:
whether another list has it too.  Only texts with that bit, or repeated within a task, are
suspects.  Their bytes are grouped and compared in full, with copies combined before the
shuffle, so a group of any size is a single row per task.

Defined cases: a null text is empty.  Texts are equal when identical after lower-casing A-Z.
The row with the largest id stays, null ids come last, and of rows that repeat this id too just
one stays.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.storage import document_order, document_ref, given_id, kept_documents, only_documents, prepare, staged

#: Fingerprints that one owner handles at most, on average: 64 MB of them with their sources.
OWNED = 4_000_000
#: Rows whose fingerprints form one list.
LISTED = 50_000


def rice_encode(values: np.ndarray, low: int, width: int) -> tuple[int, bytes]:
    """Distinct sorted integers of ``low .. low + width`` as gaps: ``(bits of a remainder, code)``.

    The quotients come first, each as ones that a zero ends, then all remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(low))
    bits = max(0, (width // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    places = np.arange(bits, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def rice_decode(code: bytes, count: int, bits: int, low: int) -> np.ndarray:
    """The integers that ``rice_encode`` was given."""
    stream = np.unpackbits(np.frombuffer(code, np.uint8))
    ends, start, seen = [], 0, 0
    while seen < count:  # the unary part has about two bits a value
        part = np.flatnonzero(stream[start : start + 4 * count + 64] == 0)[: count - seen] + start
        ends.append(part)
        seen, start = seen + len(part), start + 4 * count + 64
    stops = np.concatenate(ends)
    quotients = np.diff(stops, prepend=-1) - 1
    rest = stream[stops[-1] + 1 : stops[-1] + 1 + count * bits].reshape(count, bits).astype(np.uint64)
    remainders = (rest << np.arange(bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(bits)) + remainders, dtype=np.uint64) + np.uint64(low)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``list_id, ids, hashes, digests``: per list, its rows' ids, text hashes and SHA-256 digests, packed in order of the digests.

    A fingerprint is the first 8 bytes of a digest, so this order is that of the fingerprints.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        hashes: list[int] = []
        digests: list[bytes] = []

        def packed() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=digests.__getitem__)
            return pa.record_batch({
                "list_id": [uuid.uuid4().hex],
                "ids": pa.array([[ids[i] for i in order]], pa.list_(pa.int64())),
                "hashes": pa.array([[hashes[i] for i in order]], pa.list_(pa.int64())),
                "digests": pa.array([b"".join(digests[i] for i in order)], pa.binary()),
            })

        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            hashes += batch.column("text_hash").to_pylist()
            digests += [hashlib.sha256((t or b"").lower()).digest() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            if len(ids) >= LISTED:
                yield packed()
                ids, hashes, digests = [], [], []
        if ids:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        digest, "list_id string, ids array<long>, hashes array<long>, digests binary"
    )


def _leading(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, ">u8")[::4].astype(np.uint64)


def _suspects(lists: DataFrame, owners: int) -> DataFrame:
    """``doc_id, text_hash, text_sha256, suspect`` for each row: whether its fingerprint occurs more than once."""
    width = (1 << 64) // owners + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, digests in zip(batch.column("list_id").to_pylist(), batch.column("digests").to_pylist(), strict=True):
                values = np.unique(_leading(digests))
                cuts = np.searchsorted(values, np.array([width * i for i in range(1, owners)], np.uint64))
                parts = [(i, part) for i, part in enumerate(np.split(values, cuts)) if len(part)]
                codes = [rice_encode(part, width * i, width) for i, part in parts]
                yield pa.record_batch({
                    "list_id": [name] * len(parts), "owner": pa.array([i for i, _ in parts], pa.int32()),
                    "n": pa.array([len(p) for _, p in parts], pa.int32()),
                    "bits": pa.array([b for b, _ in codes], pa.int32()), "code": pa.array([c for _, c in codes], pa.binary()),
                })

    def answer(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        values = [rice_decode(r.code, r.n, r.bits, width * int(key[0])) for r in sent.itertuples()]
        _, which, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = np.split(counts[which] > 1, np.cumsum(sent["n"])[:-1])
        return pd.DataFrame({"list_id": sent["list_id"], "owner": sent["owner"], "n": sent["n"], "shared": [np.packbits(s).tobytes() for s in shared]})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _leading(row["digests"])
                answers = sorted(row["answers"], key=lambda a: a["owner"])
                shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=a["n"]) for a in answers]).astype(bool)
                _, which, counts = np.unique(own, return_inverse=True, return_counts=True)
                digests = row["digests"]
                yield pa.record_batch({
                    "doc_id": pa.array(row["ids"], pa.int64()),
                    "text_hash": pa.array(row["hashes"], pa.int64()),
                    "text_sha256": [digests[i : i + 32].hex() for i in range(0, len(digests), 32)],
                    "suspect": shared[which] | (counts[which] > 1),
                })

    answers = (
        lists.select("list_id", "digests").mapInArrow(send, "list_id string, owner int, n int, bits int, code binary")
        .groupBy("owner").applyInPandas(answer, "list_id string, owner int, n int, shared binary")
        .groupBy("list_id").agg(F.collect_list(F.struct("owner", "n", "shared")).alias("answers"))
    )
    return lists.join(answers, "list_id").select("ids", "hashes", "digests", "answers").mapInArrow(
        mark, "doc_id long, text_hash long, text_sha256 string, suspect boolean"
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``, where ``keep_id`` is the id of the copy that stays."""
    spark = prepare(docs.sparkSession)
    lists = staged(_fingerprints(docs), "fingerprints")
    rows = lists.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // OWNED)
    marked = staged(_suspects(lists, owners), "suspects")
    # Rows that repeat the id of the copy that stays are told apart by a number.
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("text_hash")
    suspects = marked.where("suspect").select("doc_id", "text_hash", "text_sha256", F.row_number().over(same_row).alias("nth"))

    # The suspects' bytes, compared in full: equal texts meet in a group, keyed by the text itself.
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    refs = staged(suspects.select(F.struct(document_order().alias("doc_order"), "text_hash").alias("ref")).distinct(), "suspect-refs")
    texts = only_documents(docs.select(document_ref().alias("ref"), "text"), refs)
    groups = (
        texts.select(given_id("ref.doc_order").alias("doc_id"), F.translate(F.coalesce("text", F.lit("")), upper, lower).alias("same"))
        .groupBy("same").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2(F.col("same").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = suspects.join(groups, "text_sha256")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    copies = found.select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256", "text_hash")
    alone = marked.where("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", "text_hash"
    )
    return alone.unionByName(copies)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    decisions = exact_copies(docs).select(document_order().alias("doc_order"), "text_hash", "kept")
    return kept_documents(docs, staged(decisions, "exact-copies"))
