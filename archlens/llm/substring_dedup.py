"""Removal of long passages that an earlier document has too, by difference-cover anchors.

A passage is a window of ``window`` consecutive words.  Comparing all windows of all documents
would emit a hash per word.  Instead, shorter runs of words are hashed only where the
position modulo a period is in a difference cover: a set of residues whose differences give
every residue.  Two equal windows, wherever they begin, then have such a run at the same place
in both.  Runs that several documents share mark where long matches may lie; only there are
all windows hashed in full, with 128 bits, and the first document of each window found.

Every step is one shuffle of narrow rows.  No pairs of documents are formed, so a passage in a
third of all documents costs one row per document and window.

Defined cases: a null text has no words.  A document without an id counts as later than all
others.  Rows that repeat an id do not remove each other's words.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.storage import LAST, document_order, given_id, only_documents, prepare, staged
from archlens.llm.text_arrays import BLANKS, SECOND_BASE, run_hashes, slices, within, word_hashes, words

#: Perfect difference sets by period: each non-zero residue is the difference of exactly one pair.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def cover(window: int) -> tuple[int, tuple[int, ...], int]:
    """``(period, residues, run length)`` for matches of ``window`` words; runs keep half a window at least."""
    period = max((p for p in COVERS if 2 * p <= window + 1), default=1)
    return period, COVERS.get(period, (0,)), window - period + 1


def _anchors(rows: DataFrame, window: int) -> DataFrame:
    """Per row: its word count, the digest of its words, and the hashes of the runs at cover positions, in order."""
    period, residues, run = cover(window)
    covered = np.isin(np.arange(period), residues)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for piece in slices(batch.column("text")):
                found = words(piece, BLANKS)
                counts = np.diff(found.firsts)
                at, of = within(counts), np.repeat(np.arange(len(counts)), counts)
                chosen = np.flatnonzero(covered[at % period] & (at + run <= counts[of]) & (counts[of] >= window))
                hashes = run_hashes(word_hashes(piece, found), chosen, chosen + run).view(np.int64)
                ends = np.cumsum(np.bincount(of[chosen], minlength=len(counts)))
                here = slice(piece.first, piece.first + len(piece))
                yield pa.record_batch({
                    "doc_order": batch.column("doc_order")[here], "text_hash": batch.column("text_hash")[here], "n_words": counts,
                    "words_sha256": [hashlib.sha256(b" ".join((t or b"").split())).hexdigest() for t in texts[here]],
                    "anchors": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes)),
                })

    return rows.mapInArrow(scan, "doc_order long, text_hash long, n_words long, words_sha256 string, anchors array<long>")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """The full hash of every window that holds a shared run: ``doc_order, text_hash, start, h1, h2``."""
    period, residues, run = cover(window)
    residues = np.array(sorted(residues))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near").to_pylist()
            for piece in slices(batch.column("text")):
                found = words(piece, BLANKS)
                hashes = word_hashes(piece, found)
                counts = np.diff(found.firsts)
                step = np.zeros(len(hashes) + 1, np.int64)
                for i, shared in enumerate(near[piece.first : piece.first + len(piece)]):
                    k = np.array(shared)
                    at = k // len(residues) * period + residues[k % len(residues)]
                    at = at[at + run <= counts[i]]  # a repeated id may bring positions of another text
                    low, high = np.maximum(at + run - window, 0), np.minimum(at, counts[i] - window)
                    fits = low <= high
                    np.add.at(step, found.firsts[i] + low[fits], 1)
                    np.add.at(step, found.firsts[i] + high[fits] + 1, -1)
                starts = np.flatnonzero(np.cumsum(step[:-1]))
                of = np.searchsorted(found.firsts, starts, "right") - 1
                rows = pa.array(piece.first + of)
                yield pa.record_batch({
                    "doc_order": batch.column("doc_order").take(rows), "text_hash": batch.column("text_hash").take(rows),
                    "start": pa.array(starts - found.firsts[of], pa.int32()),
                    "h1": run_hashes(hashes, starts, starts + window).view(np.int64),
                    "h2": run_hashes(hashes, starts, starts + window, SECOND_BASE).view(np.int64),
                })

    return candidates.select("doc_order", "text_hash", "text", "near").mapInArrow(scan, "doc_order long, text_hash long, start int, h1 long, h2 long")


def _shortened(marked: DataFrame, window: int) -> DataFrame:
    """The texts without the words of their windows that begin at ``starts``."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts").to_pylist(), strict=True):
                split = text.split()
                gone = np.zeros(len(split) + 1, np.int64)
                np.add.at(gone, np.array(starts), 1)
                np.add.at(gone, np.array(starts) + window, -1)
                keep = np.cumsum(gone[:-1]) == 0
                texts.append(b" ".join(w for w, k in zip(split, keep.tolist(), strict=True) if k))
                removed.append(int((~keep).sum()))
            yield pa.record_batch({
                "doc_order": batch.column("doc_order"), "text_hash": batch.column("text_hash"), "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            })

    return marked.mapInArrow(rewrite, "doc_order long, text_hash long, n_removed long, kept_text string, kept_sha256 string")


def repeated_passages(docs: DataFrame, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """``(statistics, shortened)``.

    The first has a row per document: ``doc_id, n_words, n_removed, kept_sha256``, the digest
    being that of the remaining words joined by blanks.  The second has the remaining text of
    each document that loses words: ``doc_order, text_hash, n_removed, kept_text, kept_sha256``.
    """
    prepare(docs.sparkSession)
    rows = docs.select(document_order().alias("doc_order"), F.xxhash64("text").alias("text_hash"), "text")
    scanned = staged(_anchors(rows, window), "anchors")

    same_run = Window.partitionBy("run")
    shared = staged(
        scanned.select("doc_order", F.posexplode("anchors").alias("k", "run"))
        .select("doc_order", "k", F.min("doc_order").over(same_run).alias("first"), F.max("doc_order").over(same_run).alias("last"))
        .where("first < last").groupBy("doc_order").agg(F.collect_set("k").alias("near")),
        "shared-anchors",
    )
    by_order = F.struct("doc_order").alias("ref")
    candidates = staged(only_documents(rows.select("*", by_order), shared.select(by_order)).drop("ref").join(shared, "doc_order"), "candidates")

    same_window = Window.partitionBy("h1", "h2")
    marks = (
        _windows(candidates, window).withColumn("first", F.min("doc_order").over(same_window)).where("first < doc_order")
        .groupBy("doc_order", "text_hash").agg(F.collect_set("start").alias("starts"))
    )
    marked = candidates.drop("near").dropDuplicates(["doc_order", "text_hash"]).join(marks, ["doc_order", "text_hash"])
    shortened = staged(_shortened(marked, window), "shortened")
    statistics = scanned.drop("anchors").join(shortened.drop("kept_text"), ["doc_order", "text_hash"], "left").select(
        given_id("doc_order").alias("doc_id"), "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
    )
    return statistics, shortened


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with each text cut down to its words outside repeated passages; untouched texts stay as they are."""
    _, shortened = repeated_passages(docs, window)
    key = [F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)) == shortened["doc_order"], F.xxhash64(docs["text"]) == shortened["text_hash"]]
    text = F.coalesce(shortened["kept_text"], docs["text"]).alias("text")
    return docs.join(shortened, key, "left").select(*(text if c == "text" else docs[c] for c in docs.columns))
