"""Removal of lines that repeat an earlier line up to one edit, by a deletion-neighbourhood join.

Two lines are within one edit when deleting at most one character from each can make them
equal.  So each line gives its own hash and one for each deletion, and equal hashes meet:

* lines that miss the same place and are equal otherwise differ by a replacement there;
* a whole line that equals another less one character differs by that character.

Both rules hold for every member of a group, so it is enough to know a group's earliest line,
and no pairs are formed.  The partner found is verified by its edit distance.

A line of ``n`` characters would give ``n`` hashes, yet hardly any line has a partner.  Lines
within one edit agree in their first or their last half, hence only lines that share a half
with another give deletions, and those in the other half alone.

Defined cases: the earliest line is that of the document with the smallest id, and in it the
first; documents without an id come last.  Lines of any length go by the same rule; with a
``shortest`` length, shorter lines go only if they equal an earlier one.  Empty lines stay, and so
does a null text, which has no lines.  Very long lines are compared whole.  Rows that repeat id and
text count as one document and are shortened alike.  An empty table gives no rows.  Only ``doc_id``
and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.alignment import edit_distance
from archlens.llm.storage import document_order, document_ref, given_id, only_documents, prepare, staged
from archlens.llm.text_arrays import SECOND_BASE, mix, powers, run_hashes, slices, within

PLACE = "struct<doc_order:long,text_hash:long,line:int>"


def _place() -> Column:
    return F.struct("doc_order", "text_hash", "line").alias("place")


def _lines(rows: DataFrame, shortest: int) -> DataFrame:
    """``place, h1, h2, halves`` of each line that is not empty: a 128-bit hash, and those of its first and last halves.

    Lines under ``shortest`` characters have no halves, as they are only compared whole.
    A partner may be one character longer, so a line of even length has two sizes of half.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column("text")):
                characters = np.frombuffer(piece.data.tobytes().decode().encode("utf-32-le"), np.uint32)
                before = np.append(0, np.cumsum((piece.data & 0xC0) != 0x80))[piece.offsets]  # characters before each text
                breaks = np.flatnonzero(characters == 10)
                begins = np.unique(np.concatenate([before[:-1], breaks + 1]))
                begins = begins[begins < len(characters)]
                ends = np.searchsorted(breaks, begins)
                until = np.append(breaks, len(characters))[ends]
                of = np.searchsorted(before, begins, "right") - 1
                until = np.minimum(until, before[of + 1])
                line = within(np.bincount(of, minlength=len(piece)))
                some = np.flatnonzero(until > begins)
                begins, until, of, line = begins[some], until[some], of[some], line[some]
                values, n = mix(characters.astype(np.uint64) + np.uint64(1)), until - begins
                halves = []
                for half in ((n - 1) // 2, n // 2):
                    halves += [run_hashes(values, begins, begins + half), ~run_hashes(values, until - half, until)]
                rows = pa.array(piece.first + of)
                long = n >= shortest
                keys = np.stack(halves, axis=1).view(np.int64)[long]
                yield pa.record_batch({
                    "doc_order": batch.column("doc_order").take(rows), "text_hash": batch.column("text_hash").take(rows), "line": pa.array(line, pa.int32()),
                    "h1": run_hashes(values, begins, until).view(np.int64), "h2": run_hashes(values, begins, until, SECOND_BASE).view(np.int64),
                    "halves": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long)) * 4, pa.int32()), pa.array(keys.ravel())),
                })

    found = rows.mapInArrow(scan, "doc_order long, text_hash long, line int, h1 long, h2 long, halves array<long>")
    return found.select(_place(), "h1", "h2", "halves")


def deletions(characters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hash of the line without the character at each of ``places``; equals ``run_hashes`` of what remains."""
    n = len(characters)
    up, down = powers(n + 1)
    sums = np.append(np.uint64(0), np.cumsum(characters * up[:-1], dtype=np.uint64))
    return mix(sums[places] + (sums[n] - sums[places + 1]) * down[1] + np.uint64(n - 1))


def _neighbourhoods(lines: DataFrame) -> DataFrame:
    """``variant, missing, place``: each line's own hash (``missing`` -1) and those of its deletions."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, first, last) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("content", "first", "last")), strict=True)):
                values = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
                n = len(values)
                half = (n - 1) // 2
                places = np.arange(0 if last else half, n if first else n - half)
                missing = np.append(-1, places)
                own = run_hashes(values, np.array([0]), np.array([n]))
                yield pa.record_batch({
                    "variant": np.append(own, deletions(values, places)).view(np.int64), "missing": pa.array(missing, pa.int32()),
                    "place": batch.column("place").take(pa.array(np.full(len(missing), i))),
                })

    return lines.mapInArrow(scan, f"variant long, missing int, place {PLACE}")


def _verified(pairs: DataFrame) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("content").to_pylist(), batch.column("other").to_pylist(), strict=True)
            yield batch.select(["place"]).filter(pa.array([edit_distance(a, b, 1) is not None for a, b in both], pa.bool_()))

    return pairs.select("place", "content", "other").mapInArrow(verify, f"place {PLACE}")


def repeated_lines(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_order, text_hash, repeated``: the positions, from 0, of the lines that an earlier line makes superfluous."""
    prepare(docs.sparkSession)
    rows = docs.select(document_order().alias("doc_order"), F.xxhash64("text").alias("text_hash"), "text")
    ranked = staged(
        _lines(rows, shortest).withColumn("earliest", F.min("place").over(Window.partitionBy("h1", "h2"))).select("place", (F.col("place") == F.col("earliest")).alias("is_first"), "halves"),
        "lines",
    )

    # Lines that share a half with a different line, and which half.
    same_half = Window.partitionBy("half")
    sharing = (
        ranked.where("is_first").select("place", F.posexplode("halves").alias("side", "half"))
        .select("place", "side", F.min("place").over(same_half).alias("a"), F.max("place").over(same_half).alias("b")).where("a != b")
        .groupBy("place").agg(F.max(F.col("side") % 2 == 0).alias("first"), F.max(F.col("side") % 2 == 1).alias("last"))
    )
    by_document = staged(
        sharing.groupBy(F.struct("place.doc_order", "place.text_hash").alias("ref")).agg(F.collect_list(F.struct("place.line", "first", "last")).alias("lines")),
        "lines-sharing-halves",
    )
    texts = only_documents(docs.select(document_ref().alias("ref"), "text"), by_document).dropDuplicates(["ref"])
    lines = staged(
        texts.join(by_document, "ref").select("ref", F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
        .select(F.struct("ref.doc_order", "ref.text_hash", "l.line").alias("place"), F.get("all", "l.line").alias("content"), "l.first", "l.last"),
        "candidate-lines",
    )

    same, same_place = Window.partitionBy("variant"), Window.partitionBy("variant", "missing")
    whole = F.col("missing") == -1
    partners = (
        _neighbourhoods(lines)
        .withColumn("replaced", F.when(~whole, F.min("place").over(same_place)))
        .withColumn("added", F.when(~whole, F.min(F.when(whole, F.col("place"))).over(same)))
        .withColumn("deleted", F.when(whole, F.min(F.when(~whole, F.col("place"))).over(same)))
        .select("place", F.least("replaced", "added", "deleted").alias("partner")).where("partner < place").distinct()
    )
    contents = lines.select(F.col("place").alias("partner"), F.col("content").alias("other"))
    near = _verified(partners.join(lines.select("place", "content"), "place").join(contents, "partner"))
    gone = ranked.where("NOT is_first").select("place").union(near)
    return staged(gone.groupBy("place.doc_order", "place.text_hash").agg(F.sort_array(F.collect_set("place.line")).alias("repeated")), "repeated-lines")


def line_statistics(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id, n_lines, n_removed, removed_lines``, with the removed lines' positions from 0."""
    repeated = repeated_lines(docs)
    rows = docs.select(document_order().alias("doc_order"), F.xxhash64("text").alias("text_hash"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n"))
    none = F.array().cast("array<int>")
    return rows.join(repeated, ["doc_order", "text_hash"], "left").select(
        given_id("doc_order").alias("doc_id"), F.when(F.col("n") > 0, F.col("n")).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"), F.coalesce("repeated", none).alias("removed_lines"),
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text cut down to the lines that stay."""
    repeated = repeated_lines(docs)
    key = [document_order() == repeated["doc_order"], F.xxhash64(docs["text"]) == repeated["text_hash"]]
    kept = F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(repeated["repeated"], i))
    text = F.when(repeated["repeated"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
    return docs.join(repeated, key, "left").select(*(text if c == "text" else docs[c] for c in docs.columns))
