"""Mixture-controlled packing of token sequences by deficit round-robin over source queues.

The documents of each source form a queue.  For every window of ``length`` tokens, each queue
earns tokens in proportion to its weight, and the queues to which most is owed are served
first.  What a queue lacks or has had too much of is carried into the next window.  So every
window has the target proportions to within ``LEAST`` tokens per source, until a queue runs dry.

Each queue is cut into shares of ``BLOCK_TOKENS``, and one task packs the shares of a block.  A
source of any size is thereby spread over all blocks.  A source that would have fewer than
``LEAST`` tokens in a block sends that many to some of the blocks, so its texts are not chopped up.

A block is a stream of windows.  Its rest is cut at powers of two, so that no sequence needs
padding.

Defined cases: a null text is empty and consists of the end token.  Rows without a source
form a source, and rows without an id are packed too.  Repeated rows are packed as often as they
occur.  A very long text is cut over several blocks.  An empty table gives no pieces.  Only
``doc_id``, ``source`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.storage import prepare, staged
from archlens.llm.tokens import encoder

#: Tokens in a block, which one task holds.
BLOCK_TOKENS = 1 << 20
#: Tokens that a queue gives at once, unless it or the window has fewer left.
LEAST = 64


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids, with its place in the task's part of its source's queue."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens = uuid.uuid4().hex, encoder(tokenizer_path)
        end, before = np.array([end_id], tokens.dtype).tobytes(), defaultdict(int)
        for batch in batches:
            sources = batch.column("source").to_pylist()
            ids = [i + end for i in tokens.encode_all([t or "" for t in batch.column("text").to_pylist()])]
            starts, counts = [], [len(i) // tokens.dtype.itemsize for i in ids]
            for source, n in zip(sources, counts, strict=True):
                starts.append(before[source])
                before[source] += n
            wide = ids if tokens.dtype.itemsize == 4 else None
            yield pa.record_batch({
                "part": [part] * len(ids), "doc_id": batch.column("doc_id"), "source": batch.column("source"),
                "part_start": pa.array(starts, pa.int64()), "doc_tokens": pa.array(counts, pa.int64()),
                "id_bytes": pa.array([4 if wide else 2] * len(ids), pa.int32()), "ids": pa.array(ids, pa.binary()),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return rows.mapInArrow(encode, "part string, doc_id long, source string, part_start long, doc_tokens long, id_bytes int, ids binary")


def _in_blocks(rows: DataFrame, targets: dict[str, float] | None) -> DataFrame:
    """The stretches of documents that each ``block`` packs, with their ``place`` in the source's queue and its ``weight``."""
    sums = rows.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(
        sums.select("part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy("source")).alias("source_tokens")),
        "source-parts",
    )
    total = sums.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    weight = F.col("source_tokens") / F.lit(float(total))
    if targets:
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in targets.items() for x in pair))[F.col("source")].cast("double"), weight)
    earned = F.col("weight") * F.lit(float(BLOCK_TOKENS))  # by a queue in a block
    # Small sources begin anywhere in the output, or else all of them would meet in the first block.
    turn = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    first, last = F.floor(F.col("place") / F.col("share")), F.floor((F.col("place") + F.col("doc_tokens") - 1) / F.col("share"))

    def stretch(i: Column) -> Column:
        begin, end = i * F.col("share"), (i + 1) * F.col("share")
        start = F.greatest(begin - F.col("place"), F.lit(0))
        n = F.least(end - F.col("place"), F.col("doc_tokens")) - start
        block = F.floor((begin + F.col("turn") * F.least("share", F.col("source_tokens") - begin)) / F.col("earned"))
        ids = F.substring("ids", (start * F.col("id_bytes") + 1).cast("int"), (n * F.col("id_bytes")).cast("int"))
        return F.struct(block.alias("block"), (F.col("place") + start).alias("place"), start.alias("start"), n.alias("length"), ids.alias("ids"))

    return (
        rows.join(parts, ["part", "source"]).withColumn("weight", weight).withColumn("earned", earned).withColumn("turn", turn)
        .withColumn("share", F.greatest(F.lit(LEAST), F.round("earned").cast("long"))).withColumn("place", F.col("base") + F.col("part_start"))
        .select("source", "weight", "doc_id", "doc_tokens", "id_bytes", F.explode(F.transform(F.sequence(first, last), stretch)).alias("s"))
        .select("source", "weight", "doc_id", "doc_tokens", "id_bytes", "s.*")
    )


def serve(queues: list[int], weights: list[float], windows: list[int]) -> list[tuple[int, int]]:
    """``(queue, tokens)`` in the order in which deficit round-robin fills the windows from queues of so many tokens."""
    left, owed, turns = [*queues], [0.0] * len(queues), []
    for window in windows:
        waiting = [q for q, n in enumerate(left) if n]
        earning = sum(weights[q] for q in waiting)
        for q in waiting:
            owed[q] += window * weights[q] / earning
        room = window
        while room:
            for q in sorted(waiting, key=lambda q: -owed[q]):
                n = min(left[q], room, max(round(owed[q]), LEAST))
                if n:
                    turns.append((q, n))
                    left[q] -= n
                    owed[q] -= n
                    room -= n
    return turns


def sequence_bounds(total: int, length: int) -> np.ndarray:
    """Where sequences begin and end: every ``length`` tokens, then at falling powers of two."""
    bounds = [*range(0, total + 1, length)]
    rest = total - bounds[-1]
    for power in reversed(range(rest.bit_length())):
        if rest >> power & 1:
            bounds.append(bounds[-1] + (1 << power))
    return np.array(bounds)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = 1024, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents: ``doc_id, start, length, doc_tokens, sequence_id, offset, source, ids`` for each piece.

    ``targets`` gives sources their share of every window; without it, each has its share of the
    corpus.  ``ids`` are the piece's tokens as little-endian 32-bit integers.
    """
    prepare(docs.sparkSession)

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("place", "ascending")])
        tokens, weights = table.column("length").to_numpy(), table.column("weight").to_numpy()
        _, firsts = np.unique(np.array(table.column("source").to_pylist(), object), return_index=True)
        queues, ends = np.add.reduceat(tokens, firsts), np.cumsum(tokens)
        begins, bounds = ends - tokens, sequence_bounds(int(ends[-1]), length)
        # A queue with more tokens here than its weight gives earns as many.
        earning = np.maximum(weights[firsts], queues / BLOCK_TOKENS)
        turns = np.array(serve(queues.tolist(), earning.tolist(), np.diff(bounds).tolist()))
        # Turns and stretches of documents both divide the queues, which lie one after another; pieces are what both leave whole.
        by_queue = np.argsort(turns[:, 0], kind="stable")
        served = np.cumsum(turns[:, 1]) - turns[:, 1]
        opening = np.cumsum(turns[by_queue, 1]) - turns[by_queue, 1]
        cuts = np.union1d(begins, opening)
        sizes = np.diff(np.append(cuts, ends[-1]))
        of, turn = np.searchsorted(begins, cuts, "right") - 1, np.searchsorted(opening, cuts, "right") - 1
        at = served[by_queue[turn]] + cuts - opening[turn]
        sequence, within = np.searchsorted(bounds, at, "right") - 1, cuts - begins[of]
        width, ids = table.column("id_bytes")[0].as_py(), table.column("ids").to_pylist()
        pieces = [
            np.frombuffer(ids[r], f"<u{width}", n, s * width).astype("<u4").tobytes()
            for r, s, n in zip(of.tolist(), within.tolist(), sizes.tolist(), strict=True)
        ]
        rows = pa.array(of)
        return pa.table({
            "doc_id": table.column("doc_id").take(rows), "start": table.column("start").to_numpy()[of] + within, "length": sizes,
            "doc_tokens": table.column("doc_tokens").take(rows), "sequence_id": (key[0].as_py() << 32) + sequence, "offset": at - bounds[sequence],
            "source": table.column("source").take(rows), "ids": pa.array(pieces, pa.binary()),
        })

    rows = staged(_tokenized(docs, tokenizer_path, end_id), "tokens")
    return _in_blocks(rows, targets).groupBy("block").applyInArrow(
        pack_block, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"
    )
