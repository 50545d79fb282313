"""Finding benchmark passages in documents: q-gram filtering in diagonal bands, then alignment.

Items and documents are compared as lower-case words with single blanks between them, so
formatting and punctuation do not hide a copy.  Items are cut into overlapping passages, which
also finds an item that was copied in part.  A passage of ``m`` characters is cut into ``m / q``
pieces, and an edit changes one piece at most.  So if the passage occurs with at most ``k``
edits, at least ``m / q - k`` pieces occur unchanged, all of them within ``k`` neighbouring
diagonals (text position less passage position).  Unchanged pieces are therefore counted in
bands of ``2 k`` diagonals that overlap by half.  A band that reaches this number is aligned if
its text also has enough of the passage's 4-grams, of which an edit changes four at most.

The benchmark goes to the tasks in blocks of bounded size, each a scan of the documents; an
ordinary benchmark is one block.  Documents are never shuffled.

Defined cases: null texts have no words.  An item with fewer than ``SHORTEST`` characters is
found only where its words follow one another unchanged, since ordinary text has similar ones by
chance.  Items without words are never found.  Repeated rows are found alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.llm.alignment import best_occurrence, positions
from archlens.llm.storage import prepare
from archlens.llm.text_arrays import BLANKS, NOT_ALNUM, TextSlice, run_hashes, slices, within, word_hashes, words

Q = 8  # bytes of a piece; finds all passages with fewer edits than pieces
SHORTEST = 50
PASSAGE = 128
#: Passages that one scan looks for, about 150 MB of index in a task.
BLOCK = 50_000
TABLE_BITS = 20


def plain(piece: TextSlice) -> TextSlice:
    """The words of lower-case texts with one blank after each."""
    inside = ~NOT_ALNUM[piece.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    begins = piece.offsets[:-1][piece.offsets[:-1] < len(inside)]
    keep[begins] = inside[begins]
    data = np.where(inside, piece.data, np.uint8(0x20))[keep]
    return TextSlice(piece.first, data, np.append(0, np.cumsum(keep))[piece.offsets])


def grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each position on, as a number; the last ``Q - 1`` positions have none."""
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))


def short_grams(data: np.ndarray) -> np.ndarray:
    """A 12-bit hash of the 4 bytes from each position on."""
    fours = np.ndarray((max(len(data) - 3, 0),), "<u4", np.ascontiguousarray(data), strides=(1,))
    return (fours * np.uint32(0x9E3779B1)) >> np.uint32(20)


@lru_cache(maxsize=10_000)
def prepared(passage: bytes) -> tuple[np.ndarray, dict]:
    """Which short grams a passage has, and the positions of its characters."""
    has = np.zeros(1 << 12, bool)
    has[short_grams(np.frombuffer(passage, np.uint8))] = True
    return has, positions(passage)


def hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class PassageIndex:
    """Passages with their items and edit budgets, and where each piece occurs in them."""

    texts: list[bytes]
    items: np.ndarray
    budgets: np.ndarray
    least_shared: np.ndarray
    maybe: np.ndarray  # by hashed piece: whether any passage may have it
    codes: np.ndarray
    begins: np.ndarray  # of each code's occurrences in the two columns below
    passage: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of short items, and the items


def index_short(items: list[tuple[int, bytes]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    texts = [t for _, t in items]
    joined = TextSlice(0, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    found = words(joined, BLANKS)
    hashes = run_hashes(word_hashes(joined, found), found.firsts[:-1], found.firsts[1:])
    counts, ids, order = np.diff(found.firsts), np.array([i for i, _ in items], np.int64), np.argsort(hashes)
    return {n: (hashes[of], ids[of]) for n in set(counts.tolist()) for of in [order[counts[order] == n]]}


def index_passages(passages: list[tuple[int, bytes]], edit_share: float) -> PassageIndex:
    short = index_short([p for p in passages if len(p[1]) < SHORTEST])
    passages = [p for p in passages if len(p[1]) >= SHORTEST]
    texts = [t for _, t in passages]
    lengths = np.array([len(t) for t in texts], np.int64)
    budgets = np.maximum((lengths * edit_share).astype(np.int64), 1)
    counts = lengths // Q
    codes = np.concatenate([np.zeros(0, np.uint64), *(grams(np.frombuffer(t, np.uint8))[::Q] for t in texts)])
    order = np.argsort(codes, kind="stable")
    distinct, begins = np.unique(codes[order], return_index=True)
    maybe = np.zeros(1 << TABLE_BITS, bool)
    maybe[hashed(distinct)] = True
    return PassageIndex(
        texts, np.array([i for i, _ in passages], np.int64), budgets, np.maximum(counts - budgets, 1), maybe, distinct,
        np.append(begins, len(codes)), np.repeat(np.arange(len(texts)), counts)[order], within(counts)[order] * Q, short,
    )


def passages_of(item: int, text: bytes) -> list[tuple[int, bytes]]:
    """An item's passages of ``PASSAGE`` characters, each half a passage after the last; the last one ends the item."""
    if not text:
        return []
    starts = {*range(0, max(1, len(text) - PASSAGE), PASSAGE // 2), max(0, len(text) - PASSAGE)}
    return [(item, text[i : i + PASSAGE]) for i in sorted(starts)]


def short_occurrences(piece: TextSlice, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """``(text, item, 0)`` for each short item whose words a text has in a row."""
    if not index.short:
        return
    found = words(piece, BLANKS)
    values = word_hashes(piece, found)
    of = np.repeat(np.arange(len(piece)), np.diff(found.firsts))
    for n, (hashes, items) in index.short.items():
        starts = np.arange(max(len(values) - n + 1, 0))
        starts = starts[of[starts] == of[starts + n - 1]]
        runs = run_hashes(values, starts, starts + n)
        low = np.searchsorted(hashes, runs)
        hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
        counts = np.searchsorted(hashes, runs[hit], "right") - low[hit]
        entry = np.repeat(low[hit], counts) + within(counts)
        pairs = np.unique(np.stack([np.repeat(of[starts[hit]], counts), items[entry]]), axis=1)
        for text, item in pairs.T.tolist():
            yield text, item, 0


def occurrences(piece: TextSlice, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """``(text, item, edits)`` for each passage found in a slice of plain texts."""
    yield from short_occurrences(piece, index)
    codes = grams(piece.data)
    at = np.flatnonzero(index.maybe[hashed(codes)])
    found = np.minimum(np.searchsorted(index.codes, codes[at]), len(index.codes) - 1)
    real = index.codes[found] == codes[at]
    at, found = at[real], found[real]
    counts = index.begins[found + 1] - index.begins[found]
    entry = np.repeat(index.begins[found], counts) + within(counts)
    passage = index.passage[entry]
    diagonal = np.repeat(at, counts) - index.place[entry] + PASSAGE
    band = diagonal // index.budgets[passage] + 1
    bands = len(piece.data) + 2 * PASSAGE
    key = passage * bands + band
    keys, shared = np.unique(key, return_counts=True)
    # A band of 2 k diagonals is two neighbours of k; a cell is counted with the one before it.
    before = np.searchsorted(keys, keys - 1)
    total = shared + np.where(keys[before] == keys - 1, shared[before], 0) if len(keys) else shared
    nearest: dict[tuple[int, int], int] = {}
    short = short_grams(piece.data)
    good = keys[total >= index.least_shared[keys // bands]]
    for k in good.tolist():
        which, b = divmod(k, bands)
        budget = int(index.budgets[which])
        low = (b - 2) * budget - PASSAGE  # the band's first diagonal
        pattern = index.texts[which]
        has, where = prepared(pattern)
        # The stretch of text that the band covers may lie in several texts.
        texts = np.searchsorted(piece.offsets, [max(0, low - budget), low + len(pattern) + 3 * budget], "right") - 1
        for t in range(int(texts[0]), min(int(texts[1]), len(piece) - 1) + 1):
            begin, end = max(low - budget, int(piece.offsets[t])), min(low + len(pattern) + 3 * budget, int(piece.offsets[t + 1]))
            if end - begin < len(pattern) - budget or np.count_nonzero(has[short[begin : end - 3]]) < len(pattern) - 3 - 4 * budget:
                continue
            if hit := best_occurrence(pattern, piece.data[begin:end].tobytes(), budget, where):
                nearest[t, which] = min(hit[0], nearest.get((t, which), budget))
    for (t, which), edits in nearest.items():
        yield t, int(index.items[which]), edits


def benchmark_blocks(benchmark: DataFrame, edit_share: float) -> Iterator[PassageIndex]:
    """Indexes of at most about ``BLOCK`` passages each, over all items of ``item_id, text``."""
    pending: list[tuple[int, bytes]] = []
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        piece = next(slices(pc.utf8_lower(pa.array([row.text])), limit=1 << 40))
        pending += passages_of(row.item_id, plain(piece).data.tobytes().strip())
        if len(pending) >= BLOCK:
            yield index_passages(pending, edit_share)
            pending = []
    if pending:
        yield index_passages(pending, edit_share)


def _found(column: pa.Array, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    for piece in slices(pc.utf8_lower(column)):
        for text, item, edits in occurrences(plain(piece), index):
            yield piece.first + text, item, edits


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """``doc_id, item_id, passages, edits`` for each document and item with a passage in common; ``edits`` of the nearest."""
    spark = prepare(docs.sparkSession)
    schema = "doc_id long, item_id long, passages long, edits long"

    def scan(index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], list[int]] = {}
                for row, item, edits in _found(batch.column("text"), index.value):
                    best.setdefault((row, item), []).append(edits)
                rows = pa.array([r for r, _ in best], pa.int64())
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(rows), "item_id": pa.array([i for _, i in best], pa.int64()),
                    "passages": pa.array([len(e) for e in best.values()], pa.int64()), "edits": pa.array([min(e) for e in best.values()], pa.int64()),
                })

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)

    scans = [scan(spark.sparkContext.broadcast(index)) for index in benchmark_blocks(benchmark, edit_share)]
    return reduce(DataFrame.union, scans) if scans else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark passage is found."""
    spark = prepare(docs.sparkSession)
    for block in benchmark_blocks(benchmark, edit_share):
        docs = docs.mapInArrow(_clean_rows(spark.sparkContext.broadcast(block)), docs.schema)
    return docs


def _clean_rows(index):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(len(batch), bool)
            keep[[row for row, _, _ in _found(batch.column("text"), index.value)]] = False
            yield batch.filter(pa.array(keep))

    return clean
