"""Near-duplicate groups by Order MinHash, verified by banded alignment.

A text is the sequence of its words' runs of ``shingle`` words, each labelled with how often it
occurred before.  One sketch keeps the two labelled runs with the least hashes, in the order
in which the text has them.  Two texts agree on it the likelier, the fewer edits turn one into
the other, since moved text changes the order (Marcais and others, 2019).

Texts that agree on a sketch form a bucket.  Large groups are joined first: in the buckets of
``MERGING`` sketches, texts are sorted by other sketches, and each is compared with the one before.
A pair counts when its words align with few enough edits, and its groups become one.  Then every
two texts that share any bucket, but no group, are compared, so no link within a bucket is missed.
Most of these pairs only share a passage: the numbers of their words in ``BINS`` bins tell them
apart, without reading the texts.  Groups are the connected components.

The length of the runs and the number of sketches follow from the wanted similarity, such that
of the pairs just at this limit, with edits at random places, one in a thousand is expected to
agree on fewer than two sketches; one is enough.  In a short text, a few edits can change all runs.
Texts of up to ``SHORT`` words are therefore also in buckets by their rarest words.  Two near copies
among them have one of these in common, so none is missed.

Defined cases: texts with the same words in the same order are one text, whatever their case
and punctuation.  A text without words is in a group of its own.  The row with the smallest id
stays, null ids come last, and of repeated rows one stays.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.alignment import edit_distance
from archlens.llm.storage import document_order, document_ref, given_id, kept_documents, only_documents, prepare, staged
from archlens.llm.text_arrays import NOT_ALNUM, SECOND_BASE, mix, run_hashes, slices, within, word_hashes, words
from archlens.session import ensure_checkpoint_dir

PLACE_BITS = np.uint64(28)  # room for a position; the other bits of a value are its hash
HIGHEST = np.uint64((1 << 64) - 1)
MISSED = 0.001  # share of pairs at the limit that may agree on fewer than two sketches
MOST_SKETCHES = 80
MERGING = 16  # sketches in whose buckets neighbours are compared first
SHORT = 64  # words of a text that is also found by its rarest words
BINS = 2048  # of word counts, one byte each
COARSE = 256  # sums of these, which rule out most pairs at less cost
BLOCK = 2000  # texts of a bucket that are compared with another such block at once
PAIRS = 1 << 13  # pairs whose word counts are compared at once


def sketch_plan(similarity: float) -> tuple[int, int]:
    """``(shingle, sketches)``: the longest runs of words for which ``MOST_SKETCHES`` are enough, and how many are."""
    for shingle in range(8, 0, -1):
        unchanged = similarity**shingle
        agree = (unchanged / (2 - unchanged)) ** 2  # both least runs of the two texts are common ones
        for n in range(8, MOST_SKETCHES + 1, 4):
            if (1 - agree) ** n + n * agree * (1 - agree) ** (n - 1) <= MISSED:
                return shingle, n
    raise ValueError(f"a similarity of {similarity} is too low for sketches")


def occurrences(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each run with the number of its earlier occurrences in the text."""
    of = np.repeat(np.arange(len(counts)), counts)
    key = mix(runs + of.astype(np.uint64) * np.uint64(SECOND_BASE))
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    seen = np.empty(len(runs), np.uint64)
    seen[order] = within(np.diff(np.append(begins, len(runs))))
    return mix(runs + seen * np.uint64(0xD6E8FEB86659FD93))


def order_minhash(runs: np.ndarray, counts: np.ndarray, sketches: int) -> np.ndarray:
    """A row of ``sketches`` values per text, from the hashes of its runs; every text has one run at least."""
    firsts = np.cumsum(counts) - counts
    labelled = occurrences(runs, counts)
    place = within(counts).astype(np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    out = np.empty((len(counts), sketches), np.uint64)
    for j in range(sketches):
        value = (mix(np.array([j + 1], np.uint64))[0] | np.uint64(1)) * labelled
        value = (value & ~low) | place
        least = np.minimum.reduceat(value, firsts)
        value[firsts + (least & low).astype(np.int64)] = HIGHEST
        second = np.minimum.reduceat(value, firsts)
        earlier = (least & low) < (second & low)
        a, b = np.where(earlier, least, second) >> PLACE_BITS, np.where(earlier, second, least) >> PLACE_BITS
        out[:, j] = mix(mix(a + np.uint64(j)) + b)
    return out


def word_bins(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many words of each text fall into each bin, 255 at most."""
    at = np.repeat(np.arange(len(counts)), counts) * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=len(counts) * BINS), 255).astype(np.uint8)


def _sketches(rows: DataFrame, shingle: int, sketches: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(pc.utf8_lower(batch.column("text"))):
                found = words(piece, NOT_ALNUM)
                hashes, counts = word_hashes(piece, found), np.diff(found.firsts)
                some = np.flatnonzero(counts)
                n_runs = np.maximum(counts[some] - shingle + 1, 1)
                starts = np.repeat(found.firsts[some], n_runs) + within(n_runs)
                stops = np.minimum(starts + shingle, np.repeat(found.firsts[some + 1], n_runs))
                values = order_minhash(run_hashes(hashes, starts, stops), n_runs, sketches).view(np.int64) if len(some) else np.zeros(0, np.int64)
                at, until = found.firsts[some], found.firsts[some + 1]
                taken = pa.array(piece.first + some)
                n_words = counts[some]
                brief = np.where(n_words <= SHORT, n_words, 0)
                short_words = occurrences(hashes, n_words)[np.repeat(n_words <= SHORT, n_words)] if len(some) else np.zeros(0, np.uint64)
                yield pa.record_batch({
                    "doc_order": batch.column("doc_order").take(taken), "text_hash": batch.column("text_hash").take(taken),
                    "w1": run_hashes(hashes, at, until).view(np.int64), "w2": run_hashes(hashes, at, until, SECOND_BASE).view(np.int64),
                    "sketches": pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * sketches, pa.int32()), pa.array(values.ravel())),
                    "n_words": pa.array(n_words, pa.int64()),
                    "bins": pa.array([row.tobytes() for row in word_bins(hashes, n_words).reshape(-1, BINS)], pa.binary()),
                    "short_words": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(brief)), pa.int32()), pa.array(short_words.view(np.int64))),
                })

    found = "w1 long, w2 long, sketches array<long>, n_words long, bins binary, short_words array<long>"
    return rows.select("doc_order", "text_hash", "text").mapInArrow(scan, f"doc_order long, text_hash long, {found}")


def _word_sequences(rows: DataFrame) -> DataFrame:
    """``ref, words``: the hashes of a text's words, 4 bytes each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(pc.utf8_lower(batch.column("text"))):
                found = words(piece, NOT_ALNUM)
                short = (word_hashes(piece, found) >> np.uint64(32)).astype(np.uint32)
                here = slice(piece.first, piece.first + len(piece))
                yield pa.record_batch({
                    "doc_order": batch.column("doc_order")[here], "text_hash": batch.column("text_hash")[here],
                    "words": pa.array([part.tobytes() for part in np.split(short, found.firsts[1:-1])], pa.binary()),
                })

    sequences = rows.select("ref.doc_order", "ref.text_hash", "text").mapInArrow(scan, "doc_order long, text_hash long, words binary")
    return sequences.select(F.struct("doc_order", "text_hash").alias("ref"), "words")


def _aligned(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose words ``wa, wb`` differ in at most a share ``1 - similarity`` of the longer text."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("wa").to_pylist(), batch.column("wb").to_pylist(), strict=True):
                x, y = np.frombuffer(a, np.uint32).tolist(), np.frombuffer(b, np.uint32).tolist()
                good.append(edit_distance(x, y, int((1 - similarity) * max(len(x), len(y)) + 1e-9)) is not None)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    ref = "struct<doc_order:long,text_hash:long>"
    return pairs.mapInArrow(verify, f"a {ref}, b {ref}")


def least_reachable(edges: DataFrame) -> DataFrame:
    """``v, label`` for every vertex of the links ``a, b``: the least vertex of its connected component.

    Each round, every vertex merges into the neighbour that comes first in a random order, and
    links within a merged vertex go.  A third of the vertices or more vanish each time, also
    along a chain, so all rounds together cost little more than the first.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges, merges = edges.distinct().checkpoint(), []
    while not edges.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(len(merges))).alias("draw"), F.col(c).alias("vertex"))
        both = edges.select(F.col("a").alias("v"), F.col("b").alias("u")).union(edges.select("b", "a"))
        into = both.groupBy("v").agg(F.min(drawn("u")).alias("u")).select("v", F.least(drawn("v"), "u")["vertex"].alias("into")).checkpoint()
        merges.append(into)
        a, b = into.toDF("a", "into_a"), into.toDF("b", "into_b")
        edges = edges.join(a, "a").join(b, "b").where("into_a != into_b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct().checkpoint()
    if not merges:
        return edges.select(F.col("a").alias("v"), F.col("b").alias("label"))
    roots = merges.pop()
    for into in reversed(merges):  # each is smaller than the one before
        later = roots.toDF("into", "root")
        roots = into.join(later, "into", "left").select("v", F.coalesce("root", "into").alias("into")).checkpoint()
    least = roots.groupBy("into").agg(F.min("v").alias("label"))
    return roots.join(least, "into").select("v", "label")


def _links(rows: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Those of the staged pairs ``a, b`` that are near copies."""
    wanted = staged(candidates.select(F.col("a").alias("ref")).union(candidates.select("b")).distinct(), "candidate-refs")
    texts = rows.select(F.struct("doc_order", "text_hash").alias("ref"), "text")
    sequences = staged(_word_sequences(only_documents(texts, wanted)).dropDuplicates(["ref"]), "sequences")
    # Aligning takes long for its few bytes, so the number of tasks must not follow from the size of the pairs.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = candidates.join(sequences.select(F.col("ref").alias("a"), F.col("words").alias("wa")), "a").repartition(tasks, "b").join(
        sequences.select(F.col("ref").alias("b"), F.col("words").alias("wb")), "b"
    )
    return staged(_aligned(pairs.select("a", "b", "wa", "wb"), similarity), "links")


def _rare_words(texts: DataFrame, similarity: float) -> DataFrame:
    """``ref, j, sketch`` for the rarest words of each short text, as many as its near copies can lack, and one more."""
    each = texts.select("ref", "n_words", F.explode("short_words").alias("sketch"))
    ranked = each.join(each.groupBy("sketch").agg(F.count("*").alias("n")), "sketch")
    rank = F.row_number().over(Window.partitionBy("ref").orderBy("n", "sketch"))
    lacking = F.floor(F.col("n_words") * (1 - similarity) + 1e-9)
    return ranked.withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("ref", F.lit(-1).alias("j"), "sketch")


def _bucket_members(texts: DataFrame, similarity: float) -> DataFrame:
    """``j, sketch, ref, others`` for the texts of each bucket with two or more; ``others`` are the text's next three
    sketches after the ``j``-th, 4 bytes each, where neighbours are compared."""
    same = Window.partitionBy("j", "sketch")
    following = F.transform(F.slice("sketches", F.col("j") + 2, F.lit(3)), lambda s: F.shiftright(s, 32).cast("int"))
    sketched = texts.select("ref", "sketches", F.posexplode("sketches").alias("j", "sketch")).select(
        "ref", "j", "sketch", F.when(F.col("j") < MERGING, following).alias("others")
    )
    listed = sketched.unionByName(_rare_words(texts, similarity), allowMissingColumns=True)
    return staged(listed.withColumn("n", F.count("*").over(same)).where("n > 1").select("j", "sketch", "ref", "others"), "bucket-members")


def _neighbours(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts that stand next to each other in a bucket."""
    before = F.lag("ref").over(Window.partitionBy("j", "sketch").orderBy("others", "ref"))
    pairs = members.where("others IS NOT NULL").select("ref", before.alias("before")).where("before IS NOT NULL")
    return pairs.select(F.least("ref", "before").alias("a"), F.greatest("ref", "before").alias("b")).distinct()


def _pairs_of_groups(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a, b`` of texts that share a bucket, but no group, and can be near copies by their numbers of words.

    A large bucket is cut into blocks, and each two blocks are compared on their own, so no task
    holds or compares a whole bucket.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of the last pair of blocks, which may go on in the next batch
        for batch in batches:
            seen = len(held) if held is not None else 0
            rows = pa.concat_batches([held, batch]) if seen else batch
            if not len(rows):
                continue
            blocks, block, label, n_words = (rows.column(c).to_numpy() for c in ("blocks", "block", "label", "n_words"))
            bins = np.frombuffer(b"".join(rows.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)
            coarse = bins.reshape(-1, BINS // COARSE, COARSE).sum(axis=1, dtype=np.uint16)
            begins = np.flatnonzero(np.append(True, np.diff(blocks) != 0))
            first = np.repeat(begins, np.diff(np.append(begins, len(rows))))
            earlier = np.arange(len(rows)) - first
            earlier[:seen] = 0
            total = np.cumsum(earlier)
            start = seen
            while start < len(rows):
                stop = max(int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")), start + 1)
                counts = earlier[start:stop]
                x, y = np.repeat(first[start:stop], counts) + within(counts), np.repeat(np.arange(start, stop), counts)
                most = ((1 - similarity) * np.maximum(n_words[x], n_words[y]) + 1e-9).astype(np.int64)
                apart = np.abs(n_words[x] - n_words[y])
                # Blocks of their own are compared within; of two blocks, only texts of different ones.
                good = np.flatnonzero((label[x] != label[y]) & (apart <= most) & ((block[x] != block[y]) | (block[x] < 0)))
                x, y, most, apart = x[good], y[good], most[good], apart[good]
                for summed in (coarse, bins):
                    p, q = summed[x], summed[y]
                    # An edit changes one word at most on either side.
                    good = np.flatnonzero((np.maximum(p, q) - np.minimum(p, q)).sum(axis=1, dtype=np.int64) + apart <= 2 * most)
                    x, y, most, apart = x[good], y[good], most[good], apart[good]
                if len(x):
                    yield pa.record_batch({"a": rows.column("ref").take(pa.array(x)), "b": rows.column("ref").take(pa.array(y))})
                start = stop
            held = rows.slice(int(begins[-1]))

    n_blocks = F.ceil(F.count("*").over(Window.partitionBy("j", "sketch")) / BLOCK)
    cut = members.select("j", "sketch", "ref", F.xxhash64("label").alias("label"), n_blocks.alias("n")).withColumn("block", F.pmod(F.xxhash64("ref"), "n"))
    spread = cut.join(texts.select("ref", "n_words", "bins"), "ref").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    both = F.xxhash64("j", "sketch", F.least("block", "other"), F.greatest("block", "other")).alias("blocks")
    own = F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block"))
    placed = spread.select(both, own.alias("block"), "label", "ref", "n_words", "bins").repartition("blocks").sortWithinPartitions("blocks")
    ref = "struct<doc_order:long,text_hash:long>"
    return placed.mapInArrow(compare, f"a {ref}, b {ref}").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _all_links(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all near copies which share a bucket."""
    members = _bucket_members(texts, similarity)
    neighbours = staged(_neighbours(members), "neighbours")
    links = _links(rows, neighbours, similarity)
    merged = members.join(least_reachable(links).toDF("ref", "label"), "ref", "left").select("j", "sketch", "ref", F.coalesce("label", "ref").alias("label"))
    # A bucket whose texts are all in one group has nothing left to find.
    bucket = Window.partitionBy("j", "sketch")
    several = merged.withColumn("several", F.min("label").over(bucket) != F.max("label").over(bucket)).where("several").drop("several")
    rest = _pairs_of_groups(staged(several, "bucket-members"), texts, similarity).join(neighbours, ["a", "b"], "left_anti")
    return links.union(_links(rows, staged(rest, "pairs-of-groups"), similarity))


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For each row: ``doc_id, class_id, class_size, kept, doc_order, text_hash``.

    A class is named by its smallest id, whose row stays.  The last two columns tell rows
    without an id, or with a repeated one, apart.
    """
    prepare(docs.sparkSession)
    shingle, sketches = sketch_plan(similarity)
    ref = F.struct("doc_order", "text_hash").alias("ref")
    rows = docs.select(document_order().alias("doc_order"), F.xxhash64("text").alias("text_hash"), "text")
    scanned = staged(_sketches(rows, shingle, sketches), "sketches").select(ref, "w1", "w2", "sketches", "n_words", "bins", "short_words")

    # Equal word sequences are one text, for which its first row stands.
    first = F.min_by(F.struct("sketches", "n_words", "bins", "short_words"), "ref").alias("first")
    texts = staged(scanned.groupBy("w1", "w2").agg(first, F.min("ref").alias("ref")).select("w1", "w2", "ref", "first.*"), "texts")
    labels = least_reachable(_all_links(rows, texts, similarity))

    classes = texts.join(labels.withColumnRenamed("v", "ref"), "ref", "left").select("w1", "w2", F.coalesce("label", "ref").alias("class"))
    members = staged(scanned.select("ref", "w1", "w2").join(classes, ["w1", "w2"]).select("ref", "class"), "members")
    sizes = members.groupBy("class").agg(F.count("*").alias("class_size"))
    first = F.row_number().over(Window.partitionBy("ref").orderBy("class_size")) == 1
    grouped = members.join(sizes, "class").select("ref.*", F.col("class.doc_order").alias("class_order"), "class_size", ((F.col("ref") == F.col("class")) & first).alias("kept"))
    wordless = rows.select("doc_order", "text_hash").join(scanned.select("ref.*"), ["doc_order", "text_hash"], "left_anti").select(
        "doc_order", "text_hash", F.col("doc_order").alias("class_order"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept")
    )
    return grouped.union(wordless).select(
        given_id("doc_order").alias("doc_id"), given_id("class_order").alias("class_id"), "class_size", "kept", "doc_order", "text_hash"
    )


def without_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near copies, with all its columns."""
    return kept_documents(docs, staged(near_copies(docs, similarity), "near-copies"))
