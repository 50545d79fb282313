"""How far the sources of a language differ in their words, and by which words each stands out.

Every source of a language is a distribution over the language's common terms.  Two sources are
compared by a chi-square distance over all of these terms; a source is compared with its whole
language term by term, and the terms that it uses most beyond the usual are listed.

The list needs only the best few terms of each source, but their values are comparable only
once all counts are known, and a source may hold a third of all text.  So each task keeps a
*skyband*: the terms that fewer than ``top`` others dominate, that is, others with at least as
many occurrences in the source, at most as many in the language, and an earlier place in the
alphabet.  A dominating term ranks higher whatever the totals are, so no listed term is lost, and
only the merged skybands are ranked.

All arithmetic is in whole numbers: shares are in billionths, rounded down, plus one.

Defined cases: a null text, language or source counts as empty.  A source without terms has every
term zero times and is compared like the others.  A language without common terms has distances
of 0 and lists no terms.  Repeated rows count each time.  An empty table gives an empty result.
A long text is counted in pieces.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.storage import prepare, staged

#: Letters of A to Z as lower case, bytes beyond ASCII as they are, all others as blanks.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
NOT_IN_TERM = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
PIECE_BYTES = 1 << 20
#: Distinct terms that a task counts before it hands them on.
TALLY_TERMS = 1_000_000
#: Candidates of one source that a task gathers before it reduces them to their skyband.
BUFFERED = 16_384


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut between terms."""
    start = 0
    while start < len(text):
        cut = NOT_IN_TERM.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and documents that have it.  An empty term stands for the source itself."""
    tallies: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, documents) in tallies.items():
            terms = [b"", *found]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()), "n": pa.array([0, *found.values()], pa.int64()),
                "docs": pa.array([0, *(documents[t] for t in found)], pa.int64()),
            })
        tallies.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            found, documents = tallies[lang, source]
            before, own = len(found), set()
            for piece in _pieces(text.as_py() or b""):
                terms = piece.translate(TERM_BYTES).split()
                found.update(terms)
                own.update(terms)
            documents.update(own)
            size += len(found) - before
            if size > TALLY_TERMS:
                yield from handed_on()
                size = 0
    yield from handed_on()


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` for counts up to the total, by long division in steps that fit 64 bits."""
    quotient, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // total, rest % total
    return quotient + 1


def skyband(own: np.ndarray, usual: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Which rows fewer than ``k`` others dominate: ``own`` no smaller, ``usual`` no larger, and an earlier term.

    Terms must differ.  In the order by falling ``own``, rising ``usual`` and term, all that
    dominate a row come before it, and a row with ``k`` of them has as many within the skyband.
    """
    place = np.empty(len(terms), np.int64)
    place[pc.sort_indices(pa.array(terms, pa.binary())).to_numpy()] = np.arange(len(terms))
    order = np.lexsort((place, usual, -own))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(own[order]) != 0) | (np.diff(usual[order]) != 0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    order = order[np.arange(len(order)) - first < k]  # of equal counts, only the first k terms can remain
    kept = order[:0]
    for at in range(0, len(order), 512):
        rows = order[at : at + 512]
        inside = np.tri(len(rows), k=-1, dtype=bool) & _below(usual, place, rows, rows)
        kept = np.append(kept, rows[_below(usual, place, rows, kept).sum(1) + inside.sum(1) < k])
    return kept


def _below(usual: np.ndarray, place: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (usual[others] <= usual[rows, None]) & (place[others] < place[rows, None])


def _compare(top: int, sources: dict[str, list[str]], occurrences: dict[str, np.ndarray], sizes: dict[str, tuple[int, int]]):
    """A scan over terms that yields partial distances between sources and the skyband of each source's terms."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = {}
        candidates = defaultdict(lambda: [np.zeros(0, np.int64)] * 3 + [np.zeros(0, object)])
        for batch in batches:
            langs, terms = np.array(batch.column("lang").to_pylist(), object), np.array(batch.column("term").to_pylist(), object)
            usual_counts, lists = batch.column("n").to_numpy(), batch.column("by_source")
            for lang in set(langs):
                names = sources[lang]
                total = distances.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                rows = np.flatnonzero((langs == lang) & (terms != b""))
                if not len(rows):
                    continue
                chosen = lists.take(pa.array(rows))
                flat = chosen.flatten()
                at = pc.list_parent_indices(chosen).to_numpy()
                of = pc.index_in(flat.field("source"), value_set=pa.array(names, pa.string())).to_numpy()
                counts = np.zeros((len(rows), len(names)), np.int64)
                counts[at, of] = flat.field("n").to_numpy()
                n_terms, n_usual = sizes[lang]
                p = share(counts + 1, occurrences[lang] + n_terms)
                q = share(usual_counts[rows] + 1, n_usual + n_terms)
                for a in range(len(names)):
                    total[a] += ((p[:, a, None] - p) ** 2 // p).sum(0)
                values = (p - q[:, None]) ** 2 // q[:, None]
                for a in range(len(names)):
                    more = np.flatnonzero((counts[:, a] > 0) & (p[:, a] > q))
                    found = counts[more, a], usual_counts[rows[more]], values[more, a], terms[rows[more]]
                    known = candidates[lang, a] = [np.append(x, y) for x, y in zip(candidates[lang, a], found, strict=True)]
                    if len(known[0]) > BUFFERED:
                        kept = skyband(known[0], known[1], known[3], top)
                        candidates[lang, a] = [x[kept] for x in known]
                        if len(kept) > BUFFERED // 2:  # nearly all remain: hand them on
                            yield _rows("term", lang, names[a], candidates[lang, a][3], candidates[lang, a][2])
                            del candidates[lang, a]
        for (lang, a), (own, usual, values, found) in candidates.items():
            kept = skyband(own, usual, found, top)
            yield _rows("term", lang, sources[lang][a], found[kept], values[kept])
        for lang, total in distances.items():
            items = np.array([name.encode() for name in sources[lang]], object)
            for a, name in enumerate(sources[lang]):
                others = np.arange(len(items)) != a
                yield _rows("pair", lang, name, items[others], total[a][others])

    return scan


def _rows(part: str, lang: str, source: str, items: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    n = len(items)
    return pa.record_batch({
        "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()), "part": pa.array([part] * n, pa.string()),
        "item": pa.array(items, pa.binary()), "value": pa.array(values, pa.int64()),
    })


def source_divergence(docs: DataFrame, top: int = 200, min_docs: int = 3) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` has the distance from every other source of the language, the farthest first;
    part ``term`` the ``top`` terms that the source uses more than its language does.  A term
    takes part if at least ``min_docs`` documents of the language have it.

    The totals of each source are held by the driver and all tasks.  As the result has a row
    for each two sources of a language, their number is at most about the root of the result's.
    """
    prepare(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    is_term = F.length("term") > 0
    terms = staged(
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"), F.sum("n").alias("n"))
        .where(~is_term | (F.col("docs") >= min_docs)).drop("docs"),
        "source-terms",
    )
    sources, occurrences, sizes = defaultdict(list), defaultdict(list), {}
    for row in terms.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
        sources[row["lang"]].append(row["source"])
        occurrences[row["lang"]].append(row["n"])
    for row in terms.groupBy("lang").agg(F.count_if(is_term).alias("terms"), F.sum("n").alias("n")).collect():
        sizes[row["lang"]] = row["terms"], row["n"]
    scan = _compare(top, dict(sources), {lang: np.array(n, np.int64) for lang, n in occurrences.items()}, sizes)
    compared = staged(terms.mapInArrow(scan, "lang string, source string, part string, item binary, value long"), "source-values")

    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(best).withColumn("item", F.col("item").cast("string"))
