"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, per language and hash bucket, in every
task and then across tasks.  The matrix of log-probabilities is as large as the languages
times the buckets, whatever the corpus, and goes to all tasks.  A batch of texts is a sparse
matrix that lists each text's buckets; its product with the log-probabilities gives the scores.
Very long texts are counted and scored in parts of ``SLICE_BYTES``, whose sums are added.

Defined cases: a null text, or one without a letter, is ``UNDETERMINED`` with score 0, and so
is every text if no row is labelled.  Repeated rows are predicted alike.  Ties go to the
language that sorts first.  An empty table gives no rows.  Only the columns named below are read,
whatever other columns there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.llm.storage import prepare
from archlens.llm.text_arrays import BASE, SLICE_BYTES, mix, slices

UNDETERMINED = "und"
MAYBE_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, bucket]``: log-probability of an n-gram bucket in a language; ``prior``: of the language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    lengths: tuple[int, ...]


@dataclass
class Characters:
    """Code points of some consecutive texts of a column, or of a part of one text.

    Text ``first + i`` has ``codes[offsets[i] : offsets[i + 1]]``.  A part is followed by the characters that its last
    n-grams run into.
    """

    first: int
    codes: np.ndarray
    offsets: np.ndarray


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def lower_characters(column: pa.Array, beyond: int, limit: int = SLICE_BYTES) -> Iterator[Characters]:
    """The lower-cased texts of a column in slices of about ``limit`` bytes; ``beyond`` is how many characters may follow a part."""
    for piece in slices(pc.utf8_lower(column), limit):
        begins = (piece.data & 0xC0) != 0x80  # bytes that begin a character
        if len(piece) > 1 or len(piece.data) <= limit:
            yield Characters(piece.first, _code_points(piece.data), np.append(0, np.cumsum(begins))[piece.offsets])
            continue
        cuts = [at + int(np.argmax(begins[at:])) for at in range(0, len(begins) - 3, limit)] + [len(begins)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            following = np.flatnonzero(begins[end : end + 4 * beyond + 4])
            until = end + int(following[beyond]) if len(following) > beyond else len(begins)
            yield Characters(piece.first, _code_points(piece.data[start:until]), np.array([0, int(begins[start:end].sum())]))


def gram_buckets(piece: Characters, lengths: tuple[int, ...], buckets: int) -> Iterator[np.ndarray]:
    """For each length, the bucket of the n-gram that begins at every character of the texts.

    An n-gram that would run over the end of its text is padded with zeros, so that a text's
    n-grams do not depend on its neighbours.
    """
    own, ends = int(piece.offsets[-1]), piece.offsets[1:].copy()
    ends[-1:] = len(piece.codes)
    left = np.repeat(ends, np.diff(piece.offsets)) - np.arange(own)
    hashed = np.zeros(own, np.uint64)
    for n in range(max(lengths)):
        shifted = np.zeros(own, np.uint64)
        following = piece.codes[n : n + own]
        shifted[: len(following)] = following
        hashed = hashed * np.uint64(BASE) + np.where(left > n, shifted, np.uint64(0))
        if n + 1 in lengths:
            yield (mix(hashed + np.uint64((n + 1) << 56)) & np.uint64(buckets - 1)).astype(np.int64)


def train(labelled: DataFrame, lengths: tuple[int, ...] = (2, 3, 4), buckets: int = 1 << 16, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on the ``text`` and non-null ``lang`` of all rows.  ``buckets`` is a power of two."""

    prepare(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for name in langs:
                texts[name] = texts.get(name, 0) + 1
            for piece in lower_characters(batch.column("text"), max(lengths) - 1):
                names, of_text = np.unique(langs[piece.first : piece.first + len(piece.offsets) - 1], return_inverse=True)
                of_character = np.repeat(of_text, np.diff(piece.offsets)) * buckets
                found = np.zeros(len(names) * buckets, np.int64)
                for grams in gram_buckets(piece, lengths, buckets):
                    found += np.bincount(of_character + grams, minlength=len(found))
                for i, name in enumerate(names.tolist()):
                    totals[name] = totals.get(name, 0) + found[i * buckets : (i + 1) * buckets]
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": [name] * (len(used) + 1), "bucket": np.append(used, -1), "n": np.append(counts[used], texts[name])}
            )

    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    at = {name: i for i, name in enumerate(languages)}
    of_bucket = rows["bucket"] >= 0
    counts = np.full((buckets, len(languages)), smoothing)
    grams = rows[of_bucket]
    counts[grams["bucket"], grams["lang"].map(at).astype(int)] += grams["n"]
    prior = np.ones(len(languages))
    prior[rows[~of_bucket]["lang"].map(at).astype(int)] += rows[~of_bucket]["n"]
    return LanguageModel(languages, np.ascontiguousarray(np.log(counts / counts.sum(0)).T, np.float32), np.log(prior / prior.sum()), lengths)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in MAYBE_LETTER.finditer(text))


def _scored(column: pa.Array, m: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language and its posterior probability for each text of a column."""
    kinds = len(m.languages)
    logs = np.tile(m.prior, (len(column), 1))
    for piece in lower_characters(column, max(m.lengths) - 1) if kinds else ():
        texts = slice(piece.first, piece.first + len(piece.offsets) - 1)
        for grams in gram_buckets(piece, m.lengths, m.weights.shape[1]):
            for kind in range(kinds):
                sums = np.append(0.0, np.cumsum(m.weights[kind][grams], dtype=np.float64))
                logs[texts, kind] += sums[piece.offsets[1:]] - sums[piece.offsets[:-1]]
    chances = np.exp(logs - logs.max(1, keepdims=True, initial=-np.inf)) if kinds else np.ones((len(column), 1))
    best, sure = chances.argmax(1), chances.max(1) / chances.sum(1)
    letters = np.array([bool(kinds) and t is not None and has_letter(t) for t in column.to_pylist()], bool)
    return np.array([*m.languages, UNDETERMINED], object)[np.where(letters, best, kinds)], np.where(letters, sure, 0.0)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; the score is the language's posterior probability."""
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _scored(batch.column("text"), shared.value)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is determined with at least this probability."""
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _scored(batch.column("text"), shared.value)
            yield batch.filter(pa.array((names != UNDETERMINED) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """A quarter of the ids, which training leaves out so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents outside the held-out quarter, and predict all: ``doc_id, held_out, lang_pred, score``."""
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
