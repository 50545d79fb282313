"""Source divergence against plain dictionaries, and the skyband against counting dominators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from archlens.llm import source_audit
from archlens.llm.source_audit import share, skyband, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plainly(rows, top, min_docs=3):
    found, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(LOWER))
        sources[lang].add(source)
        found[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        q = shares(sum((found[lang, s] for s in names), Counter()))
        p = {s: shares(found[lang, s]) for s in names}
        for a in names:
            pairs = [(-sum((p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept), b.encode()) for b in names if b != a]
            terms = [(-((p[a][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if found[lang, a][t] and p[a][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, a, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize(("folder", "top", "buffered"), [("small", 200, 16_384), ("small", 5, 40), ("odd", 200, 16_384)])
def test_equals_plain_dictionaries(spark, request, monkeypatch, folder, top, buffered):
    monkeypatch.setattr(source_audit, "BUFFERED", buffered)
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, source_divergence(docs, top).collect())) == plainly(rows, top)


def test_odd_rows(spark):
    rows = [
        *[("en", "a", "Aa bB-cc\x00ÄÖ ÄÖ")] * 3, ("en", "b", None), ("en", None, "aa " * 3), (None, "x", "once"), (None, "y", ""), ("de", "only", "eins"),
    ]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "lang string, source string, text string, term string, value int")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plainly(rows, 200)
    assert source_divergence(docs.where("false")).collect() == []


def test_long_texts_are_cut_between_terms(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE_BYTES", 7)
    monkeypatch.setattr(source_audit, "TALLY_TERMS", 2)
    text = b"alpha Beta, gamma alpha"
    assert b"".join(source_audit._pieces(text)) == text
    assert [t for p in source_audit._pieces(text) for t in TERM.findall(p.decode())] == TERM.findall(text.decode())


def test_skyband_by_counting_dominators():
    rng = np.random.default_rng(5)
    for n, values, k in ((400, 6, 3), (700, 50, 10), (1500, 4, 40), (1, 1, 1)):
        own, usual = rng.integers(1, values + 1, n), rng.integers(1, values + 1, n)
        terms = np.array([f"{i:05}".encode() for i in rng.permutation(n)], object)
        want = {i for i in range(n) if sum((own >= own[i]) & (usual <= usual[i]) & (terms < terms[i])) < k}
        assert set(skyband(own, usual, terms, k).tolist()) == want


def test_share_of_huge_counts():
    counts, total = np.array([0, 1, 7, 10**15 - 1, 10**15]), 10**15
    assert share(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]
