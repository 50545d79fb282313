"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import random
import time
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from archlens.llm import alignment, decontamination, exact_dedup, jobs, language_id, line_dedup, near_dedup, packing
from archlens.llm import secrets_scan, substring_dedup, token_records, warc
from archlens.llm.storage import document_order, prepare

SCHEMA = "doc_id long, text string, lang string, source string, ref string, row string"


def words(n: int, seed: int, of: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(of, k=draw.randint(3, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, an empty and a long text, and repeated rows."""
    base, passage = words(200, 1), words(60, 2)
    near = [*base]
    near[50] = "changed"
    texts = {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: " ".join(words(150, 3) + passage), 5: " ".join(passage + words(30, 4)),
        6: None, 7: "", 8: "?! 12", 9: " ".join(words(20_000, 5)), 10: "Größe über alles", None: " ".join(passage),
    }
    found = [(i, t, "en" if i and i % 2 else None, "s" if i else None, "clashing", "names") for i, t in texts.items()]
    return [*found, found[0], found[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return prepare(spark).createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return prepare(spark).createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def plain_distance(a, b) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_banded_distance_equals_the_full_matrix():
    draw = random.Random(7)
    for _ in range(4000):
        a, b = ["".join(draw.choices("abc", k=draw.randint(0, 12))) for _ in range(2)]
        limit, full = draw.randint(0, 8), plain_distance(a, b)
        assert alignment.edit_distance(a, b, limit) == (full if full <= limit else None)


def test_exact_copies(docs, rows, empty):
    found = exact_dedup.exact_copies(docs).collect()
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(hashlib.sha256((row[1] or "").lower().encode()).hexdigest(), []).append(row[0])
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in group if i is not None), default=None), len(group))
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_golomb_code_round_trip():
    draw = np.random.default_rng(1)
    for n in (1, 2, 500, 40_000):
        width = 1 << 60
        values = np.unique(draw.integers(width, 2 * width, n, dtype=np.uint64))
        bits, code = exact_dedup.rice_encode(values, width, width)
        assert (exact_dedup.rice_decode(code, len(values), bits, width) == values).all()


def test_near_copies(docs, rows, empty):
    found = near_dedup.near_copies(docs).collect()
    assert len(found) == len(rows)
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1
    assert all(classes[i] == i for i in (4, 5, 6, 7, 9, 10, None))
    kept = near_dedup.without_near_copies(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10]
    assert near_dedup.near_copies(empty).count() == 0


def test_components_of_chains(spark):
    ref = "struct<doc_order:long,text_hash:long>"
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 103)]
    edges = spark.createDataFrame([((a, 0), (b, 0)) for a, b in links], f"a {ref}, b {ref}")
    found = {r.v[0]: r.label[0] for r in near_dedup.least_reachable(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages(docs, rows, empty, window):
    last, first = 1 << 62, {}
    ranked = sorted((last if r[0] is None else r[0], (r[1] or "").encode().split()) for r in rows)
    for i, w in ranked:
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    want = []
    for i, w in ranked:
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        rest = b" ".join(x for x, g in zip(w, gone, strict=True) if not g)
        want.append((i, len(w), sum(gone), hashlib.sha256(rest).hexdigest()))
    statistics, _ = substring_dedup.repeated_passages(docs, window)
    assert sorted((last if r[0] is None else r[0], *r[1:]) for r in statistics.collect()) == want
    assert substring_dedup.repeated_passages(empty, window)[0].count() == 0


def test_difference_covers():
    for period, residues in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


@pytest.mark.parametrize("shortest", [1, 20])
def test_repeated_lines(spark, empty, shortest):
    lines = ["a", "ab", "xyz", "xy", "shirt", "}", "The first line of this text", "The first line of this test", "The first line of this tests", "short", "", "A wholly different line of text", "à wholly different line of text"]
    draw = random.Random(3)
    texts = [(i, "\n".join(draw.choices(lines, k=5))) for i in range(12)] + [(20, None), (None, lines[-2]), (21, "long " * 9000), (22, "long " * 8999 + "lung ")]
    seen, want = [], {}
    for i, text in texts:
        want[i] = []
        for k, line in enumerate(text.split("\n") if text is not None else []):
            if line:
                if any(line == s or min(len(line), len(s)) >= shortest and alignment.edit_distance(line, s, 1) is not None for s in seen):
                    want[i].append(k)
                seen.append(line)
    made = spark.createDataFrame([(*t, "clashing", "names") for t in [*texts, texts[0]]], "doc_id long, text string, line string, place string")
    found = {(r.doc_order, r.text_hash): r.repeated for r in line_dedup.repeated_lines(made, shortest).collect()}
    keyed = made.select("doc_id", document_order(), F.xxhash64("text")).collect()
    assert {i: found.get((order, text), []) for i, order, text in keyed} == want
    assert line_dedup.line_statistics(empty).count() == 0


def test_benchmark_leaks(spark, docs, empty):
    item = words(40, 9, "klmnopqrst")
    changed = [*item]
    changed[3] = changed[3][:-1] + "x"
    texts = [(1, " ".join(words(300, 10) + changed)), (2, "!! ".join(item).upper()), (3, " ".join(item[:8] + words(50, 11))), (4, None)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    made = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(made, benchmark).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.without_leaks(made, benchmark).collect()} == {3, 4}
    assert decontamination.benchmark_leaks(docs, benchmark).count() == decontamination.benchmark_leaks(empty, benchmark).count() == 0


def test_languages(spark, docs, empty):
    """Two made-up languages that differ in their letters are told apart on held-out rows."""
    made = [(i, " ".join(words(12, i, "aeiourst" if i % 2 else "bdgkmnyz")), "x" if i % 2 else "y") for i in range(200)]
    found = language_id.identify_languages(spark.createDataFrame([*made, (900, "12 ?", "x"), (901, None, "y")], "doc_id long, text string, lang string")).collect()
    want = {i: lang for i, _, lang in made} | {900: "und", 901: "und"}
    assert {r.doc_id: r.lang_pred for r in found} == want
    assert any(r.held_out for r in found) and all(0 <= r.score <= 1 for r in found)
    assert language_id.identify_languages(docs).count() == docs.count()
    assert language_id.identify_languages(empty).count() == 0


def test_packing(docs, rows, empty, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path).collect()
    encode = Tokenizer.from_file(path).encode
    for i, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in ends.values() if n != 1024)
    assert packing.pack(empty, path).count() == 0


def test_long_texts_are_scored_in_parts():
    """The n-grams of a text are the same however it is cut, and are those of its characters."""
    texts = ["Größe ÜBER", "", None, "да нет 🙂" * 40, "a", "ends é"]

    def grams(limit: int) -> dict[int, list]:
        found: dict[int, list] = {}
        for piece in language_id.lower_characters(pa.array(texts), 3, limit):
            for n, buckets in enumerate(language_id.gram_buckets(piece, (2, 3, 4), 1 << 40)):
                for i, (a, b) in enumerate(zip(piece.offsets, piece.offsets[1:], strict=False)):
                    found.setdefault(piece.first + i, [[], [], []])[n] += buckets[a:b].tolist()
        return found

    whole = grams(1 << 20)
    assert all(whole == grams(limit) for limit in (5, 16, 33))
    for i, text in enumerate(texts):
        for n, buckets in zip((2, 3, 4), whole[i], strict=True):
            own = [(text or "").lower()[k : k + n] for k in range(len(text or ""))]
            assert len(own) == len(buckets) and len(set(own)) == len(set(buckets)) == len({*zip(own, buckets, strict=True)})


def test_language_scores_equal_the_formula(spark):
    """Posterior probabilities, also of ties and a very long text, equal those summed n-gram by n-gram."""
    rows = [(1, "abab abba", "x"), (2, "baba cc", "y"), (3, "abcabc", "y"), (4, "ccc", "x")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), lengths=(2,), buckets=1 << 12)

    def bucket(gram: str) -> int:
        return int(next(language_id.gram_buckets(next(language_id.lower_characters(pa.array([gram]), 1)), (2,), 1 << 12))[0])

    def logs(text: str) -> np.ndarray:
        counts = {lang: Counter(bucket(t[k : k + 2]) for _, t, of in rows if of == lang for k in range(len(t))) for lang in "xy"}
        return np.array([
            math.log(0.5) + sum(math.log((c[bucket(text[k : k + 2])] + 0.5) / (c.total() + 0.5 * (1 << 12))) for k in range(len(text))) for c in counts.values()
        ])

    texts = ["ab", "cc ab", "zz", "q", "abba " * 300]
    found = language_id.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for r in found:
        want = np.exp(logs(texts[r.doc_id]) - logs(texts[r.doc_id]).max())
        assert r.lang_pred == "xy"[int(want.argmax())] and r.score == pytest.approx(want.max() / want.sum(), abs=1e-3)


@pytest.mark.parametrize("targets", [None, {"a": 0.2, "b": 0.3, "c": 0.5}])
def test_packed_windows_have_the_target_proportions(spark, tokenizers, monkeypatch, targets):
    """Each full window, in every block, until a queue runs dry; nothing is lost or repeated."""
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 1 << 14)
    sizes = {"a": 50, "b": 30, "c": 20}
    texts = [(None if i == 7 else i, " ".join(words(400 if i % 9 else 5000, i)), s) for k, s in enumerate(sizes) for i in range(100 * k, 100 * k + sizes[s])]
    made = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(made, f"{tokenizers}/byte_bpe_50k.json", targets=targets).toPandas()
    total = pieces.groupby("source")["length"].sum()
    want = dict(targets or total / total.sum())
    windows = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = windows[windows.sum(axis=1) == 1024]
    dry = int(min(total[s] / want[s] for s in want)) >> 14  # blocks before a queue runs dry
    full = full[full.index.to_numpy() // (1 << 32) < dry]
    assert len(full) == 16 * dry > 100
    for source, share in want.items():
        assert (full[source] - 1024 * share).abs().max() <= 2 * packing.LEAST
        assert abs(full[source].mean() - 1024 * share) < 2
    tokens = made.count(), pieces["length"].sum()
    ends = pieces[pieces["start"] + pieces["length"] == pieces["doc_tokens"]]
    assert tokens == (len(ends), ends["doc_tokens"].sum())


def test_token_records(docs, rows, empty, tokenizers):
    from tokenizers import Tokenizer

    path, at, want = f"{tokenizers}/word_bpe_49k.json", 0, []
    encode = Tokenizer.from_file(path).encode
    for i, text in sorted(((r[0], r[1]) for r in rows if r[0] is not None), key=lambda r: r[0]):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_records.recorded_tokens(docs.where("doc_id IS NOT NULL"), path).collect())) == want
    assert token_records.recorded_tokens(empty, path).count() == 0


def test_damaged_records_are_found():
    data, lengths = token_records.frame([b"abc", b"", b"x" * 700])
    assert token_records.unframe(data, lengths - 16) == [b"abc", b"", b"x" * 700]
    assert int(token_records.crc32c(np.frombuffer(b"123456789", np.uint8), np.array([0, 9]))[0]) == 0xE3069283
    with pytest.raises(ValueError):
        token_records.unframe(data[:40] + b"?" + data[41:], lengths - 16)


def test_archives(spark):
    pages = [(3, "http://a", "same"), (1, "http://b", "same"), (2, None, None), (5, "http://c\r\nX: y", "ü" * 9), (None, "http://d", "same"), (6, "http://e", "")]
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 4, "response", None), (3, 4, "revisit", 1), (None, 4, "revisit", 1), (2, 0, "response", None), (6, 0, "revisit", 2), (5, 18, "response", None),
    }
    record = warc.member(1, None, b"payload", None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in warc.read_archive(io.BytesIO(record + record))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        [*warc.read_archive(io.BytesIO(gzip.compress(gzip.decompress(record).replace(b"payload\r", b"pay1oad\r"))))]


def test_wrapped_secrets(docs, empty):
    secret = "password=madeup4thistest"  # made up for the test
    once = base64.b64encode(secret.encode()).decode()
    wraps = [
        urllib.parse.quote(secret, safe=""), urllib.parse.quote(urllib.parse.quote("é" + secret, safe=""), safe=""), once, base64.b64encode(once.encode()).decode(),
        base64.b64encode(gzip.compress(secret.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in secret),
    ]
    for wrap in wraps:
        spans = secrets_scan.find_wrapped(f"see é {wrap} end")
        assert spans and all(6 <= a < b <= 7 + len(wrap) for a, _, b in spans)
    assert secrets_scan.listed({*secrets_scan.find(f"x {secret}, token: abc")}) == "assign:2:26"
    assert secrets_scan.secret_spans(docs).count() == docs.count()
    assert secrets_scan.secret_spans(empty).count() == 0


def test_benchmark_items_with_replaced_words(spark):
    """A copy is found up to the edit budget of a tenth, wherever the edits fall."""
    draw = random.Random(5)
    item = words(16, 12, "klmnopqrst")
    item[7] = "replaced"
    text, rest = " ".join(item)[:100].strip(), " ".join(words(60, 13))
    texts = [text.replace("replaced", "otherone")]
    for _ in range(40):
        edited = [*text]
        for i in draw.sample(range(len(text)), len(text) // 10):
            edited[i] = "z"
        texts.append("".join(edited))
    made = spark.createDataFrame([(i, f"{rest} {t} {rest}") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(made, benchmark).collect()} == {*range(len(texts))}
    assert decontamination.without_leaks(made, benchmark).count() == 0


def test_short_benchmark_items(spark):
    """Short items are found as whole words in a row, within one text."""
    texts = ["So: what is 7 x 8? 56", "what is 7 x 80", "what is 7", "x 8", "somewhat is 7 x 8", "WHAT is 7 x 8", None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "what is 7 x 8"), (3, "?!"), (4, "x 80")], "item_id long, text string")
    found = decontamination.benchmark_leaks(made, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.passages, r.edits) for r in found) == [(0, 1, 1, 0), (0, 2, 1, 0), (1, 4, 1, 0), (5, 1, 1, 0), (5, 2, 1, 0)]
    assert {r.doc_id for r in decontamination.without_leaks(made, benchmark).collect()} == {2, 3, 4, 6, 7}


def test_near_copies_against_all_pairs(spark):
    """Texts that share half their words with all others: at least 98 % of the near copies among them are found, up to the limit."""
    draw, passage, texts = random.Random(11), words(60, 12), []
    for i in range(110):
        own = passage + words(60, 100 + i)
        texts.append(own)
        for share in (0.03, 0.1, 0.17, 0.19)[: i % 5]:
            copy = [*own]
            for at in draw.sample(range(len(own)), int(share * len(own))):
                copy[at] = f"new{draw.random()}".replace(".", "")
            texts.append(copy)
    near = [(i, j) for i in range(len(texts)) for j in range(i) if alignment.edit_distance(texts[i], texts[j], int(0.2 * 120)) is not None]
    made = prepare(spark).createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(made).collect()}
    found = sum(classes[i] == classes[j] for i, j in near)
    assert len(near) > 200
    assert found >= 0.98 * len(near)
    group = {i: {i} for i in range(len(texts))}  # what all pairs join
    for i, j in near:
        if group[i] is not group[j]:
            group[i] |= group[j]
            for k in group[j]:
                group[k] = group[i]
    assert all(classes[i] in group[i] for i in classes)



def assert_classes_of_all_pairs(spark, texts, links):
    """The classes are the connected components of the near copies among all pairs, of which there are ``links``."""
    least, near = list(range(len(texts))), 0
    for i, b in enumerate(texts):
        for j, a in enumerate(texts[:i]):
            if alignment.edit_distance(a, b, int(0.2 * max(len(a), len(b)) + 1e-9)) is not None:
                near += 1
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert near >= links
    found = near_dedup.near_copies(made).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(least))
    assert {r.doc_id for r in found if r.kept} == set(least)


def test_near_copies_among_short_texts(spark):
    """Every fifth word changed, which leaves few runs of words as they were."""
    rng, texts = random.Random(5), []
    for _ in range(150):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randint(3, 50))]
        texts += [base, [f"x{rng.randrange(40)}" if i % 5 == 2 else w for i, w in enumerate(base)]]
    assert_classes_of_all_pairs(spark, texts, 80)


def test_near_copies_in_a_crowded_bucket(spark, monkeypatch):
    """Versions of one text, most of them just too far apart, so that near copies have others between them."""
    monkeypatch.setattr(near_dedup, "BLOCK", 20)  # so that buckets are cut
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(150):
        changed = set(rng.sample(range(200), 24))
        texts.append([f"x{rng.randrange(10**6)}" if i in changed else w for i, w in enumerate(base)])
    assert_classes_of_all_pairs(spark, texts, 25)


def test_near_copies_just_above_the_limit(spark):
    """Pairs with 18 % replaced words, alone and in a template that all texts share, are all found."""
    draw, template, texts = random.Random(8), words(180, 20), []
    for i in range(120):
        own = words(300, 100 + i) if i % 2 else template + words(120, 100 + i)
        copy = [*own]
        for k in draw.sample(range(300), 54):
            copy[k] = f"new{i}x{k}"
        texts += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(copy))]
    found = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i in range(240)}


def test_secrets_under_compression(monkeypatch):
    secret = b"password=madeup4thistest"  # made up for the test
    noise = random.Random(4).randbytes(300)
    packed = gzip.compress(secret)
    long = base64.encodebytes(gzip.compress(noise.hex("-").encode() + b" " + secret)).decode()
    wraps = [
        base64.b64encode(gzip.compress(packed)).decode(), urllib.parse.quote(packed, safe=""), "".join(f"\\x{b:02x}" for b in packed),
        long.strip(), base64.b64encode(gzip.compress(b"first member") + packed).decode(), base64.b64encode(zlib.compress(packed)).decode(),
    ]
    for wrap in wraps:
        spans = secrets_scan.find_wrapped(f"see {wrap} end")
        assert any(kind == 0 and 4 <= a < b <= 4 + len(wrap) for a, kind, b in spans), wrap
    monkeypatch.setattr(secrets_scan, "LARGEST", 1000)
    monkeypatch.setattr(secrets_scan, "OVERLAP", 100)
    assert secrets_scan.find_wrapped(base64.b64encode(gzip.compress(b". " * 5000 + secret)).decode())


def test_secrets_behind_other_base64_characters():
    """Encoded text is found wherever in a run of base64 characters it begins, with its own place."""
    secret = "password=madeup4thistest"  # made up for the test
    once = base64.urlsafe_b64encode(secret.encode()).decode()
    for before in ("path/", "http://a.example/x/", "key_", "id-1-", "v1/", "a/b/c/", "x" * 21):
        for after in ("", "/more", "_and_more"):
            text = f"see {before}{once}{after}"
            spans = {(a, text[a:b]) for a, kind, b in secrets_scan.find_wrapped(text) if kind == 0}
            assert (4 + len(before), once) in {(a, t[: len(once)]) for a, t in spans}, text


def test_open_secrets_equal_the_plain_rules(spark):
    """The openly visible spans of random texts equal a character-by-character reading of the rules."""
    draw = random.Random(6)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", ":", "=", "abc", "abcdef12", "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef", "é", "\n", "Z/+._-"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(1500)]
    texts += ["", "ſecret=longſtuff1", "toKen=abcdef1", "PASSWD = 'abcdef'"]

    def longest(text: str, at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    upper, digits, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "abcdefghijklmnopqrstuvwxyz"

    def assigned(text: str, at: int) -> tuple[int, int] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].isascii() and text[at : at + len(name)].lower() == name:
                i = at + len(name)
                i += text[i : i + 1] in ('"', "'") and i < len(text)
                i = longest(text, i, " ")
                if text[i : i + 1] in (":", "="):
                    i = longest(text, i + 1, " ")
                    i += text[i : i + 1] in ('"', "'") and i < len(text)
                    end = longest(text, i, upper + lower + digits + "+/_.=-")
                    if end > i:
                        return end, end - i
                    # The value may begin with an equals sign that blanks follow.
        return None

    def plain(text: str) -> set[tuple[int, int, int]]:
        found = set()
        for kind in range(3):
            at = 0
            while at < len(text):
                if kind == 0:
                    end, size = assigned(text, at) or (at, 0)
                elif kind == 1:
                    end = longest(text, at + 4, upper + digits) if text.startswith("AKIA", at) else at
                    end, size = (end, end - at) if end > at + 4 else (at, 0)
                else:
                    end = longest(text, at, digits + "abcdef")
                    size = end - at
                if size >= (6, 20, 24)[kind]:
                    found.add((at, kind, end))
                at = max(end, at + 1)
        return found

    for text in texts:
        assert {*secrets_scan.find(text)} == plain(text), text


def test_open_secrets_are_counted_by_kind(spark, tmp_path):
    text = f"password=madeup1 token: 'madeup2' AKIA{'Q7' * 8} {'0123456789abcdef' * 2}"  # made up for the test
    spark.createDataFrame([(1, text), (2, "nothing"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.secrets_in_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found] == [(2, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_compressed_data_is_read_in_time_proportional_to_its_size():
    """Many marks that begin nothing, and much data behind a short text."""
    marks = "\x1f\x8b\x08" * 60_000
    began = time.process_time()
    assert not secrets_scan.find_wrapped(marks)
    assert time.process_time() - began < 5
    packed = base64.b64encode(gzip.compress(b"lorem ipsum " * 300_000 + b"token=madeup4thistest")).decode()  # made up for the test
    assert {(a, b) for a, _, b in secrets_scan.find_wrapped(packed)} == {(0, len(packed.rstrip("=")))}


def test_names_of_added_tokens(tokenizers):
    """A text with such a name has the same ids as in a plain library call."""
    from tokenizers import Tokenizer

    from archlens.llm.tokens import TextEncoder

    for name in ("byte_bpe_50k", "word_bpe_49k"):
        path = f"{tokenizers}/{name}.json"
        plain, encoder = Tokenizer.from_file(path), TextEncoder(path)
        for token in plain.get_added_tokens_decoder().values():
            for text in (token.content, f"one {token.content} two", f"one{token.content}two three"):
                assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_known_words_are_not_encoded_again(tokenizers, monkeypatch):
    """Not even those that begin a text, or the blanks that end it; the ids are those of plain library calls."""
    from tokenizers import Tokenizer

    from archlens.llm.tokens import TextEncoder

    texts = ["Ein Wort, zwei  W\u00f6rter\n\n", " two words", "", "two\twords \r\n", " \n ", "Ein", "no\u00a0break"]
    for name in ("byte_bpe_50k", "word_bpe_49k"):
        path = f"{tokenizers}/{name}.json"
        plain, encoder = Tokenizer.from_file(path), TextEncoder(path)
        wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode_all(texts)] == wanted
        monkeypatch.setattr(encoder, "_ids", None)
        assert [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode_all(texts[:-1])] == wanted[:-1]


def test_word_counts_tell_texts_apart_that_share_a_long_repetition():
    """Made-up texts that repeat two words and differ in a quarter of their words are no near copies, and need no alignment."""
    from archlens.llm.near_dedup import word_bins

    rng = np.random.default_rng(5)
    n, own = 800, 200
    texts = np.full((30, n), 7, np.uint64)
    texts[:, ::2] = 8
    texts[:, :own] = rng.integers(1 << 63, size=(30, own), dtype=np.uint64)
    bins = word_bins(texts.ravel(), np.full(30, n)).astype(int).reshape(30, -1)
    apart = np.abs(bins[:, None] - bins[None]).sum(axis=2)[np.triu_indices(30, 1)]
    assert (apart <= 2 * own).all()  # never more than the words that differ
    assert (apart > 2 * (n // 5)).all()
