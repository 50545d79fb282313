"""The tree of shared beginnings against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from archlens.llm import prefix_trie
from archlens.llm.prefix_trie import COLUMNS, NO_ENDS, prefix_tree, two_fattest

SCHEMA = "conv_id long, turn int, role string, text string"


def every_beginning(rows, without_turns=()):
    """The same tree from a dictionary of all beginnings."""
    talks = {c: [] for c in without_turns}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for start in members:
        children[start[:-1]] += len(start) > 0
    for start, convs in members.items():
        for d in range(len(start) + 1):
            leaves[start[:d]] += not children[start]
            saved[start[:d]] += (len(convs) - 1) * len(start[-1][1]) if start else 0
    return sorted(
        (
            min(convs), len(start), min(members[start[:-1]]) if start else -1, len(convs), children[start], leaves[start], saved[start],
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(start)))).encode()).hexdigest(),
        )
        for start, convs in members.items()
    )


def tree(df):
    assert df.columns == COLUMNS
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


# Made-up chat turns: shared openings, copies, one long talk with stops on the way, and odd rows.
TALKS = (
    [(c, t, "user", f"line {t}") for c in range(40) for t in range(3)]
    + [(c, t, "user" if t % 2 else "system", f"step {t}" * 5) for c in range(100, 130) for t in range(c - 99)]
    + [(200 + c, t, "user", f"{t} of {c % 7}") for c in range(60) for t in range(1 + c % 5)]
    + [(300, None, None, None), (300, 1, "user", None), (300, 1, "user", None), (301, 0, None, "é" * 40_000), (302, 0, "", "é" * 40_000)]
)


@pytest.mark.parametrize("ids_per_row", [100_000, 3])
def test_tree_equals_a_count_of_every_beginning(spark, monkeypatch, ids_per_row):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", ids_per_row)
    turns = spark.createDataFrame(TALKS, SCHEMA)
    more = spark.createDataFrame([(c,) for c in (7, 900, 901)], "conv_id long")
    assert tree(prefix_tree(turns, more)) == every_beginning(TALKS, (900, 901))


def test_one_range_and_extra_columns(spark):
    turns = spark.createDataFrame([(*row, 1, b"x") for row in TALKS[:200]], SCHEMA + ", n_convs int, path binary")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert tree(prefix_tree(turns)) == every_beginning(TALKS[:200])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_empty_table_missing_ids_and_only_turnless(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tree(prefix_tree(empty)) == []
    assert tree(prefix_tree(spark.createDataFrame([(None, 1, "user", "made up")], SCHEMA))) == []
    one = spark.createDataFrame([(5,)], "conv_id long")
    assert tree(prefix_tree(empty, one)) == [(5, 0, -1, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
    assert NO_ENDS == hashlib.sha256(b"").hexdigest()


def test_two_fattest_by_search():
    for end in range(1, 70):
        for above in range(end):
            assert two_fattest(above, end) == max(range(above + 1, end + 1), key=lambda x: x & -x)
