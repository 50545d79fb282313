"""Analytics jobs checked against brute-force versions computed in Python on the small
tables, and operators checked on tiny tables built here."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from archlens.operators import graph
from archlens.operators.graph import connected_components, jaccard_pairs
from archlens.operators.quantiles import nearest_rank
from archlens.plans import catalogue, facts, log_health, sketches, transfers
from archlens.sources.log_tree import read_table
from helpers import duck, duck_rows, rows_of


@pytest.fixture(scope="module")
def access_rows(spark, small):
    lines = read_table(spark, small, "log_lines")
    acc = facts.accesses(lines)
    return acc, [r.asDict() for r in acc.collect()]


def test_components_on_a_chain(spark):
    # A long chain needs many propagation rounds: 1-2, 2-3, ..., 39-40, plus an isolated 99.
    edges = [(f"g{i}", i) for i in range(1, 41)] + [(f"g{i}", i + 1) for i in range(1, 40)] + [("solo", 99)]
    df = spark.createDataFrame(edges, "g string, v long")
    got = rows_of(connected_components(df, ["g"], "v"))
    assert got == sorted([(i, 1, 40) for i in range(1, 41)] + [(99, 99, 1)], key=repr)


def test_jaccard_pairs_on_tiny_sets(spark):
    rows = [("a", e) for e in [1, 2, 3, 4]] + [("b", e) for e in [1, 2, 3, 5]] + [("c", e) for e in [7, 8]]
    rows += [("a", 1)]  # a repeat changes nothing
    got = rows_of(jaccard_pairs(spark.createDataFrame(rows, "m string, e long"), "m", "e", 0.6))
    assert got == [("a", "b", 4, 4, 3, 0.6)]


def test_jaccard_pairs_at_exactly_the_threshold(spark):
    rows = [("a", e) for e in range(100)] + [("b", e) for e in range(45, 100)]
    got = rows_of(jaccard_pairs(spark.createDataFrame(rows, "m string, e long"), "m", "e", 0.55))
    assert got == [("a", "b", 100, 55, 55, 0.55)]


def test_jaccard_pairs_with_elements_that_many_sets_have(spark, monkeypatch):
    """Sets that share common elements only, rare ones only, or both."""
    monkeypatch.setattr(graph, "COMMON", 3)
    sets = {f"m{i:02}": {*range(i % 7, 8)} | {100 + i // 2, 200 + i // 3, 300 + i} for i in range(24)}
    sets |= {f"n{i}": {*range(400, 404 + i)} for i in range(3)} | {"o0": {1, 2, 3}, "o1": {1, 2, 3}, "o2": {1, 2}}
    want = {
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2) if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    made = spark.createDataFrame([(m, e) for m, s in sets.items() for e in s], "m string, e long")
    assert {(r.a, r.b, r.shared) for r in jaccard_pairs(made, "m", "e", 0.5).collect()} == want


def test_nearest_rank_matches_definition(spark):
    values = [5.0, 1.0, 3.0, 3.0, 9.0, 2.0, 7.0]
    df = spark.createDataFrame([("h", v) for v in values] + [("h", None)], "g string, x double")
    (row,) = nearest_rank(df, ["g"], "x", {"p50": 0.5, "p95": 0.95}).collect()
    ordered = sorted(values)
    assert row["n"] == 7
    assert row["p50"] == ordered[math.ceil(0.5 * 7) - 1]
    assert row["p95"] == ordered[math.ceil(0.95 * 7) - 1]
    assert row["max_value"] == 9.0


def test_transfer_time_model_is_least_squares(spark):
    pts = [(1e6, 1.0), (2e6, 2.1), (4e6, 3.9), (8e6, 8.2)]
    df = spark.createDataFrame([("h", int(s), t) for s, t in pts] + [("flat", 5, 1.0)], "host string, size long, seconds double")
    got = {r["host"]: r for r in transfers.transfer_time_model(df).collect()}
    xs = [s / 1e6 for s, _ in pts]
    ys = [t for _, t in pts]
    mx, my = sum(xs) / 4, sum(ys) / 4
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    intercept = my - slope * mx
    ss_res = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys))
    ss_tot = sum((y - my) ** 2 for y in ys)
    assert got["h"]["slope"] == pytest.approx(slope)
    assert got["h"]["intercept"] == pytest.approx(intercept)
    assert got["h"]["r2"] == pytest.approx(1 - ss_res / ss_tot)
    assert got["flat"]["n"] == 1 and got["flat"]["slope"] is None and got["flat"]["r2"] is None


def test_daily_trend_counts_missing_days_as_zero(spark):
    import datetime as dt

    d0 = dt.date(2024, 1, 1)
    daily = spark.createDataFrame(
        [(d0, "h", 10), (d0 + dt.timedelta(days=3), "h", 40), (d0 + dt.timedelta(days=1), None, 7)],
        "day date, host string, bytes long",
    )
    got = {r["host"]: r for r in transfers.daily_volume_trend(daily, F.lit(d0), F.lit(d0 + dt.timedelta(days=3))).collect()}
    ys = [10.0, 0.0, 0.0, 40.0]
    xs = [0.0, 1.0, 2.0, 3.0]
    mx, my = 1.5, sum(ys) / 4
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    r2 = 1 - sum((y - (my - slope * mx) - slope * x) ** 2 for x, y in zip(xs, ys)) / sum((y - my) ** 2 for y in ys)
    assert got["h"]["days"] == 4 and got["h"]["total_bytes"] == 50
    assert got["h"]["slope"] == pytest.approx(slope)
    assert got["h"]["intercept"] == pytest.approx(my - slope * mx)
    assert got["h"]["r2"] == pytest.approx(r2)
    assert got[None]["total_bytes"] == 7


def test_heavy_hitters_and_top_files_are_exact_here(spark, access_rows):
    acc, rows = access_rows
    n = len(rows)
    per_ip = defaultdict(int)
    for r in rows:
        per_ip[r["ip"]] += 1
    want = sorted(((ip, c, c / n) for ip, c in per_ip.items() if c >= 0.01 * n), key=repr)
    assert rows_of(sketches.heavy_hitter_clients(acc)) == want
    top = sketches.approx_top_files(acc).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_size_quantiles_within_rank_error(spark, access_rows):
    acc, rows = access_rows
    by_host = defaultdict(list)
    for r in rows:
        by_host[r["host"]].append(r["size"])
    for row in sketches.approx_size_quantiles(acc).collect():
        sizes = sorted(by_host[row["host"]])
        n = len(sizes)
        assert row["n"] == n
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_catalogue_conflicts_match_sql(spark, small, odd):
    for folder in (small, odd):
        got = rows_of(catalogue.catalogue_conflicts(read_table(spark, folder, "observations")))
        want = duck_rows(duck(folder), """
            SELECT obs_id, count(*) AS rows,
                   count(DISTINCT (upper(trim(project_code)), obs_start, duration_s, obs_mode)) AS distinct_rows,
                   count(DISTINCT upper(trim(project_code))) AS projects
            FROM observations GROUP BY obs_id
            HAVING count(DISTINCT (upper(trim(project_code)), obs_start, duration_s, obs_mode)) > 1""")
        assert got == want


def test_log_health_on_made_up_lines(spark):
    from helpers import lines_df

    f = "n1/a.nglog"
    rows = [
        (f, 1, "2024-01-01T00:00:05.000 [INFO] one [Thread-1]"),
        (f, 2, "2024-01-01T00:00:01.000 [ERROR] flushed late"),
        (f, 3, "2024-01-01T00:00:01.000 [ERROR] flushed late"),
        (f, 3, "2024-01-01T00:00:01.000 [ERROR] flushed late"),
        (f, 4, "Traceback (most recent call last):"),
        (f, 5, "2024-01-01T00:00:06.000 [WARNING] disk"),
        (f, 6, "2024-13-01T00:00:06.000 [ERROR] not a real instant"),
    ]
    lines = lines_df(spark, rows)
    (summary,) = log_health.log_file_summary(lines).collect()
    assert (summary["n_lines"], summary["n_untimed"], summary["n_warning"], summary["n_error"]) == (6, 2, 1, 2)
    (dup,) = log_health.duplicate_lines(lines).collect()
    assert (dup["n_rows"], dup["n_lines"], dup["n_redelivered"], dup["n_repeated"]) == (7, 6, 1, 1)
    late = sorted((r["line_no"], r["lag_ms"]) for r in log_health.out_of_order_lines(lines).collect())
    assert late == [(2, 4000), (3, 4000)]


def test_client_sessions_equal_brute_force(spark, access_rows):
    import datetime as dt

    from archlens.plans import reports

    acc, rows = access_rows
    # Add made-up downloads with tied times and gaps of exactly and just over thirty minutes.
    t0 = dt.datetime(2024, 1, 5, 10, 0, 0)
    extra = [
        ("10.99.0.1", t0, 5, "f1"), ("10.99.0.1", t0, 7, "f2"), ("10.99.0.1", t0 + dt.timedelta(minutes=30), 1, "f1"),
        ("10.99.0.1", t0 + dt.timedelta(minutes=60, microseconds=1000), 2, "f3"),
        ("10.99.0.1", t0 + dt.timedelta(minutes=60, microseconds=1000), 3, "f3"),
    ]
    base = [(r["ip"], r["ts"].replace(tzinfo=None), r["size"], r["file"]) for r in rows]
    data = base + extra
    df = spark.createDataFrame(data, "ip string, ts timestamp, size long, file string").repartition(5)
    by_ip = defaultdict(list)
    for ip, ts, size, file in data:
        by_ip[ip].append((ts, size, file))
    want = []
    for ip, items in by_ip.items():
        items.sort(key=lambda x: x[0])
        sessions, prev = [], None
        for ts, size, file in items:
            if prev is None or (ts - prev) > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((ts, size, file))
            prev = ts
        for s in sessions:
            want.append((ip, s[0][0], s[-1][0], len(s), sum(x[1] for x in s), len({x[2] for x in s})))
    got = rows_of(reports.client_sessions(df))
    assert got == sorted(want, key=repr)
