"""Answers to redirected requests, client reach, heavy networks, reject templates and search
changes, each against a plain computation over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from archlens import jobs
from archlens.operators.asof import first_after
from archlens.plans import networks, reach, templates
from archlens.sinks import search
from helpers import rows_of


def test_first_later_row_equals_all_pairs(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1, 12)
    at = lambda: start + dt.timedelta(seconds=draw.randrange(400))
    key = lambda: (draw.choice("ab"), draw.choice(["x", "y", None]))
    rows = [(*key(), at(), i) for i in range(150)] + [("a", "x", start, 900), ("a", "x", start, 900)]
    later = [(*key(), at(), draw.choice([1, 2, 3, None])) for _ in range(60)] + [("a", "x", start + dt.timedelta(seconds=60), 9), ("a", "x", None, 1)]
    want = []
    for a, b, t, i in rows:
        found = [(u, n is None, -(n or 0)) for c, d, u, n in later if u and (a, b) == (c, d) and b and 0 <= (u - t).total_seconds() <= 60]
        u, unknown, n = min(found, default=(None, True, 0))
        want.append((a, b, t, i, u, None if unknown else -n))
    got = first_after(
        spark.createDataFrame(rows, "k string, l string, t timestamp, i int"), spark.createDataFrame(later, "k string, l string, u timestamp, size int"),
        ["k", "l"], "t", "u", 60, "size",
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def downloads(spark, small):
    return [(r["ts"], r["ip"], r["file"]) for r in jobs.accesses(spark, small).collect()]


def test_reach_from_stored_days(spark, downloads, tmp_path):
    path = str(tmp_path / "days")
    table = lambda rows: spark.createDataFrame(rows, "ts timestamp, ip string, file string")
    days = sorted({ts.date() for ts, _, _ in downloads})
    last = [r for r in downloads if r[0].date() == days[-1]]
    reach.store_daily_summaries(table([*last, (last[0][0], "made up", "made up")]), path)
    reach.store_daily_summaries(table([r for r in downloads if r not in last]), path)
    reach.store_daily_summaries(table(last), path)  # replaces the first
    clients, files, number = defaultdict(set), defaultdict(set), Counter()
    for ts, ip, file in downloads:
        day = ts.date()
        for key in (("month", day.replace(day=1)), ("week", day - dt.timedelta(days=day.weekday()))):
            clients[key].add(ip)
            files[key].add(file)
            number[key] += 1
    before = {k: (k[0], (k[1] - dt.timedelta(days=1)).replace(day=1) if k[0] == "month" else k[1] - dt.timedelta(days=7)) for k in number}
    want = [(*k, n, len(clients[k]), len(files[k]), len(clients[k] & clients.get(before[k], set()))) for k, n in number.items()]
    assert sorted(map(tuple, reach.client_reach(spark, path).collect())) == sorted(want)


@pytest.mark.parametrize("share", [0.01, 0.1, 0.5, 1])
def test_heavy_networks_equal_a_count_of_every_prefix(spark, downloads, share):
    ips = [ip for _, ip, _ in downloads] + ["10.0.0.300", "::1", None, "010.0.0.1"]
    addresses = [sum(int(p) << s for p, s in zip(ip.split("."), (24, 16, 8, 0), strict=True)) for ip in ips[:-4] if ip] + [(10 << 24) + 1]
    left, total, want = Counter(addresses), len(addresses), []
    everything = Counter(addresses)
    for length in range(32, -1, -1):
        rest = Counter()
        for address, n in left.items():
            rest[address >> 32 - length] += n
        for prefix, n in rest.items():
            if n >= share * total:
                first = prefix << 32 - length
                name = ".".join(str(first >> s & 255) for s in (24, 16, 8, 0))
                of = sum(n for a, n in everything.items() if a >> 32 - length == prefix)
                want.append((f"{name}/{length}", length, of, n, n / total))
                left = Counter({a: n for a, n in left.items() if a >> 32 - length != prefix})
    got = networks.heavy_networks(spark.createDataFrame([(ip,) for ip in ips], "ip string"), share)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert networks.heavy_networks(got.selectExpr("network AS ip").where("false"), share).collect() == []


def test_templates_of_made_up_lines(spark):
    lines = [f"error {i}  in node-{i % 2} é" for i in range(10)] + ["only one of this length and kind", " ", "a b", "a c", "b d", "error x y"]
    rows = [(f"f{i % 3}", "retrieve" if i % 4 else "archive", line) for i, line in enumerate(lines)]
    groups = defaultdict(list)
    for file, kind, line in rows:
        groups[kind, len(line.split())].append((file, line))
    want = defaultdict(list)
    for (kind, n), members in groups.items():
        counts = [Counter(line.split()[i] for _, line in members) for i in range(n)]
        for file, line in members:
            keep = [counts[i][w] * 5 >= len(members) and (counts[i][w] > 1 or len(members) == 1) for i, w in enumerate(line.split())]
            want[kind, " ".join(w if k else "<*>" for w, k in zip(line.split(), keep, strict=True))].append((file, line))
    got = templates.line_templates(spark.createDataFrame(rows, "source_file string, kind string, line string").repartition(3)).collect()
    assert {(r["kind"], r["template"]): (r["rejects"], r["files"], r["example"]) for r in got} == {
        k: (len(m), len({f for f, _ in m}), min(line for _, line in m)) for k, m in want.items()
    }


def test_search_changes_lead_from_one_export_to_the_next(spark, small, tmp_path):
    docs = jobs.export_search_docs(spark, small)
    first = docs.where("doc_id NOT LIKE '%3'").withColumn("size", docs["size"] + (docs["size"] % 2))
    second = docs.where("doc_id NOT LIKE '%7'")
    state, bulk = f"{tmp_path}/state", f"{tmp_path}/bulk"
    index = {}
    for number, (state_docs, kinds) in enumerate(((first, {"new"}), (second, {"new", "changed", "deleted"}), (second, set()))):
        changes = search.export_search_changes(state_docs, state, bulk)
        assert {r["change"] for r in changes.select("change").distinct().collect()} == kinds
        lines = iter([json.loads(line) for part in spark.read.option("wholetext", True).text(f"{bulk}/export={number}").collect() for line in part["value"].splitlines()])
        for action in lines:
            (verb, at), = action.items()
            if verb == "delete":
                del index[at["_type"], at["_id"]]
            else:
                index[at["_type"], at["_id"]] = next(lines)
        assert index == {(r["doc_type"], r["doc_id"]): {f: r[f] for f in search.DOC_FIELDS if r[f] is not None} for r in state_docs.collect()}


def test_redirected_requests_have_one_row_each(spark, small):
    from archlens.plans import audit

    frags = jobs._staged_frags(spark, small)
    requests = audit.redirected_requests(frags)
    none = spark.createDataFrame([], "ip string, file string, to_node string, answer_ts timestamp, size long")
    found = audit.redirect_answers(requests, none)
    assert found.where("answer_ts IS NOT NULL OR wait_s IS NOT NULL OR size IS NOT NULL").count() == 0
    assert rows_of(found.select("source_file", "thread", "ts", "file", "ip", "to_node")) == rows_of(requests.select("source_file", "thread", "ts", "file", "ip", "to_node"))
    assert found.count() == found.select("source_file", "thread", "ts", "file").distinct().count() > 0
