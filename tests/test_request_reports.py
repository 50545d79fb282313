"""Reports that follow single requests, and the cache simulation, on small cases worked out by hand.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from archlens.operators import assemble, extract
from archlens.plans import audit, caching, sketches, transfers
from helpers import lines_df

ACCESSES = "ts timestamp, source_file string, thread string, file string, size bigint"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _accesses(spark, files):
    """One download every ten minutes, as ``(file, size)``."""
    rows = [(START + dt.timedelta(minutes=10 * i), "gw/a.nglog", f"{i}]", f, size) for i, (f, size) in enumerate(files)]
    return spark.createDataFrame(rows, ACCESSES)


def _hits(files, capacity):
    weight = {}
    for f, size in files:
        weight[f] = max(size, weight.get(f, 0))
    last, hits = {}, 0
    for i, (f, _) in enumerate(files):
        if f in last:
            hits += sum(weight[g] for g in {g for g, _ in files[last[f] + 1 : i + 1]}) <= capacity
        last[f] = i
    return hits


def test_cache_hits_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(caching, "ROWS_PER_CHUNK", 16)
    rng = random.Random(5)
    files = [(f"f{int(rng.paretovariate(0.7)) % 40}", rng.randrange(0, 30)) for _ in range(400)]
    capacities = [0, 50, 200, 500, 2000]
    curve = caching.cache_size_curve(_accesses(spark, files), capacities).collect()
    assert {r["capacity"]: r["hits"] for r in curve} == {c: _hits(files, c) for c in capacities}
    assert {r["downloads"] for r in curve} == {400}


def test_a_cache_without_downloads(spark):
    rows = caching.cache_size_curve(_accesses(spark, []), [10]).collect()
    assert [tuple(r) for r in rows] == [(10, 0, 0, None, 0)]


def test_redirect_target_is_the_last_address_before_the_thread(spark):
    start = "2024-01-01T00:00:00.000 [INFO] NGAMS_INFO_REDIRECT "
    texts = {
        "1]": "from http://a:1/x to https://b:2/y?z [Thread-1]",
        "2]": "to http://a:1/x and http:// [Thread-2]",
        "3]": "to nobody [Thread-3]",
        "4]": "to http://a:1?x [Thread-4] [Thread-4]",
    }
    lines = lines_df(spark, [("gw/a.nglog", i, start + text) for i, text in enumerate(texts.values())])
    targets = audit.redirect_targets(extract.fragments(lines)).collect()
    assert {r["thread"]: r["to_host"] for r in targets} == {"1]": "b:2", "2]": None, "3]": None, "4]": "a:1"}


def test_requests_that_reuse_a_thread_are_kept_apart(spark):
    file = "1300000001_20240101000000_a.fits"
    texts = [
        "Sending data back to requestor. Size: 1.",  # before any request: belongs to none
        f"client_address=('10.0.0.1', 1) path=|RETRIEVE?file_id={file}|",
        "Located suitable file for request - Host ID/IP: n1:7777/1.2.3.4",
        "Located suitable file for request - Host ID/IP: n0:7777/1.2.3.4",
        "Sending data back to requestor. Size: 10.",
        "Sending data back to requestor. Size: 7.",
        f"client_address=('10.0.0.2', 1) path=|RETRIEVE?file_id={file}| host=n9:7777",
        "NGAMS_INFO_REDIRECT to http://n2:7777/",
        "client_address=('10.0.0.3', 1) path=|QARCHIVE|",
        "Archive Push/Pull. Size: 55",
        f"Successfully handled Archive. URI: {file}",
    ]
    rows = [("gw/a.nglog", i, f"2024-01-01T00:00:00.000 [INFO] {text} [Thread-1]") for i, text in enumerate(texts, 1)]
    got = assemble.assemble_requests(extract.fragments(lines_df(spark, rows + rows[4:5]))).orderBy("line_no").collect()
    columns = ["line_no", "kind", "ip", "file", "host", "size", "redirected", "ok", "n_lines"]
    assert [tuple(r[c] for c in columns) for r in got] == [
        (2, "retrieve", "10.0.0.1", file, "n1:7777", 10, False, True, 5),
        (7, "retrieve", "10.0.0.2", file, "n9:7777", None, True, False, 2),
        (9, "archive", "10.0.0.3", file, None, 55, False, True, 3),
    ]


def test_estimated_clients_are_close_to_the_exact_number(spark):
    rows = spark.range(20_000).selectExpr(
        "timestamp_seconds(1704067200 + 86400 * (id % 2)) AS ts", "concat('10.0.', id % 5000) AS ip"
    )
    got = sketches.approx_distinct_clients_daily(rows).collect()
    assert [r["downloads"] for r in got] == [10_000, 10_000]
    assert all(abs(r["clients"] - 2500) <= 0.05 * 2500 for r in got)


def test_downloads_under_way_at_once(spark):
    """Touching downloads do not overlap, those of 0 ms do not count, and midnight divides a download."""
    def at(hour, minute=0, day=1):
        return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)

    rows = [
        (at(1), "a", 60.0), (at(1, 1), "a", 60.0), (at(2), "a", 7200.0), (at(3), "a", 0.0005), (at(3), "a", 0.0004), (at(5), "a", None),
        (at(23), "b", 2 * 86_400.0), (at(0, 0, 2), "b", 1.0), (at(4), None, 0.25), (at(4), None, 0.5), (at(4), "", 1.0),
    ]
    found = transfers.peak_concurrent_downloads(spark.createDataFrame(rows, "ts timestamp, host string, seconds double"))
    want = {
        ("a", 1, 2, at(3), 7320.0), ("b", 1, 1, at(23), 3600.0), ("b", 2, 2, at(0, 0, 2), 86_400.0), ("b", 3, 1, at(0, 0, 3), 82_800.0),
        (None, 1, 2, at(4), 0.5), ("", 1, 1, at(4), 1.0),
    }
    got = found.selectExpr("host", "day(day)", "peak", "unix_micros(peak_ts)", "busy_s").collect()
    assert {tuple(r) for r in got} == {(h, d, n, int(t.timestamp()) * 1_000_000, s) for h, d, n, t, s in want}
    assert transfers.peak_concurrent_downloads(spark.createDataFrame([], "ts timestamp, host string, seconds double")).count() == 0
