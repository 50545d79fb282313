"""Golden cases for rebuilding downloads and uploads from request fragments.

All log lines here are made up for the tests.
"""

from __future__ import annotations

from archlens.plans import facts
from helpers import lines_df

LOG = "gw/2024/01/01/gw-20240101.nglog"
OTHER = "gw/2024/01/01/gw-20240101-b.nglog"


def req(ts, thread, ip="10.0.0.1", file="1300000001_20240101000000_a.fits", host=None):
    tail = f" host={host}" if host else ""
    return (f"{ts} [INFO] Received request client_address=('{ip}', 1) method=GET "
            f"path=|RETRIEVE?file_id={file}|{tail} [Thread-{thread}]")


def reply(thread, size):
    return f"2024-01-01T00:00:00.500 [INFO] Sending data back to requestor. Size: {size}. [Thread-{thread}]"


def located(thread, host):
    return f"2024-01-01T00:00:00.100 [INFO] Located suitable file for request - Host ID/IP: {host}/1.2.3.4 [Thread-{thread}]"


def test_download_needs_a_reply_and_takes_largest_size(spark):
    rows = [
        (LOG, 1, req("2024-01-01T00:00:00.000", 1)),
        (LOG, 2, reply(1, 10)),
        (LOG, 3, reply(1, 30)),
        (LOG, 4, req("2024-01-01T00:00:01.000", 2)),  # never served
        (OTHER, 1, reply(2, 99)),  # reply in another file: a different key
    ]
    got = facts.accesses(lines_df(spark, rows)).collect()
    assert [(r["thread"], r["size"], r["redirected"]) for r in got] == [("1]", 30, False)]


def test_host_backfill_and_redirect_flag(spark):
    rows = [
        (LOG, 1, req("2024-01-01T00:00:00.000", 1)),
        (LOG, 2, located(1, "arc-b-02:7777")),
        (LOG, 3, located(1, "arc-a-01:7777")),
        (LOG, 4, reply(1, 5)),
        (LOG, 5, "2024-01-01T00:00:00.200 [INFO] NGAMS_INFO_REDIRECT:4041: redirecting [Thread-1]"),
        (LOG, 6, req("2024-01-01T00:00:02.000", 2, host="arc-own:1")),
        (LOG, 7, located(2, "arc-z:1")),
        (LOG, 8, reply(2, 6)),
    ]
    got = {r["thread"]: r for r in facts.accesses(lines_df(spark, rows)).collect()}
    assert got["1]"]["host"] == "arc-a-01:7777" and got["1]"]["redirected"] is True
    assert got["2]"]["host"] == "arc-own:1" and got["2]"]["redirected"] is False
    assert facts.served_not_redirected(lines_df(spark, rows)).count() == 1


def test_reused_thread_keeps_each_request(spark):
    rows = [
        (LOG, 1, req("2024-01-01T00:00:00.000", 1, file="1_20240101000000_a")),
        (LOG, 2, reply(1, 5)),
        (LOG, 3, req("2024-01-01T01:00:00.000", 1, file="2_20240101000000_b")),
        (LOG, 4, reply(1, 7)),
        (LOG, 4, reply(1, 7)),  # chunk delivered twice
    ]
    got = sorted((r["file"], r["size"]) for r in facts.accesses(lines_df(spark, rows)).collect())
    assert got == [("1_20240101000000_a", 7), ("2_20240101000000_b", 7)]
    assert [r["n_requests"] for r in facts.reused_threads(lines_df(spark, rows)).collect()] == [2]


def up(ts, thread, ip=True):
    addr = "client_address=('10.9.9.9', 1) " if ip else ""
    return f"{ts} [INFO] Received request {addr}method=POST path=|QARCHIVE| [Thread-{thread}]"


def ok(thread, file):
    return (f"2024-01-01T00:00:05.000 [INFO] Successfully handled Archive request, stored with URI: {file} "
            f"checksum=1 [Thread-{thread}]")


def test_uploads_one_row_per_file_and_ip_backfill(spark):
    f = "1300000005_20240101000000_u.fits"
    rows = [
        (LOG, 1, up("2024-01-01T00:00:01.000", 1, ip=False)),
        (LOG, 2, "2024-01-01T00:00:01.100 [INFO] Archive Push/Pull request - data size: 40 bytes [Thread-1]"),
        (LOG, 3, "2024-01-01T00:00:01.200 [INFO] HTTP reply sent to: ('10.5.5.5', 1) status=200 [Thread-1]"),
        (LOG, 4, ok(1, f)),
        (LOG, 5, up("2024-01-01T00:00:09.000", 2)),  # a later retry of the same file
        (LOG, 6, ok(2, f)),
        (LOG, 7, up("2024-01-01T00:00:10.000", 3)),  # never succeeded
    ]
    got = facts.ingests(lines_df(spark, rows)).collect()
    assert [(r["file"], r["thread"], r["ip"], r["size"]) for r in got] == [(f, "1]", "10.5.5.5", 40)]
    rep = facts.repeated_archives(lines_df(spark, rows)).collect()
    assert [(r["file"], r["n_uploads"]) for r in rep] == [(f, 2)]
    failed = facts.failed_archives(lines_df(spark, rows)).collect()
    assert [(r["requests"], r["succeeded"], r["failed"]) for r in failed] == [(3, 2, 1)]


def test_line_order_and_partitioning_do_not_matter(spark):
    rows = [
        (LOG, 1, req("2024-01-01T00:00:00.000", 1)),
        (LOG, 2, located(1, "h:1")),
        (LOG, 3, reply(1, 10)),
        (LOG, 4, up("2024-01-01T00:00:01.000", 2)),
        (LOG, 5, ok(2, "9_20240101000000_q")),
    ]
    a = facts.stored_facts(lines_df(spark, rows)).collect()
    b = facts.stored_facts(lines_df(spark, list(reversed(rows))).repartition(3)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
