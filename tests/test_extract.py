"""Golden cases for the line grammar and the per-kind fragment tables.

All log lines here are made up for the tests, in the layout the archive servers write.
"""

from __future__ import annotations

import datetime as dt

from archlens.operators import extract
from helpers import lines_df, rows_of

F1 = "n1/2024/01/01/n1-20240101.nglog"


def _frags(spark, rows):
    return extract.fragments(lines_df(spark, rows))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_retrieve_with_and_without_host(spark):
    rows = [
        (F1, 1, "2024-01-01T10:00:00.123 [INFO] Received request client_address=('10.0.0.1', 5) method=GET "
                "path=|RETRIEVE?file_id=1300000001_20240101101010_a.fits| host=arc-a-01:7777 [Thread-7]"),
        (F1, 2, "2024-01-01T10:00:01.000 [INFO] Received request client_address=('10.0.0.2', 5) method=GET "
                "path=|RETRIEVE?file_id=1300000002_20240101101010_b.fits| [Thread-8]"),
        # host= before the file id does not count as the request's host
        (F1, 3, "2024-01-01T10:00:02.000 [INFO] Received request host=arc-x:1 client_address=('10.0.0.3', 5) "
                "path=|RETRIEVE?file_id=1300000003_20241301101010_c.fits| [Thread-9]"),
        # no client address: does not parse
        (F1, 4, "2024-01-01T10:00:03.000 [INFO] Received request method=GET "
                "path=|RETRIEVE?file_id=1300000004_20240101101010_d.fits| [Thread-10]"),
        # not INFO: ignored
        (F1, 5, "2024-01-01T10:00:04.000 [DEBUG] Received request client_address=('10.0.0.5', 5) "
                "path=|RETRIEVE?file_id=1300000005_20240101101010_e.fits| [Thread-11]"),
    ]
    got = rows_of(extract.retrieve_requests(_frags(spark, rows)))
    assert got == sorted([
        (F1, 1, "7]", ts("2024-01-01T10:00:00.123"), "10.0.0.1", "1300000001_20240101101010_a.fits",
         1300000001, ts("2024-01-01T10:10:10"), "arc-a-01:7777"),
        (F1, 2, "8]", ts("2024-01-01T10:00:01"), "10.0.0.2", "1300000002_20240101101010_b.fits",
         1300000002, ts("2024-01-01T10:10:10"), None),
        (F1, 3, "9]", ts("2024-01-01T10:00:02"), "10.0.0.3", "1300000003_20241301101010_c.fits",
         1300000003, None, None),
    ], key=repr)
    rejects = rows_of(extract.parse_rejects(_frags(spark, rows)).select("line_no", "kind"))
    assert rejects == [(4, "retrieve")]


def test_file_keeps_trailing_parameters_and_last_match_wins(spark):
    rows = [
        (F1, 1, "2024-01-01T10:00:00.000 [INFO] client_address=('1.1.1.1', 1) client_address=('2.2.2.2', 1) "
                "path=|RETRIEVE?file_id=12_20240101000000_x.fits&file_version=2| [Thread-3]"),
    ]
    (row,) = extract.retrieve_requests(_frags(spark, rows)).collect()
    assert row["ip"] == "2.2.2.2"
    assert row["file"] == "12_20240101000000_x.fits&file_version=2"


def test_sizes_hosts_redirects_replies(spark):
    rows = [
        (F1, 1, "2024-01-01T10:00:00.000 [INFO] Sending data back to requestor. Size: 1234. Mime [Thread-1]"),
        (F1, 2, "2024-01-01T10:00:00.000 [INFO] Sending data back to requestor. Size: 123456789012345678901. [Thread-2]"),
        (F1, 3, "2024-01-01T10:00:00.000 [INFO] Archive Push/Pull request - data size: 77 bytes [Thread-3]"),
        (F1, 4, "2024-01-01T10:00:00.000 [INFO] Located suitable file for request - File ID: 1_2. "
                "Host ID/IP: arc-b-02:7777/10.1.1.1. Port: 7777 [Thread-1]"),
        (F1, 5, "2024-01-01T10:00:00.000 [INFO] Located suitable file for request - File ID: 1_2. "
                "Host ID/IP: /10.1.1.1 [Thread-4]"),
        (F1, 6, "2024-01-01T10:00:00.000 [INFO] NGAMS_INFO_REDIRECT:4041: redirecting [Thread-1]"),
        (F1, 7, "2024-01-01T10:00:00.000 [INFO] HTTP reply sent to: ('::ffff:10.0.0.9', 3) status=200 [Thread-3]"),
        (F1, 8, "2024-01-01T10:00:00.000 [INFO] Successfully handled Archive request, stored with URI: "
                "1300000009_20240102030405_z.fits checksum=1 [Thread-3]"),
        (F1, 9, "2024-01-01T10:00:00.000 [INFO] Successfully handled Archive request, stored with URI: "
                "weird_name.fits checksum=1 [Thread-5]"),
        # repeated chunk: same (source_file, line_no) appears twice
        (F1, 1, "2024-01-01T10:00:00.000 [INFO] Sending data back to requestor. Size: 1234. Mime [Thread-1]"),
    ]
    frags = _frags(spark, rows)
    assert rows_of(extract.data_replies(frags)) == [(F1, 1, "1]", 1234)]
    assert rows_of(extract.archive_sizes(frags)) == [(F1, 3, "3]", 77)]
    assert rows_of(extract.located_hosts(frags)) == sorted([(F1, 4, "1]", "arc-b-02:7777"), (F1, 5, "4]", None)], key=repr)
    assert rows_of(extract.redirects(frags)) == [(F1, 6, "1]")]
    assert rows_of(extract.reply_ips(frags)) == [(F1, 7, "3]", "::ffff:10.0.0.9")]
    assert rows_of(extract.archived_files(frags)) == [
        (F1, 8, "3]", "1300000009_20240102030405_z.fits", 1300000009, ts("2024-01-02T03:04:05"))
    ]
    kinds = rows_of(extract.parse_rejects(frags).select("line_no", "kind"))
    assert kinds == [(2, "data_reply"), (9, "archive_ok")]


def test_request_lines_flags_every_kind(spark):
    both = ("2024-01-01T10:00:00.000 [INFO] Sending data back to requestor. Size: 5. "
            "NGAMS_INFO_REDIRECT [Thread-1] ")
    rows = [(F1, 1, both), (F1, 2, "2024-01-01T10:00:00.000 [INFO] Janitor: checked 3 files"),
            ("n1/.hidden.nglog", 1, both), ("n1/x.nglog.1", 1, both)]
    from archlens.sources.log_tree import scan_log_tree

    got = extract.request_lines(scan_log_tree(lines_df(spark, rows))).collect()
    assert len(got) == 1
    row = got[0]
    assert row["thread"] == "1] "
    assert row["is_data_reply"] and row["is_redirect"] and not row["is_retrieve"]


def test_the_last_of_repeated_labels_counts(spark):
    head = "2024-01-01T10:00:00.000 [INFO] client_address=('10.0.0.1', 5) client_address=('10.0.0.2', 5) path=|RETRIEVE?"
    rows = [
        (F1, 1, head + "file_id=1_20240101101010_a| file_id=2_20240101101010_b| host=x:1 host=y:1 [Thread-1]"),
        (F1, 2, head + "file_id=1_20240101101010_a| host=x:1 file_id=2_20240101101010_b| [Thread-2]"),
        (F1, 3, head + "file_id=1_20240101101010_a| file_id=none| host= [Thread-3]"),
    ]
    got = extract.retrieve_requests(_frags(spark, rows)).select("line_no", "ip", "file", "host")
    assert rows_of(got) == [
        (1, "10.0.0.2", "2_20240101101010_b", "y:1"), (2, "10.0.0.2", "1_20240101101010_a", "x:1"), (3, "10.0.0.2", "1_20240101101010_a", None),
    ]
