"""The import into day-partitioned fact tables: re-runs add nothing, a grown file adds
only what is new, incremental runs read only recent files, and the text-tree scan
honours the suffix and the modification-time cutoff.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from archlens import jobs
from archlens.plans import facts
from archlens.sinks import search
from archlens.sources import structured_log
from archlens.sources.log_tree import read_log_tree, read_table, scan_log_tree_since
from helpers import rows_of

LOG = "gw/2024/01/01/gw-20240101.nglog"


def _req(ts, thread, file):
    return (f"{ts} [INFO] Received request client_address=('10.0.0.1', 1) method=GET "
            f"path=|RETRIEVE?file_id={file}| [Thread-{thread}]")


def _reply(thread, size):
    return f"2024-01-01T00:00:00.900 [INFO] Sending data back to requestor. Size: {size}. [Thread-{thread}]"


def test_text_tree_scan_suffix_and_mtime(spark, tmp_path):
    root = Path(tmp_path) / "logs"
    (root / "a" / "b").mkdir(parents=True)
    files = {"a/b/x.nglog": 1_700_000_001, "a/y.nglog": 1_700_000_000, "a/z.nglog.1": 1_700_000_005,
             "a/.hidden.nglog": 1_700_000_005}
    for name, mtime in files.items():
        path = root / name
        path.write_text("2024-01-01T00:00:00.000 [INFO] line\nsecond\n")
        os.utime(path, (mtime, mtime))
    every = read_log_tree(spark, str(root))
    assert sorted({r["source_file"].rsplit("/", 1)[-1] for r in every.collect()}) == ["x.nglog", "y.nglog"]
    assert every.count() == 4
    recent = read_log_tree(spark, str(root), since_epoch_s=1_700_000_000)
    assert {r["source_file"].rsplit("/", 1)[-1] for r in recent.collect()} == {"x.nglog"}


def test_search_export_writes_bulk_lines(spark, small, scratch):
    from archlens.operators import correlate, extract
    from archlens.sources.log_tree import scan_log_tree

    frags = extract.fragments(scan_log_tree(read_table(spark, small, "log_lines"), distinct=False))
    docs = search.search_docs(correlate.accesses_from(frags), correlate.ingests_from(frags))
    search.export_search_docs(docs, scratch + "/bulk")
    text = spark.read.text(scratch + "/bulk")
    assert text.count() == 2 * docs.count()
    assert text.where(F.col("value").contains("source_file") | F.col("value").contains("thread")).count() == 0
    assert docs.groupBy("doc_type", "doc_id").count().where("count > 1").count() == 0


def test_structured_records_validation(spark):
    # Records made up for the test, one per failure reason, and valid ones.
    recs = [
        ("s.jsonl", 1, '{"ts": "2024-01-01T00:00:00.000", "level": "INFO", "thread": "T-1", "kind": "retrieve", '
                       '"ip": "10.0.0.1", "file": "5_20240101000000_a.fits"}'),
        ("s.jsonl", 2, '{"ts": "2024-01-01T00:00:00.500", "level": "INFO", "thread": "T-1", "kind": "data_reply", "size": 42}'),
        ("s.jsonl", 3, '{"ts": "2024-01-01T00:00:01.000", "level": "INFO", "thread": "T-1", "kind": "data_reply"'),
        ("s.jsonl", 4, '{"level": "INFO", "thread": "T-2", "kind": "archive"}'),
        ("s.jsonl", 5, '{"ts": "2024-13-01T00:00:00.000", "thread": "T-2", "kind": "archive"}'),
        ("s.jsonl", 6, '{"ts": "2024-01-01T00:00:00.000", "thread": "T-2", "kind": "archive_size", "size": "12"}'),
        ("s.jsonl", 6, '{"ts": "2024-01-01T00:00:00.000", "thread": "T-2", "kind": "archive_size", "size": "12"}'),
    ]
    df = spark.createDataFrame(recs, "source_file string, line_no long, record string")
    reasons = sorted((r["line_no"], r["reason"]) for r in structured_log.structured_log_rejects(df).collect())
    assert reasons == [(3, "not_json"), (4, "missing_field"), (5, "bad_ts"), (6, "bad_size")]
    from archlens.operators import correlate

    acc = correlate.accesses_from(structured_log.record_fragments(df)).collect()
    assert [(r["file"], r["size"], r["ip"]) for r in acc] == [("5_20240101000000_a.fits", 42, "10.0.0.1")]


def test_text_tree_lines_have_their_place(spark, tmp_path):
    root = Path(tmp_path) / "log root"
    (root / "gw-01").mkdir(parents=True)
    (root / "gw-01" / "a+b.nglog").write_text("".join(f"line {i}\n" for i in range(1, 4001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_log_tree(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r["source_file"], r["line"]) for r in rows} == {("gw-01/a+b.nglog", f"line {r['line_no']}") for r in rows}
    assert len(rows) == 4000


def test_a_null_size_is_rejected(spark):
    record = '{"ts": "2024-01-01T00:00:00.000", "thread": "T-2", "kind": "archive_size", "size": null}'
    df = spark.createDataFrame([("s.jsonl", 1, record)], "source_file string, line_no long, record string")
    assert [r["reason"] for r in structured_log.structured_log_rejects(df).collect()] == ["bad_size"]


def test_importing_a_tree_again_adds_no_rejects(spark, tmp_path):
    root = Path(tmp_path) / "tree"
    (root / "gw").mkdir(parents=True)
    bad = _req("2024-01-01T00:00:00.000", 3, "no-observation")
    text = [_req("2024-01-01T00:00:00.000", 1, "1_20240101000000_a"), _reply(1, 5), bad, "\r", bad]
    (root / "gw" / "a b.nglog").write_bytes("\n".join(text).encode())
    rows = jobs.import_text_tree(spark, str(root)).collect()
    rejects = sorted((r["source_file"], r["line_no"], r["kind"], r["line"]) for r in rows if r["doc_type"] == "reject")
    assert rejects == [("gw/a b.nglog", 3, "retrieve", bad), ("gw/a b.nglog", 5, "retrieve", bad)]
    assert [(r["file"], r["size"]) for r in rows if r["doc_type"] == "access"] == [("1_20240101000000_a", 5)]


def test_a_replaced_store_holds_the_second_import_alone(spark, small):
    lines, listing = read_table(spark, small, "log_lines"), read_table(spark, small, "log_files")
    recent = scan_log_tree_since(lines, listing, jobs.DEFAULT_CUTOFF_S)
    assert rows_of(jobs.replace_stored_tables(spark, small)) == rows_of(facts.stored_facts(recent))
    assert rows_of(jobs.replace_stored_tables(spark, small, since_s=4_000_000_000)) == []
