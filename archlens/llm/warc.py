"""WARC archives of web pages: writing, and sequential reading with checks.

Each record is a gzip member of its own, so a reader can start at any record.  A page whose
payload another page has too is written once, as the response of the page with the smallest
id; the others are revisit records that refer to it and hold no payload.

Defined cases: a null payload is empty.  A page without an id is written with a random record
id and read back without one; such pages are never referred to.  Rows that repeat the smallest
id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.llm.storage import broadcast_if_small, new_file, open_file, prepare, shared_folder, staged

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:x-page:"
#: Bytes of an archive after which a task begins the next one.
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 16


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URI}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE_URI}{refers_to}>"}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


@dataclass
class Record:
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> Record:
    """Frame a record by its content length and verify its digests; a damaged record is a ValueError."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"bad framing of record {fields.get('warc-record-id')}")
    block = rest[:length]
    http_head, _, payload = block.partition(b"\r\n\r\n")
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields.get("warc-type") == "response")
    for name, content in checks:
        if name in fields and fields[name] != f"sha1:{digest(content)}":
            raise ValueError(f"{name} of record {fields.get('warc-record-id')} does not match")
    return Record(fields, _fields(http_head), payload)


def read_archive(stream) -> Iterator[Record]:
    """The records of a compressed archive, one after another, with one of them in memory."""
    data = stream.read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        yield parse_record(b"".join(parts))
        data = data or stream.read(READ_BYTES)


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives below ``folder``; returns the staged list of files: ``file, records``.

    Payloads of fewer than ``least_shared`` bytes are always written in full.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = staged(
        rows.where(F.octet_length("payload") >= least_shared).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 AND first IS NOT NULL").select("sha1", "first"),
        "shared-payloads",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (member(*row) for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")), [date] * len(batch), strict=True))
        more = next(members, None)
        while more is not None:
            with new_file(folder, ".warc.gz") as (name, stream):
                size = records = 0
                while more is not None and size < ARCHIVE_BYTES:
                    stream.write(more)
                    size, records, more = size + len(more), records + 1, next(members, None)
            yield pa.record_batch({"file": [name], "records": pa.array([records], pa.int64())})

    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    linked = rows.join(broadcast_if_small(shared), "sha1", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    return staged(linked.mapInArrow(write, "file string, records long"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.

    The size of a revisit's payload is the one that its HTTP header states.
    """

    def page(uri: str | None) -> int | None:
        return int(uri.strip("<>").removeprefix(PAGE_URI)) if uri and PAGE_URI in uri else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with open_file(folder, name) as stream:
                    found = [
                        {
                            "page_id": page(r.fields["warc-record-id"]), "url": r.fields.get("warc-target-uri"),
                            "payload_bytes": len(r.payload) if r.fields["warc-type"] == "response" else int(r.http_fields["content-length"]),
                            "payload_digest": r.fields["warc-payload-digest"].removeprefix("sha1:"),
                            "record_type": r.fields["warc-type"], "refers_to": page(r.fields.get("warc-refers-to")),
                        }
                        for r in read_archive(stream)
                    ]
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ]))

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as archives in shared storage and read them back."""
    spark = prepare(pages.sparkSession)
    folder = shared_folder(spark, "warc")
    return read_archives(write_archives(pages, folder), folder)
