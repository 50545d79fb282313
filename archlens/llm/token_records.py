"""Token sequences as length-delimited binary records, with an index of offsets.

A record is an 8-byte length, its checksum, the sequence, and its checksum: the TFRecord
layout, which training frameworks read.  Checksums are CRC-32C, masked, so that a checksum of
data that holds checksums stays useful.  Beside each file lies an index with the id and offset
of every record, for reading them in any order.

Documents are written in ascending order of their ids, each range of ids as one file.

Defined cases: a null text is empty, and consists of the end token.  Documents without an id
come last.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archlens.llm.storage import document_order, given_id, new_file, open_file, prepare, shared_folder, staged
from archlens.llm.text_arrays import within
from archlens.llm.tokens import encoder

POLYNOMIAL = 0x82F63B78  # CRC-32C, reflected
STRIDE = 256
INDEX = np.dtype([("doc_order", "<i8"), ("offset", "<u8"), ("length", "<u8")])
#: Bytes read at a time.
READ_BYTES = 1 << 22


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


TABLE = _byte_table()


def _after_zeros(crc: np.ndarray, n: int) -> np.ndarray:
    for _ in range(n):
        crc = TABLE[crc & 0xFF] ^ (crc >> 8)
    return crc


#: A checksum moved on by ``STRIDE`` zero bytes is the sum of one entry for each of its four bytes.
SKIP = [_after_zeros(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), STRIDE) for i in range(4)]


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32C of each stretch ``data[offsets[i]:offsets[i + 1]]``, all at once.

    Stretches are cut into strides, whose checksums are found side by side and then joined.
    Zeros before a stretch do not change a checksum that starts from zero, so the first stride
    is filled up with them; the usual start value is applied to the first four bytes instead.
    """
    lengths = np.diff(offsets)
    filled = np.maximum(lengths, 4)  # room for the start value
    strides = -(-filled // STRIDE)
    ends = np.cumsum(strides)
    cells = np.zeros(int(ends[-1]) * STRIDE, np.uint8)
    begins = ends * STRIDE - lengths
    cells[np.repeat(begins, lengths) + within(lengths)] = data[offsets[0] : offsets[-1]]
    long = lengths >= 4
    cells[(begins[long, None] + np.arange(4)).ravel()] ^= 0xFF
    cells = np.ascontiguousarray(cells.reshape(-1, STRIDE).T)
    part = np.zeros(cells.shape[1], np.uint32)
    for column in cells:
        part = TABLE[(part ^ column) & 0xFF] ^ (part >> 8)
    total = part[ends - strides]
    for i in range(1, int(strides.max())):
        more = np.flatnonzero(strides > i)
        t = total[more]
        total[more] = SKIP[0][t & 0xFF] ^ SKIP[1][t >> 8 & 0xFF] ^ SKIP[2][t >> 16 & 0xFF] ^ SKIP[3][t >> 24] ^ part[(ends - strides)[more] + i]
    for i in np.flatnonzero(~long):
        crc = np.array([0xFFFFFFFF], np.uint32)
        for byte in data[offsets[i] : offsets[i + 1]]:
            crc = TABLE[(crc ^ byte) & 0xFF] ^ (crc >> 8)
        total[i] = crc[0]
    return total ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(sequences: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The records of some sequences, and the length of each record."""
    lengths = np.array([len(s) for s in sequences])
    heads = lengths.astype("<u8").view(np.uint8)
    head_sums = masked(crc32c(heads, np.arange(len(lengths) + 1) * 8)).astype("<u4").tobytes()
    sums = masked(crc32c(np.frombuffer(b"".join(sequences), np.uint8), np.append(0, np.cumsum(lengths)))).astype("<u4").tobytes()
    head = heads.tobytes()
    parts = (p for i, s in enumerate(sequences) for p in (head[8 * i : 8 * i + 8], head_sums[4 * i : 4 * i + 4], s, sums[4 * i : 4 * i + 4]))
    return b"".join(parts), lengths + 16


def unframe(data: bytes, lengths: np.ndarray) -> list[bytes]:
    """The sequences in consecutive records of the given lengths; damaged records are a ValueError."""
    begins = np.cumsum(lengths + 16) - lengths - 16
    array = np.frombuffer(data, np.uint8)
    heads = array[(begins[:, None] + np.arange(8)).ravel()]
    sequences = [data[b + 12 : b + 12 + n] for b, n in zip(begins.tolist(), lengths.tolist(), strict=True)]
    stored = [array[(at[:, None] + np.arange(4)).ravel()].view("<u4") for at in (begins + 8, begins + 12 + lengths)]
    found = [crc32c(heads, np.arange(len(lengths) + 1) * 8), crc32c(np.frombuffer(b"".join(sequences), np.uint8), np.append(0, np.cumsum(lengths)))]
    if (heads.view("<u8") != lengths).any() or any((masked(f) != s).any() for f, s in zip(found, stored, strict=True)):
        raise ValueError("a record's length or checksum does not match")
    return sequences


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode and write all documents; returns the staged list of files: ``file, first_order, tokens, id_bytes``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        end = np.array([end_id], tokens.dtype).tobytes()
        batches = (b for b in batches if len(b))
        if (batch := next(batches, None)) is None:
            return
        first, at, entries = batch.column("doc_order")[0].as_py(), 0, []
        with new_file(folder, ".tfrecord") as (name, stream):
            while batch is not None:
                records, lengths = frame([i + end for i in tokens.encode_all([t or "" for t in batch.column("text").to_pylist()])])
                stream.write(records)
                entry = np.empty(len(batch), INDEX)
                entry["doc_order"], entry["length"] = batch.column("doc_order").to_numpy(), lengths - 16
                entry["offset"] = at + np.cumsum(lengths) - lengths
                entries.append(entry)
                at, batch = at + len(records), next(batches, None)
        index = np.concatenate(entries)
        with new_file(folder, ".index") as (index_name, stream):
            stream.write(index.tobytes())
        width = tokens.dtype.itemsize
        yield pa.record_batch({
            "file": [name], "index": [index_name], "first_order": pa.array([first], pa.int64()),
            "tokens": pa.array([int(index["length"].sum()) // width], pa.int64()), "id_bytes": pa.array([width], pa.int32()),
        })

    rows = docs.select(document_order().alias("doc_order"), "text").repartitionByRange("doc_order").sortWithinPartitions("doc_order")
    return staged(rows.mapInArrow(write, "file string, index string, first_order long, tokens long, id_bytes int"), "token-files")


def read_index(folder: str, name: str) -> np.ndarray:
    with open_file(folder, name) as stream:
        return np.frombuffer(stream.read(), INDEX)


def read_sequences(folder: str, name: str, entries: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``(doc_order, ids)`` of some records of a file, in the order of ``entries`` of its index; neighbours are read together."""
    apart = np.flatnonzero(np.diff(entries["offset"].astype(np.int64)) != entries["length"][:-1].astype(np.int64) + 16) + 1
    with open_file(folder, name) as stream:
        for run in np.split(entries, apart):
            begin = 0
            while begin < len(run):
                size = np.cumsum(run["length"][begin:] + np.uint64(16))
                some = run[begin : begin + max(1, int(np.searchsorted(size, READ_BYTES, "right")))]
                stream.seek(int(some["offset"][0]))
                data = stream.read(int(size[len(some) - 1]))
                yield from zip(some["doc_order"].tolist(), unframe(data, some["length"].astype(np.int64)), strict=True)
                begin += len(some)


def read_statistics(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record: its place among all ids, and a checksum of its 32-bit ids."""
    earlier = Window.orderBy("first_order", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            start, width, out = row["start"], row["id_bytes"], []
            for order, ids in read_sequences(folder, row["file"], read_index(folder, row["index"])):
                n = len(ids) // width
                out.append((order, start, n, zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())))
                start += n
            columns = zip(*out, strict=True)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_order", "start", "n_tokens", "ids_crc32"])

    stats = placed.repartition(max(1, files.count())).mapInArrow(read, "doc_order long, start long, n_tokens long, ids_crc32 long")
    return stats.select(given_id("doc_order").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def recorded_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents' token ids in shared storage and read them back."""
    spark = prepare(docs.sparkSession)
    folder = shared_folder(spark, "token-records")
    return read_statistics(write_records(docs, folder, tokenizer_path, end_id), folder)
