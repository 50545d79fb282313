"""Secrets in texts, also where they are wrapped in encodings.

The text is the first layer on a worklist.  Each layer is searched for secrets and then
unwrapped: URL escapes, Unicode escapes, base64 (also over several lines) and compressed data give
new layers, until no layer gives another.  Binary data is a layer with a character per byte.  A layer seen before is not searched again, so data that
decodes to itself ends.  Each character of a layer knows the stretch of the original text that
it comes from, hence all spans refer to the text as it is.

Encoded text may begin and end anywhere in a run of base64 characters, such as a path.  So a run is
decoded from each of its first four characters, and every readable stretch of the result is a layer.

Defined cases: a null text is empty, and so has no secrets.  Repeated rows are searched alike, and
an empty table gives no rows.  Only ``doc_id`` and ``text`` are read, whatever other columns there
are.  Very long texts are searched whole.  Compressed data is read to its end, in layers of
``LARGEST`` bytes that overlap by ``OVERLAP``, so that a small text cannot fill the memory.  Of
damaged data, what comes before the damaged ``CHUNK`` is read.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.llm.storage import prepare

LARGEST = 1 << 24
OVERLAP = 1 << 20
#: Bytes given to a decompressor, and taken from it, at a time.
CHUNK = 1 << 14

#: Kinds of secrets in the order in which equal places are listed, with the least length of the given group.
KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
ASSIGNED = ("passw", "secret", "token", "api")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
BASE64_LINES = re.compile(r"(?:[A-Za-z0-9+/_-]{16,}\r?\n[ \t]*)+[A-Za-z0-9+/_-]+")
#: Where compressed data may begin.  A gzip header with a file name must end; the short mark of zlib counts only with binary data after it.
COMPRESSED = re.compile(r"\x1f\x8b\x08(?:[\x00-\x07]|[\x08-\x1f](?=[\x00-\xff]{6}[\x01-\xff]{0,4096}\x00))|BZh[1-9]1AY&SY|\xfd7zXZ\x00|x[\x01\x5e\x9c\xda](?=[\x00-\xff]{0,16}?[\x00-\x08\x0e-\x1f\x7f-\xff])")
BYTES = re.compile(r"[\x00-\xff]*")
OPENERS = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor, b"x": zlib.decompressobj}
STANDARD = str.maketrans("-_", "+/")
#: UTF-8 without control characters, long enough for the shortest secret or another encoding.
READABLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}){12,}")


@dataclass
class Everywhere:
    """The same place for every character of a layer."""

    place: int

    def __getitem__(self, at: int | slice) -> int | Everywhere:
        return self if isinstance(at, slice) else self.place


@dataclass
class Layer:
    """A text whose character ``i`` comes from ``begins[i] .. ends[i]`` of the original."""

    text: str
    begins: Sequence[int] | Everywhere
    ends: Sequence[int] | Everywhere


def find(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets that a text shows openly; kinds are positions in ``KINDS``."""
    low = text.lower()
    for k, (_, pattern, group, least) in enumerate(KINDS):
        if k or any(word in low for word in ASSIGNED):
            for m in pattern.finditer(text):
                if len(m[group]) >= least:
                    yield m.start(), k, m.end()


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match replaced by what it encodes: ``decode`` gives ``(character, start, end)`` within the match."""
    one_place = isinstance(layer.begins, Everywhere)
    text, begins, ends, at = [], array("q"), array("q"), 0
    for m in pattern.finditer(layer.text):
        text.append(layer.text[at : m.start()])
        if not one_place:
            begins.extend(layer.begins[at : m.start()])
            ends.extend(layer.ends[at : m.start()])
        for character, a, b in decode(m):
            text.append(character)
            if not one_place:
                begins.append(layer.begins[m.start() + a])
                ends.append(layer.ends[m.start() + b - 1])
        at = m.end()
    if not at:
        return None
    text = "".join(text) + layer.text[at:]
    if one_place:
        return Layer(text, layer.begins, layer.ends)
    begins.extend(layer.begins[at:])
    ends.extend(layer.ends[at:])
    return Layer(text, begins, ends)


def _url_bytes(m: re.Match) -> Iterator[tuple[str, int, int]]:
    for at, byte in enumerate(bytes.fromhex(m[0].replace("%", ""))):
        yield chr(byte), 3 * at, 3 * at + 3


def _url_characters(m: re.Match) -> Iterator[tuple[str, int, int]]:
    data = bytes.fromhex(m[0].replace("%", ""))
    try:
        characters, width = data.decode(), lambda c: len(c.encode())
    except UnicodeDecodeError:
        characters, width = data.decode("latin-1"), lambda c: 1
    at = 0
    for c in characters:
        yield c, 3 * at, 3 * (at + width(c))
        at += width(c)


def _unicode_character(m: re.Match) -> Iterator[tuple[str, int, int]]:
    code = int(m[5]) if m[5] else int(next(g for g in m.groups() if g), 16)
    yield chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�", 0, len(m[0])


def _inflated(data: memoryview, at: int) -> Iterator[tuple[bytes, int]]:
    """What the compressed data at a place holds, bit by bit, each with the place read up to; members may follow each other."""
    while opener := next((o for magic, o in OPENERS.items() if data[at : at + len(magic)] == magic), None):
        stream, given = opener(), b""
        while not stream.eof:
            if not given and getattr(stream, "needs_input", True):
                given = data[at : at + CHUNK]
                at += len(given)
            try:
                out = stream.decompress(given, CHUNK)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            ended = not out and not given
            given = getattr(stream, "unconsumed_tail", b"")
            if out:
                yield out, at - len(given)
            elif ended and not stream.eof:  # cut off
                return
        at -= len(stream.unused_data)
        yield b"", at


def _inflated_layers(layer: Layer) -> Iterator[Layer]:
    data, first, last, at = memoryview(b""), 0, 0, 0
    while m := COMPRESSED.search(layer.text, at):
        if m.start() >= last:  # another stretch of bytes
            first, last = m.start(), BYTES.match(layer.text, m.start()).end()
            data = memoryview(layer.text[first:last].encode("latin-1"))
        at, held = m.start() + 1, bytearray()
        for out, read in _inflated(data, m.start() - first):
            held += out
            at = first + read
            if len(held) >= LARGEST:
                yield _in_one_place(held, layer, m.start(), at)
                del held[:-OVERLAP]
        if held:
            yield _in_one_place(held, layer, m.start(), at)


def _in_one_place(data: bytearray, layer: Layer, begin: int, end: int) -> Layer:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return Layer(text, Everywhere(layer.begins[begin]), Everywhere(layer.ends[end - 1]))


def _decoded(layer: Layer, at: Sequence[int]) -> Iterator[Layer]:
    """The readable stretches, and compressed data, that the base64 characters at the given places of a layer hold."""
    letters = "".join([layer.text[i] for i in at]).translate(STANDARD)

    def under(text: str, sizes: Iterator[int], n: int) -> Layer:
        """``text`` from byte ``n`` on, with characters of these sizes; three bytes come from four letters."""
        if isinstance(layer.begins, Everywhere):
            return Layer(text, layer.begins, layer.ends)
        begins, ends = array("q"), array("q")
        for size in sizes:
            begins.append(layer.begins[at[shift + n * 4 // 3]])
            n += size
            ends.append(layer.ends[at[min(shift - (-n * 4 // 3), len(at)) - 1]])
        return Layer(text, begins, ends)

    for shift in range(4):
        used = letters[shift : len(letters) - ((len(letters) - shift) % 4 == 1)]
        data = base64.b64decode(used + "=" * (-len(used) % 4))
        for m in READABLE.finditer(data):
            text = m[0].decode()
            yield under(text, (len(c.encode()) for c in text), m.start())
        if COMPRESSED.search(text := data.decode("latin-1")):
            yield under(text, (1 for _ in text), 0)


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for m in BASE64.finditer(layer.text):
        yield from _decoded(layer, range(m.start(), m.end()))
    for m in BASE64_LINES.finditer(layer.text):
        yield from _decoded(layer, [i for i in range(m.start(), m.end()) if not layer.text[i].isspace()])


def _layers_under(layer: Layer) -> Iterator[Layer]:
    for pattern, decode in ((URL_ESCAPES, _url_characters), (URL_ESCAPES, _url_bytes), (UNICODE_ESCAPE, _unicode_character)):
        under = _rewritten(layer, pattern, decode)
        if under is not None and (decode is not _url_bytes or COMPRESSED.search(under.text)):
            yield under
    yield from _base64_layers(layer)
    yield from _inflated_layers(layer)


def find_wrapped(text: str) -> set[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets, with those in the layers under the text."""
    found: set[tuple[int, int, int]] = set()
    # Layers are made when it is their turn, so only those above the current one are held.
    worklist, seen = [iter([Layer(text, range(len(text)), range(1, len(text) + 1))])], set()
    while worklist:
        if (layer := next(worklist[-1], None)) is None:
            worklist.pop()
            continue
        mark = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.text and (layer.begins[0], layer.ends[len(layer.text) - 1])
        if mark in seen:
            continue
        seen.add(mark)
        found.update((layer.begins[a], kind, layer.ends[b - 1]) for a, kind, b in find(layer.text))
        worklist.append(_layers_under(layer))
    return found


def listed(spans: set[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind][0]}:{start}:{end}" for start, kind, end in sorted(spans))


def secret_spans(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id, base, spans``, the openly visible and all secrets as ``kind:start:end``, comma-joined."""
    prepare(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [{*find(t)} for t in texts]
            spans = [b | find_wrapped(t) for b, t in zip(base, texts, strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "base": pa.array(map(listed, base), pa.string()), "spans": pa.array(map(listed, spans), pa.string()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, base string, spans string")
