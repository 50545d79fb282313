"""The tree of shared beginnings of conversations, built from z-fast tries.

Conversations that begin with the same turns share those turns' cost when a model reads them.
The tree has a node for each distinct beginning.  Most beginnings belong to one conversation, so
the tree is built compacted: a trie node covers all depths between two branching points.

A turn's key is a digest chained over all turns before it, so one key stands for a whole
beginning.  A z-fast trie files each compacted node under the key at its *two-fattest* depth, the
depth within the node that is divisible by the largest power of two.  A conversation of ``n``
turns then finds the node where it leaves the trie by about ``log2(n)`` look-ups.

Conversations are sorted into ranges by their keys and id, so a large group of equal ones is
split like any other.  Each task inserts the batches of one range into a trie of its own, and
then expands the nodes' edges.  A node can lie in two ranges only if it is on the path of a
range's first or last conversation.  Those *open* nodes are merged, and their totals added up
from the deepest to the root: a few rows for each range, however many conversations it has.

Defined cases: a null role or text counts as empty.  Turns are ordered by number, null first,
then by digest; a repeated row is a further turn.  Turns without a conversation id are left out.
Conversations without turns end at the root.  An empty table gives an empty result.  Texts are
replaced by digests before any shuffle, so their length doesn't matter.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.llm.storage import prepare, staged

KEY_BYTES = 16
#: Turns and conversations that one trie holds, about 200 MB of memory.
TURNS_PER_RANGE = 500_000
#: Ids in one row of those that end at an open node.
IDS_PER_ROW = 100_000
NO_ENDS = hashlib.sha256().hexdigest()
PARTIAL = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, chars long, ends_sha256 string, ids string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def two_fattest(above: int, end: int) -> int:
    """The number in ``above + 1 .. end`` that is divisible by the largest power of two."""
    return end & (-1 << ((above ^ end).bit_length() - 1))


class Node:
    """A compacted node: the depths ``above + 1 .. end`` of ``path``, where nothing branches or ends before ``end``."""

    __slots__ = ("above", "chars", "children", "conv_id", "end", "ends", "leaves", "n", "parent", "path", "saved")

    def __init__(self, parent: Node | None, above: int, end: int, path: bytes, chars: list[int]):
        self.parent, self.above, self.end, self.path, self.chars = parent, above, end, path, chars
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []
        self.conv_id, self.n, self.leaves, self.saved = None, 0, 0, 0


def key_at(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * KEY_BYTES : depth * KEY_BYTES] if depth else b""


class ZFastTrie:
    def __init__(self):
        self.root = Node(None, -1, 0, b"", [])
        self.handles: dict[bytes, Node] = {}

    def _file(self, node: Node) -> None:
        self.handles[key_at(node.path, two_fattest(node.above, node.end))] = node

    def exit_node(self, path: bytes) -> tuple[Node, int]:
        """The deepest node that ``path`` enters, and the depth to which they agree."""
        node, low, high = self.root, 0, len(path) // KEY_BYTES
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(key_at(path, depth))
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.end
        agreed = self._agreement(node, path)
        if agreed == node.end:
            below = node.children.get(key_at(path, agreed + 1))
            if below is not None:  # left before the depth that it is filed under
                return below, self._agreement(below, path)
        return node, agreed

    @staticmethod
    def _agreement(node: Node, path: bytes) -> int:
        """The last depth of ``node`` at which ``path`` has the same key; keys agree up to some depth and then never again."""
        low, high = node.above, min(node.end, len(path) // KEY_BYTES)
        while low < high:
            middle = (low + high + 1) // 2
            if key_at(path, middle) == key_at(node.path, middle):
                low = middle
            else:
                high = middle - 1
        return max(low, 0)

    def insert(self, conv_id: int, path: bytes, chars: list[int]) -> None:
        node, agreed = self.exit_node(path)
        if agreed < node.end:  # the node's edge is cut in two
            del self.handles[key_at(node.path, two_fattest(node.above, node.end))]
            upper = Node(node.parent, node.above, agreed, node.path, node.chars)
            node.parent.children[key_at(node.path, node.above + 1)] = upper
            node.parent, node.above = upper, agreed
            upper.children[key_at(node.path, agreed + 1)] = node
            self._file(upper)
            self._file(node)
            node = upper
        length = len(path) // KEY_BYTES
        if length > agreed:
            leaf = Node(node, agreed, length, path, chars)
            node.children[key_at(path, agreed + 1)] = leaf
            self._file(leaf)
            node = leaf
        node.ends.append(conv_id)

    def from_the_leaves(self) -> list[Node]:
        """All nodes, each after those below it."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        return order[::-1]


def _expanded(trie: ZFastTrie, first: bytes, last: bytes) -> Iterator[tuple]:
    """A row for each depth of each node; those on the paths ``first`` and ``last`` are left open."""
    opened = set()
    for path in (first, last):
        node, _ = trie.exit_node(path)
        while node is not None:
            opened.add(id(node))
            node = node.parent
    order = trie.from_the_leaves()
    for node in order:
        below = node.children.values()
        node.n = len(node.ends) + sum(child.n for child in below)
        node.conv_id = min([*node.ends, *(child.conv_id for child in below)])
    for node in order:
        node.ends.sort()
        closed = [child for child in node.children.values() if id(child) not in opened]
        leaves, saved = sum(child.leaves for child in closed), sum(child.saved for child in closed)
        if id(node) in opened:
            for depth in range(node.end, node.above, -1):
                at_end = depth == node.end
                yield (
                    key_at(node.path, depth), key_at(node.path, depth - 1) if depth else None, node.conv_id, depth, None, node.n,
                    at_end * len(closed), at_end * leaves, at_end * saved, node.chars[depth - 1] if depth else 0, None, None,
                )
            for at in range(0, len(node.ends), IDS_PER_ROW):
                ids = node.ends[at : at + IDS_PER_ROW]
                yield key_at(node.path, node.end), None, ids[0], None, None, None, None, None, None, None, None, ",".join(map(str, ids))
            continue
        node.leaves = leaves or 1
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        for depth in range(node.end, node.above, -1):
            saved += (node.n - 1) * node.chars[depth - 1]
            top = depth == node.above + 1
            known = node.conv_id if not top else None if id(node.parent) in opened else node.parent.conv_id
            yield (
                None, key_at(node.path, depth - 1) if known is None else None, node.conv_id, depth, known, node.n,
                len(closed) if depth == node.end else 1, node.leaves, saved, None, ends if depth == node.end else NO_ENDS, None,
            )
        node.saved = saved


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into record batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's turns as one run of chained keys."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            keys = [b""]
            for turn in turns:
                keys.append(hashlib.md5(keys[-1] + turn["digest"], usedforsecurity=False).digest())
            paths.append(b"".join(keys))
        chars = batch.column("turns")
        chars = pa.ListArray.from_arrays(chars.offsets, chars.values.field("chars"))
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "path": pa.array(paths, pa.binary()), "chars": chars})


def _range_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, first, last = ZFastTrie(), None, None
    for batch in batches:
        for conv_id, path, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars")), strict=True):
            trie.insert(conv_id, path, chars)
            first = path if first is None else min(first, path)
            last = path if last is None else max(last, path)
    if first is not None:
        yield from _batches(_expanded(trie, first, last), _schema(PARTIAL))


OPEN = "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the open nodes, which come deepest first: each adds its own to the node above."""

    def rows() -> Iterator[tuple]:
        below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            for row in batch.to_pylist():
                children, leaves, saved = below.pop(row["key"], (0, 0, 0))
                children += row["n_children"]
                leaves = leaves + row["n_leaves"] or 1
                saved += row["saved_tokens"] + (row["n_convs"] - 1) * row["chars"]
                above = below[row["parent_key"]]
                for i, value in enumerate((1, leaves, saved)):
                    above[i] += value
                yield row["key"], row["parent_key"], row["conv_id"], row["depth"], row["n_convs"], children, leaves, saved

    return _batches(rows(), _schema(OPEN))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its rows of ids, which come in order."""

    def rows() -> Iterator[tuple]:
        key, digest = None, None
        for batch in batches:
            for row_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if row_key != key:
                    if digest is not None:
                        yield key, digest.hexdigest()
                    key, digest = row_key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest is not None:
            yield key, digest.hexdigest()

    return _batches(rows(), _schema("key binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that begins so, and identifies the node together
    with ``depth``; ``n_convs`` is their number, ``n_leaves`` counts the ends of the tree below,
    ``saved_tokens`` the characters of turns below, and of this one, that need not be read again,
    and ``ends_sha256`` is a digest of the ids that end here.  ``conversations`` (``conv_id``) may
    name further conversations, which have no turns.
    """
    spark = prepare(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    gathered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    paths = staged(gathered.mapInArrow(_chained, "conv_id long, path binary, chars array<int>"), "conversation-paths")

    size = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TURNS_PER_RANGE + 1)
    nodes = staged(paths.repartitionByRange(ranges, "path", "conv_id").mapInArrow(_range_trie, PARTIAL), "trie-nodes")

    merged = nodes.where("key IS NOT NULL AND ids IS NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    shared = staged(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_added_up, OPEN), "open-nodes")
    ends = nodes.where("ids IS NOT NULL").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    shared_ends = ends.mapInArrow(_digested, "key binary, ends_sha256 string")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    top = shared.join(shared_ends, "key", "left").join(parents, "parent_key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    closed = nodes.where("key IS NULL")
    below_top = closed.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key", "left")
    return top.select(COLUMNS).unionByName(below_top.select(COLUMNS)).unionByName(closed.where("parent_key IS NULL").select(COLUMNS))
