"""A prefix trie of conversations: which first turns they share.

Every turn gets an id of ``WIDTH`` bytes, and a conversation's key is the ids of its
turns end to end.  Keys are sorted over the cluster.  A task walks its range in parts of
bounded size, and stores each part in an adaptive radix tree.  This branches on single
bytes, and only depths at the end of a turn give a node of the trie.

Nodes on the way to the first or last key of a part may go on in other parts, so only
their own share is known.  These few nodes, a path or two for each part, are merged at
the end.  Equal conversations are combined before, so that a frequent one is one key.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.session import fresh_dir, ship_code

#: Bytes of a turn's id: 16 of a hash, and the length of the text as four big-endian ones.
WIDTH = 20
#: Ids of equal conversations hashed together, and the size of a tree in keys and bytes.
IDS, KEYS, KEY_BYTES = 10_000, 20_000, 1 << 25


class Node:
    """A radix tree node: compressed path, children by next byte, and what ends here.

    Up to 4 or 16 children are a sorted list of bytes, up to 48 a table of 256 places
    into the list of children, and more a list of 256.
    """

    __slots__ = ("path", "entry", "keys", "kids")

    def __init__(self, path: bytes, entry=None):
        self.path, self.entry, self.keys, self.kids = path, entry, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.kids[byte]
        if len(self.keys) == 256:
            return self.kids[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte) if len(self.keys) <= 4 else bisect_left(self.keys, byte)
        return self.kids[at] if 0 <= at < len(self.keys) and self.keys[at] == byte else None

    def add(self, byte: int, child: Node) -> None:
        if self.keys is not None and len(self.keys) == 16:
            table = bytearray(256)
            for place, key in enumerate(self.keys, 1):
                table[key] = place
            self.keys = table
        elif self.keys is not None and len(self.keys) == 256 and len(self.kids) == 48:
            self.kids, self.keys = [self.kids[k - 1] if k else None for k in self.keys], None
        if self.keys is None:
            self.kids[byte] = child
        elif len(self.keys) == 256:
            self.kids.append(child)
            self.keys[byte] = len(self.kids)
        else:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.kids.insert(at, child)

    def children(self) -> list[Node]:
        """In the order of their bytes."""
        if self.keys is None:
            return [kid for kid in self.kids if kid is not None]
        return [self.kids[k - 1] for k in self.keys if k] if len(self.keys) == 256 else self.kids

    def insert(self, key: bytes, entry) -> None:
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = len(os.path.commonprefix([path, key[at : at + len(path)]]))
                lower = Node(path[same + 1 :], node.entry)
                lower.keys, lower.kids = node.keys, node.kids
                node.path, node.entry, node.keys, node.kids = path[:same], None, bytearray(), []
                node.add(path[same], lower)
            at += len(node.path)
            if at == len(key):
                node.entry = entry
                return
            child = node.get(key[at])
            if child is None:
                node.add(key[at], Node(key[at + 1 :], entry))
                return
            node, at = child, at + 1


_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_FOUND = _NODE + ", open boolean, id binary, parent_id binary, n_chars bigint, part bigint, place bigint"
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.bool_(), pa.binary(), pa.binary()] + [pa.int64()] * 3
_NAMES = [field.split()[0] for field in _FOUND.split(", ")]
_PARENT, _PARENT_ID = _NAMES.index("parent_conv_id"), _NAMES.index("parent_id")


class _Subtree:
    """The members below a radix tree node, and sums over its finished trie nodes."""

    __slots__ = ("key", "first", "last", "conv", "n", "children", "leaves", "saved", "tops")

    def __init__(self, entry: tuple | None):
        self.key, self.first, self.conv, self.n = entry[:4] if entry else (None, None, None, 0)
        self.last, self.children, self.leaves, self.saved = self.first, 0, 0, 0
        self.tops: list[list] = []  # trie nodes that still wait for their parent

    def take(self, below: _Subtree) -> None:
        if self.key is None:
            self.key, self.first, self.conv = below.key, below.first, below.conv
        self.last, self.conv, self.n = below.last, min(self.conv, below.conv), self.n + below.n
        self.children, self.leaves, self.saved = self.children + below.children, self.leaves + below.leaves, self.saved + below.saved
        self.tops.extend(below.tops)


def _path_ids(key: bytes) -> list[bytes]:
    """An id for each depth, the same for all keys that share the turns up to there."""
    ids = [b""]
    for at in range(0, len(key), WIDTH):
        ids.append(hashlib.sha256(ids[-1] + key[at : at + WIDTH]).digest()[:16])
    return ids


def _trie_nodes(root: Node, first: bytes, last: bytes, size: int, part: int) -> list[list]:
    """The trie nodes in a radix tree of ``size`` keys, children before parents."""
    ids = _path_ids(first), _path_ids(last)
    out, stack = [], [(root, 0, _Subtree(root.entry), iter(root.children()))]
    while stack:
        node, start, below, kids = stack[-1]
        end = start + len(node.path)
        kid = next(kids, None)
        if kid is not None:
            stack.append((kid, end + 1, _Subtree(kid.entry), iter(kid.children())))
            continue
        stack.pop()
        for depth in range(end // WIDTH, -(-start // WIDTH) - 1, -1):
            ends = node.entry[4] if node.entry and depth * WIDTH == end else None
            n_chars = int.from_bytes(below.key[depth * WIDTH - 4 : depth * WIDTH], "big") if depth else 0
            if below.first == 0 or below.last == size - 1:
                # other parts may have more of this node
                side = int(below.first != 0)
                row = [below.conv, depth, None, below.n, below.children, below.leaves, below.saved, ends, True]
                row += [ids[side][depth], None, n_chars, part, (side << 40) + depth]
                for top in below.tops:
                    top[_PARENT_ID] = ids[side][depth]
                below.children = below.leaves = below.saved = 0
            else:
                below.leaves, below.saved = max(below.leaves, 1), below.saved + (below.n - 1) * n_chars
                row = [below.conv, depth, None, below.n, below.children, below.leaves, below.saved, ends, False, *[None] * 5]
                for top in below.tops:
                    top[_PARENT] = below.conv
                below.children = 1
            below.tops = [row]
            out.append(row)
        if stack:
            stack[-1][2].take(below)
    return out


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the conversations of each key, sorted by (key, conv_id), in runs of at most ``IDS``."""
    for batch in batches:
        keys, convs = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        cuts = [k for i, j in zip(starts, [*starts[1:], len(keys)]) for k in range(i, j, IDS)]
        runs = [(keys[i], convs[i], j - i, ",".join(map(str, convs[i:j]))) for i, j in zip(cuts, [*cuts[1:], len(keys)])]
        if runs:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["key", "conv_id", "n", "ids"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of runs sorted by (key, conv_id)."""
    part = TaskContext.get().partitionId() << 32
    root, first, size, used = Node(b""), None, 0, 0
    key = conv = digest = None
    n = 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = _trie_nodes(root, first, key, size, part)
        for i in range(0, len(rows), IDS):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + IDS]), _TYPES)], _NAMES)

    for batch in batches:
        for next_key, next_conv, count, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if next_key == key:
                digest.update(b"," + ids.encode())
                n += count
                continue
            if key is not None:
                root.insert(key, (key, size, conv, n, digest.hexdigest()))
                first, size, used = key if first is None else first, size + 1, used + len(key)
                if size >= KEYS or used >= KEY_BYTES:
                    yield from flush()
                    root, first, size, used, part = Node(b""), None, 0, 0, part + 1
            key, conv, n, digest = next_key, next_conv, count, hashlib.sha256(ids.encode())
    if key is not None:
        root.insert(key, (key, size, conv, n, digest.hexdigest()))
        first, size = key if first is None else first, size + 1
        yield from flush()


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete merged nodes that come in reverse order, so that all below a node come just before it."""
    below: dict[int, list[int]] = {}  # by depth: children, leaves and saved tokens still without a parent
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["depth"] + 1, (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = max(row["n_leaves"] + leaves, 1)
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["n_chars"]
            children, leaves, saved = below.get(row["depth"], (0, 0, 0))
            below[row["depth"]] = [children + 1, leaves + row["n_leaves"], saved + row["saved_tokens"]]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of all conversations: a node for each distinct sequence of first turns (role, text).

    ``turns`` has conv_id, turn, role and text.  Turns count in ascending order, null
    first; a null role or text is empty, and repeated turns are all kept, those with
    one number in a fixed order.  The ids in ``conversations`` are members too, even
    those without turns.  Rows without a conv_id are left out.

    Returns for each node: conv_id (its smallest member; its first ``depth`` turns are the
    node's), depth (0 for the root), parent_conv_id, n_convs (members), n_children,
    n_leaves (nodes without children in its subtree, itself included), saved_tokens (the
    code points stored once instead of for each member, over its subtree) and
    ends_sha256 (SHA-256 of the ids of members that end here, ascending and joined by
    commas).  Without conversations there is no node.
    """
    spark = turns.sparkSession
    ship_code(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn_id = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text).cast("long")), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), turn_id.alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    keys = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    keys = keys.select(F.unhex(F.array_join("t.id", "")).alias("key"), "conv_id")

    runs = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_join_ids, "key binary, conv_id bigint, n bigint, ids string")
    parts = runs.repartitionByRange("key").sortWithinPartitions("key", "conv_id").mapInArrow(_build, _FOUND)
    path = fresh_dir(spark, "trie")
    parts.write.parquet(path)
    found = spark.read.schema(_FOUND).parquet(path)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "ends_sha256", "parent_id", "n_chars")]
    merged = found.filter("open").groupBy("id").agg(F.min("conv_id").alias("conv_id"), *sums, *same, F.min(F.struct("part", "place")).alias("at"))
    # one task: a path or two for each radix tree
    ordered = merged.repartition(1).sortWithinPartitions(F.col("at").desc()).drop("at")
    path = fresh_dir(spark, "trie-top")
    ordered.mapInArrow(_finish, ordered.schema).write.parquet(path)
    top = spark.read.schema(ordered.schema).parquet(path)

    columns = _NAMES[:8]
    nodes = found.filter("NOT open").unionByName(top, allowMissingColumns=True)
    under = nodes.filter("parent_id IS NOT NULL").drop("parent_conv_id").join(top.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id")), "parent_id")
    nodes = nodes.filter("parent_id IS NULL").select(*columns).unionByName(under.select(*columns))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
