"""Near duplicates: a Jaccard join of word shingles, and its connected groups.

Two texts whose shingle sets are similar enough share part of a *prefix* of both
sets, taken in one global order that has frequent shingles last.  Rare shingles of
the prefix are indexed alone.  Frequent ones are indexed in pairs: they fall into
classes, the prefix is extended by one shingle for each class, and then at least one
rare shingle or one pair within a class must be common.  There are more classes for
longer texts, so that pairs stay few.  A fixed-size sketch of counts over all texts
gives the order.  It never decides the result.

Texts that share an index entry are compared through parity bitmaps, whose
differing bits never exceed the sets' difference.  Pairs that pass are checked on
the texts themselves.  Groups only need enough links to hold together: each round
proposes links between texts that no link connects yet, until none is left.  A group
of n near copies takes about n checks, not n squared, and no group is lost.  Parts
whose proposals fail get sixteen times as many in the next round.

Shingles are runs of words after A-Z is lower-cased; a text with fewer words is one
shingle, and a text without words has none and no links.  A row without an id has no
group.  Rows that share an id are in the same group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices, utf8
from bidflow.llm.components import components
from bidflow.llm.exact_dedup import stored_rows
from bidflow.llm.words import NOT_SPACE, mixed, word_hashes
from bidflow.session import fresh_dir, ship_code

SKETCH = 1 << 20
_CHUNK = 1 << 14
#: Texts compared with each other in one task, at most (about).
CELL = 20_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each non-null text."""
    hashes, first = word_hashes(*utf8(texts), NOT_SPACE)
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        full = max(0, len(hashes) - i)
        joined[:full] = mixed(joined[:full] * np.uint64(3) + hashes[i:])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mixed(whole * np.uint64(3) + hashes[i : i + 1])
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sketch(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts fall on each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SKETCH, np.int64)
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), words)
            seen += np.bincount((np.concatenate(sets) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        chunks = [seen[i : i + _CHUNK].astype(np.int64).tobytes() for i in range(0, SKETCH, _CHUNK)]
        share = int(seen.sum()) % 64  # spreads the first sums over more groups
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array([share] * len(chunks), pa.int32()), pa.array(chunks, pa.binary())], ["chunk", "share", "counts"])

    def total(some: pd.DataFrame) -> pd.DataFrame:
        out = some.head(1).copy()
        out["counts"] = [sum(np.frombuffer(x, np.int64) for x in some["counts"]).tobytes()]
        return out

    schema = "chunk int, share int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("chunk", "share").applyInPandas(total, schema)
    rows = parts.groupBy("chunk").applyInPandas(total, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.chunk)] or [np.zeros(SKETCH, np.int64)])


def _least_common(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def signatures(tokens: np.ndarray, sketch: np.ndarray, limit: float, percent: int) -> np.ndarray:
    """Index entries of a shingle set: any two sets that link have one in common.

    Shingles whose cell of the sketch counts ``limit`` or more are frequent.
    """
    size = len(tokens)
    if not size:
        return tokens
    counts = sketch[(tokens % np.uint64(SKETCH)).astype(np.int64)]
    order = np.argsort(counts, kind="stable")
    tokens, often = tokens[order], counts[order] >= limit
    rare, common = tokens[~often], tokens[often]
    needed = size - _least_common(size, percent) + 1
    if len(rare) >= needed:
        return rare[:needed]
    out = [rare]
    # a larger partner may belong to the next band of sizes, so both bands are indexed
    for band in {size.bit_length(), (100 * size // percent).bit_length()}:
        kinds = (mixed(common) % np.uint64(max(1, (1 << band) // 128))).astype(np.int64)
        _, firsts = np.unique(kinds, return_index=True)
        gain = np.ones(len(common), np.int64)
        gain[firsts] = 0
        end = int(np.searchsorted(np.cumsum(gain), needed - len(rare))) + 1
        order = np.argsort(kinds[:end], kind="stable")
        edges = np.flatnonzero(np.diff(kinds[:end][order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            own = common[:end][order[a:b]]
            i, j = np.triu_indices(len(own), 1)
            out.append(mixed(own[i] * np.uint64(2 * band + 1) + mixed(own[j])))
    return np.unique(np.concatenate(out))


def bitmap(tokens: np.ndarray) -> bytes:
    """Parity of the number of shingles on each of at least four bits a shingle.

    With so many, few of the shingles that differ fall on the same bit, and texts just
    under the wanted similarity are told apart without a look at them.
    """
    bits = max(64, 4 << (len(tokens) - 1).bit_length()) if len(tokens) else 64
    return np.packbits((np.bincount((tokens >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1).astype(bool)).tobytes()


def _indexed(docs: DataFrame, words: int, percent: int, sketch: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    limit = max(64.0, 4 * float(sketch.mean()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), words)
            keys = [b"".join(mixed(x + np.uint64(k)).sum(keepdims=True).tobytes() for k in (1, 2)) if len(x) else None for x in sets]
            found = [signatures(x, shared.value, limit, percent).view(np.int64) for x in sets]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(map(bitmap, sets), pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(found))],
                ["id", "size", "set_key", "bits", "entries"],
            )

    return docs.mapInArrow(run, "id bigint, size bigint, set_key binary, bits binary, entries array<bigint>")


def _folded(bits: np.ndarray, length: int) -> np.ndarray:
    """A parity bitmap on fewer bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, length), axis=0)


def _proposals(group: pd.DataFrame, percent: int, quota: int | None) -> Iterator[tuple[int, int, bool]]:
    """Links to check between the texts of a group that aren't connected yet.

    Without a quota, these hold together all texts that may link, if every one passes.
    With one, there are up to ``quota`` of them between any two connected parts.
    Yields a, b, chosen; pairs that aren't chosen may be needed in a later round.
    """
    ids, sizes, labels = (group[c].to_numpy() for c in ("node", "size", "label"))
    labels, failed = labels.copy(), [set() if x is None else set(x) for x in group["failed"]]
    maps = [np.frombuffer(x, np.uint64) for x in group["bits"]]
    lengths = np.array([len(x) for x in maps])
    tables, given = {}, Counter()
    for length in set(lengths.tolist()):
        near = np.flatnonzero((lengths >= length) & (lengths <= 4 * length))
        tables[length] = near, np.stack([_folded(maps[i], length) for i in near])
    for at in range(len(ids)):
        near, table = tables[int(lengths[at])]
        both = sizes[near] + sizes[at]
        # similar sets differ in at most this many shingles
        most = both - 2 * -(-percent * both // (100 + percent))
        rows = np.flatnonzero((labels[near] != labels[at]) & ((lengths[near] > lengths[at]) | (near > at)) & (np.abs(sizes[near] - sizes[at]) <= most))
        rows = rows[np.bitwise_count(table[rows] ^ _folded(maps[at], int(lengths[at]))).sum(1) <= most[rows]]
        for other in near[rows].tolist():
            if ids[other] in failed[at] or ids[at] in failed[other]:
                continue
            if quota is None:
                chosen = bool(labels[other] != labels[at])
                yield int(ids[at]), int(ids[other]), chosen
                if chosen:
                    labels[labels == labels[other]] = labels[at]
            else:
                parts = min(labels[at], labels[other]), max(labels[at], labels[other])
                given[parts] += 1
                if given[parts] <= quota:
                    yield int(ids[at]), int(ids[other]), True


_GROUP = ["leader", "one", "two"]


def _propose(percent: int, quota: int | None):
    """Runs over rows sorted by group and gives each group's proposals."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (frame[_GROUP] == frame[_GROUP].iloc[-1]).all(axis=1).to_numpy()
            rest = frame[last]
            yield from settle(frame[~last])
        if rest is not None:
            yield from settle(rest)

    def settle(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(frame):
            keys = frame[_GROUP].to_numpy()
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            found = []
            for a, b in zip([0, *changes], [*changes, len(frame)]):
                if b - a > 1:
                    found += [(*keys[a], *pair) for pair in _proposals(frame.iloc[a:b], percent, quota)]
            yield pd.DataFrame(found, columns=[*_GROUP, "a", "b", "chosen"])

    return run


def _checked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """a, b, linked: each pair compared on its whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            linked = []
            for x, y in zip(shingle_sets(part.column("text"), words), shingle_sets(part.column("other"), words)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    both = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")
    return both.select("a", "b", "text", "other").mapInArrow(run, "a bigint, b bigint, linked boolean")


def find_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """Groups of documents connected by similar texts.

    Two texts link when the Jaccard similarity of their shingles of ``words`` words is at
    least ``percent`` hundredths (over 50).  Returns for each row: ``id_col``, n_shingles
    long and component_id, the smallest id of its group.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    spark = docs.sparkSession
    ship_code(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = stored(_indexed(docs, words, percent, _sketch(docs, words)), "shingles")

    # equal sets are one node, named by its least id
    full = rows.filter("id IS NOT NULL AND size > 0")
    names = full.groupBy("set_key").agg(F.min("id").alias("node"))
    copies = stored(full.select("id", "set_key").join(names, "set_key").filter("id > node"), "copies")
    # bitmaps and index entries are stored once; copies are few where exact ones are gone
    nodes = full.join(copies, ["id", "set_key"], "left_anti").select(F.col("id").alias("node"), "size", "bits", "entries")
    copies = copies.select(F.col("id").alias("a"), F.col("node").alias("b"))

    entries = nodes.select("node", F.explode("entries").alias("entry"))
    lists = entries.groupBy("entry").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last").select("entry", "leader")
    members = stored(entries.join(lists, "entry").select("leader", "node").distinct(), "members")
    # very large groups are compared cell by cell
    cells = members.groupBy("leader").agg((F.count("*") / CELL + 1).cast("long").alias("cells"))
    own = F.pmod(F.xxhash64("node"), "cells")
    dealt = members.join(cells, "leader").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, cells - 1)")))
    groups = dealt.select("leader", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node")
    groups = stored(groups.join(nodes.select("node", "size", "bits"), "node"), "groups")

    labels, texts, quota = components(copies), None, None
    failed = spark.createDataFrame([], "node bigint, failed array<bigint>")
    while True:
        named = groups.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).join(failed, "node", "left")
        ordered = named.select(*_GROUP, "node", "size", "bits", "label", "failed").repartition(*_GROUP).sortWithinPartitions(*_GROUP, "node")
        schema = "leader bigint, one bigint, two bigint, a bigint, b bigint, chosen boolean"
        pairs = stored(ordered.mapInPandas(_propose(percent, quota), schema), "pairs")
        chosen = pairs.filter("chosen")
        if chosen.isEmpty():
            break
        if texts is None:
            # later rounds only need texts that some pair of the first one names
            needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
            texts = stored(docs.join(needed, "id", "left_semi"), "texts")
        checked = stored(_checked(chosen.select("a", "b").distinct(), texts, words, percent), "checked")
        linked = checked.filter("linked").select("a", "b")
        if not linked.isEmpty():
            # the groups so far stand for the links that made them
            labels = components(labels.toDF("a", "b").unionByName(linked))
        refused = checked.filter("NOT linked").select("a", "b")
        # where all proposals passed, everything that may link is connected
        open_groups = chosen.join(refused, ["a", "b"], "left_semi").select(*_GROUP).distinct()
        groups = stored(groups.join(open_groups, _GROUP, "left_semi"), "groups")
        sets = failed.select("node", F.explode("failed").alias("b")).union(refused)
        failed = stored(sets.groupBy("node").agg(F.collect_set("b").alias("failed")), "failed")
        # parts whose proposals failed get more of them each round
        quota = 16 * (quota or 1)
    found = rows.select("id", "size").join(labels.withColumnRenamed("node", "id"), "id", "left")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """One row of each group of ``docs``: that with the smallest id, a null id last.

    Rows are numbered for this, so those that share an id are told apart.
    """
    spark = docs.sparkSession
    rows = _numbered(docs)
    groups = find_groups(rows.select("number", "doc.text"), words, percent, "number").filter("component_id IS NOT NULL")
    # rows alone in their group stay, and only the others are looked at
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    path = fresh_dir(spark, "near-copies")
    groups.join(shared, "component_id").select("number", "component_id").write.parquet(path)
    near = spark.read.schema("number bigint, component_id bigint").parquet(path)
    named = near.join(rows.select("number", F.col(f"doc.`{id_col}`").alias("id")), "number")
    first = F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("first")
    stay = named.groupBy("component_id").agg(first).select("first.number")
    drop = near.join(stay, "number", "left_anti").select("number")
    return rows.join(drop, "number", "left_anti").select("doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """number, doc: each row of ``docs`` by the place where it is stored, the same in every reading."""
    spark = docs.sparkSession
    docs = stored_rows(docs)
    place = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), docs.metadataColumn("_metadata")["file_path"].alias("file"), docs.metadataColumn("_metadata")["row_index"].alias("row"))
    path = fresh_dir(spark, "files")
    # one row for each file
    place.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("n")).write.parquet(path)
    files = spark.read.schema("file string, n int").parquet(path)
    return place.join(files, "file").select((F.col("n").cast("long") * (1 << 36) + F.col("row")).alias("number"), "doc")
