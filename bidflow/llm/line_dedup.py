"""Dropping lines that many documents share, with documents that come and go.

The index of a corpus has two parts.  Exact reference counts say how many
documents hold each line key.  Cuckoo filters, sharded by key, hold the keys
that reach ``min_docs`` documents.  Adding documents raises counts and inserts
the keys that become frequent; removing documents lowers counts and deletes
the keys that no longer are, so every update can be taken back.

A line's key is the line without ASCII white space at its ends, with A-Z
lower-cased.  Empty keys are never frequent.  Every row counts as one document,
also a repeated one.  A null text is one empty line.

To clean documents, each task looks its lines up in the filters.  Only lines
that may be frequent travel to the exact counts, which settle them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices
from bidflow.session import fresh_dir, ship_code

SHARDS = 64
#: Bytes of filters that a task may hold; beyond it the shards are looked up in several passes.
FILTER_BYTES = 64 << 20
_SLOTS = 4
_KICKS = 500
_SPREAD = 0x5BD1E995


def _fingerprints(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both buckets of 64-bit keys; one bucket follows from the other."""
    prints = (keys >> np.uint64(48)).astype(np.int64) | 1
    first = (keys & np.uint64(buckets - 1)).astype(np.int64)
    return prints, first, first ^ (prints * _SPREAD & (buckets - 1))


class CuckooFilter:
    """A set of 64-bit keys with deletion: no false negatives, few false positives.

    Fingerprints that find no slot go to an overflow list, so inserting never fails.
    """

    def __init__(self, capacity: int = 1024, state: bytes | None = None):
        if state is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / _SLOTS / 0.8))))
            self.table, self.overflow = np.zeros((buckets, _SLOTS), np.uint16), []
        else:
            buckets = int.from_bytes(state[:8], "little")
            self.table = np.frombuffer(state, np.uint16, buckets * _SLOTS, 8).reshape(buckets, _SLOTS).copy()
            self.overflow = [tuple(x) for x in np.frombuffer(state, np.int64, -1, 8 + 2 * buckets * _SLOTS).reshape(-1, 2).tolist()]

    def to_bytes(self) -> bytes:
        return len(self.table).to_bytes(8, "little") + self.table.tobytes() + np.array(self.overflow, np.int64).tobytes()

    def insert(self, keys: np.ndarray) -> None:
        mask, table = len(self.table) - 1, self.table
        for mark, one, two in zip(*(x.tolist() for x in _fingerprints(keys, len(table)))):
            at = one if (table[one] == 0).any() else two
            for turn in range(_KICKS):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    break
                slot = turn % _SLOTS
                mark, table[at, slot] = int(table[at, slot]), mark
                at ^= mark * _SPREAD & mask
            else:
                self.overflow.append((mark, min(at, at ^ (mark * _SPREAD & mask))))

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, one, two in zip(*(x.tolist() for x in _fingerprints(keys, len(self.table)))):
            if (mark, min(one, two)) in self.overflow:
                self.overflow.remove((mark, min(one, two)))
                continue
            for at in (one, two):
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, one, two = _fingerprints(keys, len(self.table))
        found = (self.table[one] == marks[:, None]).any(1) | (self.table[two] == marks[:, None]).any(1)
        if self.overflow:
            spilled = set(self.overflow)
            found |= np.fromiter(((m, a) in spilled for m, a in zip(marks.tolist(), np.minimum(one, two).tolist())), bool, len(marks))
        return found


def _line_keys(texts: pa.Array) -> tuple[np.ndarray, list[bytes | None]]:
    """Each line's row and the 16-byte digest of its key, None where the key is empty."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).to_pylist()
    digests = [hashlib.blake2b(k.encode(), digest_size=16).digest() if k else None for k in keys]
    return pc.list_parent_indices(lines).to_numpy(), digests


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows, digests = _line_keys(part.column("text"))
        held = {(r, k) for r, k in zip(rows.tolist(), digests) if k}
        yield pa.RecordBatch.from_arrays([pa.array([k for _, k in held], pa.binary())], ["key"])


def _shard(key: str, shards: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)


def _updated_filter(changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after its keys that became frequent or stopped being so."""
    shard = int((changes if len(changes) else held)["shard"].iloc[0])
    new = changes[changes["frequent"]]["key"].tolist() if len(changes) else []
    gone = changes[~changes["frequent"]]["key"].tolist() if len(changes) else []
    kept = CuckooFilter(state=bytes(held["cells"].iloc[0])) if len(held) else CuckooFilter(2 * len(new))
    kept.delete(_short(gone))
    kept.insert(_short(new))
    return pd.DataFrame({"shard": [shard], "cells": [kept.to_bytes()]})


@dataclass(frozen=True)
class LineIndex:
    """Reference counts and filters of a corpus, kept as Parquet under ``path``."""

    spark: SparkSession
    path: str
    min_docs: int
    shards: int = SHARDS

    @property
    def counts(self) -> DataFrame:
        """key binary, n_docs long: in how many documents each line occurs."""
        return self.spark.read.parquet(f"{self.path}/counts").select("key", "n_docs")

    @property
    def filters(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/filters")

    def add(self, docs: DataFrame) -> LineIndex:
        """The index after ``docs`` (a ``text`` column) joined the corpus; this one stays as it is."""
        return self._updated(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index after ``docs``, which were added before, left the corpus."""
        return self._updated(docs, -1)

    def _updated(self, docs: DataFrame, sign: int) -> LineIndex:
        return _write_index(self.spark, docs, sign, self.min_docs, self.shards, self)


def build_index(spark: SparkSession, docs: DataFrame, min_docs: int = 10, shards: int = SHARDS) -> LineIndex:
    """Index the lines of a corpus, given by its ``text`` column."""
    return _write_index(spark, docs, 1, min_docs, shards, None)


def _write_index(spark: SparkSession, docs: DataFrame, sign: int, min_docs: int, shards: int, old: LineIndex | None) -> LineIndex:
    ship_code(spark)
    new = LineIndex(spark, fresh_dir(spark, "line-index"), min_docs, shards)
    change = docs.select(F.col("text").cast("string")).mapInArrow(_distinct_keys, "key binary").groupBy("key").agg((sign * F.count("*")).alias("change"))
    if old is None:
        counts = change.select("key", F.lit(0).cast("long").alias("before"), F.col("change").alias("n_docs"))
    else:
        both = old.counts.select("key", F.col("n_docs").alias("before"), F.lit(0).cast("long").alias("change"))
        counts = (
            both.unionByName(change.select("key", F.lit(0).cast("long").alias("before"), "change"))
            .groupBy("key")
            .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("n_docs"))
        )
    counts.filter("n_docs > 0 OR before > 0").write.parquet(f"{new.path}/counts")
    crossed = (
        spark.read.parquet(f"{new.path}/counts")
        .filter((F.col("before") >= min_docs) != (F.col("n_docs") >= min_docs))
        .select(_shard("key", shards).alias("shard"), "key", (F.col("n_docs") >= min_docs).alias("frequent"))
    )
    held = old.filters if old else spark.createDataFrame([], "shard int, cells binary")
    crossed.groupBy("shard").cogroup(held.groupBy("shard")).applyInPandas(_updated_filter, "shard int, cells binary").write.parquet(f"{new.path}/filters")
    return new


def _lookup(filters: dict[int, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over documents that gives the lines whose key may be in one of the filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [CuckooFilter(state=x) for x in filters.values()]
        for part in text_slices(batches):
            rows, digests = _line_keys(part.column("text"))
            firsts = np.searchsorted(rows, np.arange(part.num_rows))
            full = np.array([i for i, k in enumerate(digests) if k], np.int64)
            short = _short([digests[i] for i in full])
            hits = np.zeros(len(full), bool)
            for table in tables:
                hits |= table.contains(short)
            at = full[hits]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id").take(pa.array(rows[at])), pa.array((at - firsts[rows[at]]).astype(np.int32)), pa.array([digests[i] for i in at], pa.binary())],
                ["row_id", "line", "key"],
            )

    return run


def _frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """row_id, lines array<int>: the frequent lines (from 0) of the documents that have any."""
    sizes = index.filters.select("shard", F.length("cells").alias("bytes")).orderBy("shard").collect()
    passes, room = [[]], FILTER_BYTES
    for shard, size in sizes:
        if passes[-1] and size > room:
            passes.append([])
            room = FILTER_BYTES
        passes[-1].append(shard)
        room -= size
    found = None
    for shards in passes:
        cells = {r.shard: bytes(r.cells) for r in index.filters.filter(F.col("shard").isin(shards)).collect()}
        part = docs.mapInArrow(_lookup(cells), "row_id binary, line int, key binary")
        found = part if found is None else found.unionByName(part)
    frequent = index.counts.filter(F.col("n_docs") >= index.min_docs).select("key")
    return found.join(frequent, "key").groupBy("row_id").agg(F.collect_set("line").alias("lines"))


def drop_frequent_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id") -> DataFrame:
    """Every document without the lines that ``index`` finds in ``min_docs`` documents or more.

    Returns ``id_col``, text (the other lines joined by a line feed, empty if none),
    n_lines and n_dropped (long), one row for each row of ``docs``.
    """
    ship_code(index.spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # a row is known by its id and text: repeated rows have the same frequent lines
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("row_id", F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")), "text"))))
    lines = F.split("text", "\n", -1)
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    kept = F.when(F.size(gone) == 0, F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone, i)), "\n"))
    return rows.join(_frequent_lines(rows.select("row_id", "text"), index), "row_id", "left").select(
        F.col("id").alias(id_col), kept.alias("text"), F.size(lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped")
    )
