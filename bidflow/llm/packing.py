"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; only their first piece may be
shorter than a sequence.  Best-fit decreasing then works on the histogram of
piece lengths: bins with equal free space form runs, and a whole run is filled
at once.  The plan has at most a few thousand rows for any corpus, because there
are only ``capacity`` lengths.  Pieces take their planned slots by rank within
their length.  Ranks come from (length, share) groups of bounded size, so that
no frequent length meets in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidflow.llm.batches import text_slices
from bidflow.session import fresh_dir, ship_code

#: Chunks of text whose ids a Python worker remembers.
REMEMBERED = 300_000
#: New chunks encoded as one text.
JOINED = 500
#: Pieces ranked together, on average; with their ids, which take a few kilobytes, fewer.
SHARE_ROWS, SHARE_ROWS_WITH_IDS = 50_000, 3_000


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit bytes, by the ``tokenizers`` library.

    The byte-level vocabulary never joins text across a space that stands before
    other text, so a text is encoded in chunks that start there.  The ids of frequent
    chunks are remembered.  New ones are encoded end to end, many at a time, and their
    ids cut where a token starts with a space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode_batch = tokenizer.encode_batch_fast  # without the places of tokens in the text
        vocabulary = tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a space
        self.known: dict[str, bytes] = {}  # by the chunk without its space

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word with a space before it; words neither are empty nor start with white space."""
        for lo in range(0, len(words), JOINED):
            (ids,) = self._ids([" " + " ".join(words[lo : lo + JOINED])])
            starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist()
            yield from (ids[i:j] for i, j in zip(starts, [*starts[1:], len(ids)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [x.split(" ") for x in texts]
        starts = self._ids([words.pop(0) for words in cut])
        new = set().union(*cut).difference(self.known)
        # a space before white space or the end belongs to the chunk before it
        joined = {w for w in new if not w or w[0].isspace()}
        new = list(new - joined)
        self.known.update(zip(new, self._word_ids(new), strict=True))
        out = []
        for text, words, start in zip(texts, cut, starts):
            if joined and not joined.isdisjoint(words):
                out.append(b"".join(self._ids(re.split(r"(?<=\S)(?= \S)", text))))
            else:
                out.append(start + b"".join(map(self.known.__getitem__, words)))
        if len(self.known) > REMEMBERED:
            for w in new:
                del self.known[w]
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _cut(tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end, step = _encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for part in text_slices(batches):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                ids += end
                stops = range((len(ids) - 1) % step + 1, len(ids) + 1, step)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - step)
                    body = ids[start:stop]
                    rows.append(row)
                    pieces.append((piece, start // 4, len(body) // 4, zlib.crc32(body), body if with_ids else None))
            columns = list(zip(*pieces))
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            arrays = [part.column("id").take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, rank, n, sequence, offset): the n pieces of this length
    from this rank on go to n sequences in a row, each at this offset.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: runs of sequences (first, n)
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                # enough new sequences to hold what is left
                room, n = capacity, -(-left // (capacity // length))
                free.setdefault(room, []).append((used, n))
                used += n
            first, n = free[room].pop()
            take = min(n, left)
            runs.append((length, rank, take, first, capacity - room))
            if take < n:
                free[room].append((first + take, n - take))
            free.setdefault(room - length, []).append((first, take))
            left, rank = left - take, rank + take
    return runs


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Pack the ``text`` of all documents, each followed by ``end_id``, into sequences.

    Returns for each piece: ``id_col``, piece (from 0), start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset; pieces fill a sequence from
    0 without gaps.  With ``with_ids`` also ids, the tokens as little-endian 32-bit
    numbers.  A null text is empty and takes one token; repeated rows are packed each.
    """
    spark = docs.sparkSession
    ship_code(spark)
    path = fresh_dir(spark, "pieces")
    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length int, ids_crc32 bigint, ids binary"
    texts.mapInArrow(_cut(tokenizer, capacity, end_id, with_ids), schema).write.parquet(path)
    pieces = spark.read.parquet(path)

    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(plan(histogram, capacity), "length int, first bigint, n bigint, sequence bigint, offset int")
    share_rows = SHARE_ROWS_WITH_IDS if with_ids else SHARE_ROWS
    shares = spark.createDataFrame([(k, n // share_rows + 1) for k, n in histogram.items()], "length int, shares bigint")
    dealt = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), "shares")).drop("shares")
    sizes = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "share", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece"))
    ranked = dealt.withColumn("rank", within - 1).join(starts, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    slot = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(runs), "length").filter((slot >= 0) & (slot < F.col("n")))
    columns = [F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32"]
    return placed.select(*columns, (F.col("sequence") + slot).alias("sequence_id"), F.col("offset").cast("long").alias("offset"), *["ids"] * with_ids)
