"""Grouping spelling variants of words.

Words that one inserted, deleted or replaced code point turns into each other have
similar letter counts: as vectors, these lie at a squared distance of at most two.
A matrix product (Gram matrix) of two blocks of count vectors gives all distances
between them.  Pairs within the bound are then compared letter by letter.

A block holds words with the same number of letters of each letter class, and so of
one length.  One edit changes these numbers in a few known ways, so a block only
meets itself and those neighbours.  A larger vocabulary gets more classes, which
keeps blocks small.  Blocks above ``TILE`` words are split, and every part meets all
neighbours, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.session import fresh_dir, ship_code

#: Words on the one side of a Gram matrix, on average at most, and on the other side.
TILE, OTHERS = 1024, 4096
#: Letter counts are kept for this many groups of code points.
COUNTS = 64
_MODULUS = 2**31 - 1
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))


def _weights(classes: int) -> list[int]:
    """What one more letter of each class adds to a block's key; no two edits add the same."""
    return [pow(1009, i, _MODULUS) for i in range(classes)]


def _class_sizes(word: Column, classes: int) -> list[Column]:
    """How many code points of ``word`` belong to each class; the first has all other characters."""
    sizes = []
    for k in range(1, classes):
        rest = F.translate(word, _LETTERS[k::classes], "")
        sizes.append(F.length(word) - F.length(rest))
    return [F.length(word) - sum(sizes, F.lit(0)), *sizes]


def _neighbours(classes: int) -> list[int]:
    """Key differences from a block to itself and to half of its neighbours.

    A replacement moves a letter from one class to another, and an insertion adds one.
    The other half are the same pairs of blocks, seen from the other side.
    """
    w = _weights(classes)
    return [0, *w, *(w[i] - w[j] for i in range(classes) for j in range(i))]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points (zero after the end, one column at least) and letter counts of each word."""
    lengths = np.array([len(w) for w in words])
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.zeros((len(words), int(lengths.max()) + 1), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = flat
    group = np.where(flat < 128, flat & 31, 32 + (flat & 31)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * COUNTS + group, minlength=len(words) * COUNTS)
    # single precision is exact for squares of up to 4,000 letters
    return codes, counts.reshape(-1, COUNTS).astype(np.float32 if lengths.max() < 4000 else np.float64)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two code point arrays of one width differ by exactly one edit."""
    longer = np.count_nonzero(a, 1) - np.count_nonzero(b, 1)
    a, b = np.where((longer < 0)[:, None], b, a), np.where((longer < 0)[:, None], a, b)
    differ = a != b
    after = np.arange(a.shape[1]) > np.argmax(differ, 1)[:, None]
    replaced = (longer == 0) & differ.any(1) & ~(differ & after).any(1)
    inserted = (np.abs(longer) == 1) & ~((a[:, 1:] != b[:, :-1]) & after[:, 1:]).any(1)
    # the inserted letter itself stands where the rows first differ
    return replaced | inserted


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all words of the two lists that are one edit apart."""
    codes, counts = _letters(left + right)
    a, b = counts[: len(left)], counts[len(left) :]
    squares = (counts * counts).sum(1)
    gram = a @ b.T
    gram *= -2
    gram += squares[: len(left), None]
    gram += squares[None, len(left) :]
    i, j = np.nonzero(gram <= 2)
    near = [one_edit_apart(codes[i[k : k + 65536]], codes[len(left) + j[k : k + 65536]]) for k in range(0, len(i), 65536)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, part and delta, a block's own words (no delta) come before those they meet."""
    at, own = None, ([], [])
    met: tuple[list, list, list] = ([], [], [])

    def flush() -> Iterator[pa.RecordBatch]:
        if own[0] and met[0]:
            i, j = near_pairs(own[0], met[0])
            # within one block every pair is met twice
            pairs = [(x, y) for x, y in zip(i.tolist(), j.tolist()) if not met[2][y] or own[0][x] < met[0][y]]
            found = [(own[0][x], met[0][y], met[1][y]) for x, y in pairs] + [(met[0][y], own[0][x], own[1][x]) for x, y in pairs]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])
        for column in met:
            column.clear()

    for batch in batches:
        keys, parts, deltas = (batch.column(c).to_pylist() for c in ("key", "part", "delta"))
        all_names, all_ns = (column.to_pylist() for column in batch.column("words").flatten().flatten())
        ends = np.cumsum(pc.list_value_length(batch.column("words"))).tolist()
        for key, part, delta, start, end in zip(keys, parts, deltas, [0, *ends], ends):
            if at != (key, part):
                yield from flush()
                at, own = (key, part), ([], [])
            names, ns = all_names[start:end], all_ns[start:end]
            if delta is None:
                own[0].extend(names)
                own[1].extend(ns)
                continue
            for start in range(0, len(names), OTHERS):
                met[0].extend(names[start : start + OTHERS])
                met[1].extend(ns[start : start + OTHERS])
                met[2].extend([delta == 0] * (len(met[0]) - len(met[2])))
                if len(met[0]) >= OTHERS:
                    yield from flush()
    yield from flush()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word, n) that are one edit apart, from both sides: word, near, near_n."""
    spark = words.sparkSession
    ship_code(spark)
    classes = max(4, words.count().bit_length() // 2 - 2)
    key = sum((F.pmod(size.cast("long"), F.lit(_MODULUS)) * w % _MODULUS for size, w in zip(_class_sizes(F.col("word"), classes), _weights(classes))), F.lit(0))
    keyed = words.select("word", "n", F.pmod(key, F.lit(_MODULUS)).alias("key"))
    # only blocks above the size of a tile: at most one row for TILE words
    parts = keyed.groupBy("key").count().filter(F.col("count") > TILE).select("key", (F.col("count") / TILE + 1).cast("int").alias("parts"))
    path = fresh_dir(spark, "split-blocks")
    parts.write.parquet(path)
    parts = spark.read.schema("key bigint, parts int").parquet(path)
    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    blocks = keyed.join(parts, "key", "left").groupBy("key", part.alias("part")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    path = fresh_dir(spark, "word-blocks")
    blocks.write.parquet(path)
    blocks = spark.read.parquet(path)

    deltas = F.explode(F.array(*[F.lit(d).cast("long") for d in _neighbours(classes)])).alias("delta")
    met = blocks.select("key", deltas, "words").withColumn("key", F.pmod(F.col("key") + F.col("delta"), F.lit(_MODULUS)))
    met = met.join(parts, "key", "left").select("key", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "delta", "words")
    rows = blocks.select("key", "part", F.lit(None).cast("long").alias("delta"), "words").unionByName(met)
    rows = rows.repartition("key", "part").sortWithinPartitions("key", "part", F.col("delta").asc_nulls_first())
    return rows.mapInArrow(_compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end.  Each round doubles the steps, and frequencies bound their number."""
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = fresh_dir(spark, "word-roots")
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        roots = spark.read.parquet(path)
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_variants(tokens: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``tokens``, one row per occurrence in column ``word``, by their usual spelling.

    Words are the distinct values of at least ``min_length`` code points that occur at
    least ``min_count`` times.  Returns for each: word, form, root, n (occurrences),
    n_near (words one edit away) and form_n.  The form is the most frequent of the near
    words, the smallest in code point order among equals, if it occurs at least ``ratio``
    times as often as the word (above 1, so that no circle arises); otherwise form and
    form_n are null.  The root is the last form in the chain, or the word itself.
    Null words are left out; case and accents count.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark = tokens.sparkSession
    words = tokens.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    path = fresh_dir(spark, "words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    path = fresh_dir(spark, "word-forms")
    formed.write.parquet(path)
    formed = spark.read.parquet(path)
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
