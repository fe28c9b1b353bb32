"""Approximate nearest neighbours by permutations of pivots.

Vectors are dealt into blocks, and each block is an index of its own.  Pivots are
a sample of the block's vectors.  A vector is represented by its nearest pivots in
order, and posted with their positions in the inverted files of these pivots.  A
query ranks the block by footrule distance between the orders of pivots, read from
the files of its own nearest pivots.  The nearest share of the block is ranked
again by exact cosine.

Every query meets every block, so a vector can only be missed inside a block, and
recall doesn't fall as the table grows.  Blocks have bounded sizes on both sides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidflow.session import ship_code

BLOCK, QUERY_BLOCK = 8192, 2048
#: Pivots of a block; how many of them represent a vector.
PIVOTS, NEAREST = 256, 96
#: Part of a block that is ranked exactly, and the least number.
SHARE, LEAST = 0.1, 256


class PermutationIndex:
    """Unit vectors with the inverted files of their pivots."""

    def __init__(self, unit: np.ndarray, pivots: int = PIVOTS, nearest: int = NEAREST):
        sample = np.unique(unit[np.linspace(0, len(unit) - 1, min(len(unit), 2 * pivots)).astype(int)], axis=0)
        self.pivots = sample[np.linspace(0, len(sample) - 1, min(len(sample), pivots)).astype(int)]
        self.nearest, self.size = min(nearest, len(self.pivots)), len(unit)
        order = self.order(unit)
        # postings by pivot: vectors, and the pivot's position in their order
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.vectors, self.positions = np.divmod(by_pivot, self.nearest)
        self.edges = np.searchsorted(order.ravel()[by_pivot], np.arange(len(self.pivots) + 1))

    def order(self, unit: np.ndarray) -> np.ndarray:
        return np.argsort(-(unit @ self.pivots.T), axis=1, kind="stable")[:, : self.nearest]

    def candidates(self, order: np.ndarray, n: int) -> np.ndarray:
        """The n vectors with the smallest footrule distance to a query's order of pivots, ties in vector order."""
        if n >= self.size:
            return np.arange(self.size)
        # a pivot that only one of the two orders has lies at position ``nearest`` in the other
        saved = np.zeros(self.size, np.int64)
        for position, pivot in enumerate(order):
            files = slice(self.edges[pivot], self.edges[pivot + 1])
            there = self.positions[files]
            saved[self.vectors[files]] += 2 * self.nearest - position - there - np.abs(there - position)
        return np.sort(np.argpartition(-saved * self.size + np.arange(self.size), n)[:n])


def _scaled(rows: pd.Series) -> np.ndarray:
    """Vectors divided by powers of two, which is exact, so that no square overflows or vanishes."""
    matrix = np.stack(rows.to_list()).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1))[1][:, None])


def _search_block(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("id")
        ids, rows = vectors["id"].to_numpy(), _scaled(vectors["vector"])
        norms = np.sqrt((rows * rows).sum(1))
        asked, wanted = queries["id"].to_numpy(), _scaled(queries["vector"])
        lengths = np.sqrt((wanted * wanted).sum(1))
        index = PermutationIndex(rows / norms[:, None])
        n, found = max(LEAST, int(len(ids) * SHARE)), []
        for query, row, length, order in zip(asked, wanted, lengths, index.order(wanted / lengths[:, None])):
            near = index.candidates(order, n)
            near = near[ids[near] != query]
            # products row by row: equal vectors get equal scores
            scores = np.einsum("ij,j->i", rows[near], row) / (norms[near] * length)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors by cosine of every vector for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    Vectors that are null, zero, or hold nulls or non-finite numbers take no part, and
    only vectors of equal dimension are compared.  Of rows with the same id, the one
    with the greatest vector counts.
    """
    ship_code(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(sound & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.groupBy("id").agg(F.max(F.struct("vector", "asks")).alias("row")).select("id", "row.*", F.size("row.vector").alias("dimension"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = total // BLOCK + 1, asking // QUERY_BLOCK + 1

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one block of its side, copied for every block of the other."""
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.expr(f"sequence(0L, {m - 1}L)")))

    keys = ["dimension", "block", "query_block"]
    there = dealt(rows, "block", blocks, "query_block", query_blocks).select(*keys, "id", "vector")
    queries = dealt(rows.filter("asks"), "query_block", query_blocks, "block", blocks).select(*keys, "id", "vector")
    found = there.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
