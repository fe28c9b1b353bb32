"""Connected components of a graph that lives in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.session import fresh_dir


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's larger (or, one way, smaller) neighbours to the least node among them and itself."""
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = seen.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    tied = seen.join(least, "a")
    if both_ways:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select("b", "least").union(least.select("a", "least")).toDF("a", "b").filter("a > b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is tied to one other node that is tied to none itself."""
    ties = edges.union(edges.select("b", "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return ties.filter("low < high").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node, component (its least node) of every node of ``edges`` (a, b bigint) but the least ones.

    Alternates between tying nodes to the least of all and of the smaller neighbours,
    until the edges are stars.  Each round is written to the shared folder.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    while True:
        path = fresh_dir(spark, "edges")
        edges.write.parquet(path)
        edges = spark.read.schema("a bigint, b bigint").parquet(path)
        if _are_stars(edges):
            return edges.toDF("node", "component")
        edges = _toward_least(_toward_least(edges, True).distinct(), False).distinct()
