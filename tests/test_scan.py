"""Blocked running aggregates equal a plain window, whatever the block width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bidflow.operators.scan import blocked_running


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # key 1 is hot
        value = None if rnd.random() < 0.05 else rnd.randint(-5, 50)
        data.append((key, rnd.randint(0, 5000), i, value))
    return spark.createDataFrame(data, "k long, t long, i long, v long")


@pytest.mark.parametrize("agg", ["sum", "max"])
@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_blocked_equals_window(rows, agg, include_current, width):
    fn = {"sum": F.sum, "max": F.max}[agg]
    upper = Window.currentRow if include_current else -1
    w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, upper)
    plain = rows.withColumn("r", fn("v").over(w))
    if agg == "sum":
        plain = plain.withColumn("r", F.coalesce("r", F.lit(0)))
    got = blocked_running(rows, ["k"], F.floor(F.col("t") / width), [F.col("t"), F.col("i")], F.col("v"), agg, "r", include_current)
    assert sorted(map(tuple, got.select("i", "r").collect())) == sorted(map(tuple, plain.select("i", "r").collect()))


def test_a_join_on_the_key_does_not_gather_its_blocks(spark, rows):
    """Rows that a join has put together by key are dealt by block before they are sorted."""
    names = spark.range(40).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    joined = rows.join(names.hint("merge"), "k")
    d = blocked_running(joined, ["k"], F.floor(F.col("t") / 37), [F.col("t"), F.col("i")], F.col("v"), "sum", "r")
    plan = d._jdf.queryExecution().executedPlan().toString().splitlines()
    window = next(i for i, line in enumerate(plan) if "Window" in line and "_in_blk" in line)
    assert "_blk" in next(line for line in plan[window:] if "Exchange" in line)
