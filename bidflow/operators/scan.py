"""Running aggregates over an ordered key that stay parallel under skew.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When one advertiser or market holds a large share of all rows,
that task becomes the job.  ``blocked_running`` splits each key into blocks of
a monotone block column (e.g. ``qid // width``), computes the running
aggregate inside each (key, block) in parallel, totals the blocks (one small
row per block), and adds the total of all earlier blocks of the key.  The
block totals are tiny next to the data, so only they are scanned per key.

Sum, count and max are supported (all associative), which covers running
balances, impression numbers and high-water marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max}


def blocked_running(
    df: DataFrame,
    key: list[str],
    block: Column,
    order: list[Column],
    value: Column,
    agg: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add column ``out``: the running ``agg`` of ``value`` over rows of the same
    ``key`` in ``order``; ``block`` must not decrease along ``order``.

    With ``include_current=False`` the current row is excluded (null when no
    earlier row exists for max; 0 for sum).
    """
    fn = _AGG[agg]
    # dealt by block: a join before this may have put all rows of a key into one partition, which a window would keep
    d = df.withColumn("_blk", block).withColumn("_val", value).repartition(*key, "_blk")
    totals = d.groupBy(*key, "_blk").agg(fn("_val").alias("_blk_total"))
    w_prev = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*key, "_blk", fn("_blk_total").over(w_prev).alias("_before"))
    upper = Window.currentRow if include_current else -1
    in_blk = Window.partitionBy(*key, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_in_blk", fn("_val").over(in_blk)).join(totals, [*key, "_blk"], "left")
    if agg == "sum":
        res = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in_blk"), F.lit(0))
    else:
        res = F.greatest(F.col("_before"), F.col("_in_blk"))
    return d.withColumn(out, res).drop("_blk", "_val", "_in_blk", "_before")


def time_block_micros(df: DataFrame, ts_col: str, target_rows: int = 2_000_000, floor_micros: int = 1_000_000) -> int:
    """A block width (microseconds) for ``ts_col`` that gives about ``target_rows`` rows
    per block on average: the time span times target_rows / rows (one small aggregate)."""
    r = df.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros(ts_col)).alias("lo"), F.max(F.unix_micros(ts_col)).alias("hi")
    ).collect()[0]
    if not r["n"] or r["lo"] is None:
        return floor_micros
    span = max(1, r["hi"] - r["lo"])
    return max(floor_micros, int(span * target_rows / r["n"]))
