"""Hours in which a word was searched unusually often.

An automaton with two states, calm and bursting, explains a word's hourly counts.  In
each state a search holds the word with a fixed chance, twice as high when bursting, and
it costs something to start a burst.  The cheapest sequence of states tells the bursts.

An hour without the word never favours a burst.  So only hours with the word are looked
at, and running totals of a market's searches give the cost of the hours between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions import text as TX
from bidflow.functions.time import utc_hour

# costs this close count as equal: they differ by rounding only
_EQUAL = 1e-9
_HOUR_MICROS = 3_600_000_000
_RUN = "struct<first:bigint,last:bigint,searches:bigint,queries:bigint,weight:double>"
_PATH = f"struct<gain:double,hours:bigint,runs:array<{_RUN}>,run:{_RUN}>"


def _better(a: Column, b: Column) -> Column:
    """The path that saves more, or the one with fewer bursting hours."""
    closer = F.when(a["hours"] <= b["hours"], a).otherwise(b)
    return F.when(a["gain"] > b["gain"] + _EQUAL, a).when(b["gain"] > a["gain"] + _EQUAL, b).otherwise(closer)


def _path(gain: Column, hours: Column, runs: Column, run: Column) -> Column:
    return F.struct(gain.alias("gain"), hours.alias("hours"), runs.alias("runs"), run.alias("run")).cast(_PATH)


def _run(first: Column, last: Column, searches: Column, queries: Column, weight: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"), searches.alias("searches"), queries.alias("queries"), weight.alias("weight")).cast(_RUN)


def _bursts(hours: Column, hit: Column, miss: Column, start: Column) -> Column:
    """The runs of bursting hours on the cheapest path.

    ``hours`` holds hour, r (searches with the word), d (all) and before (all searches of
    earlier hours).  Bursting saves ``hit`` for each search with the word, costs ``miss``
    for each one without it, and ``start`` once a run.
    """

    def missed(searches: Column) -> Column:
        return F.when(searches == 0, 0.0).otherwise(searches * miss)  # miss can be infinite

    def step(state: Column, x: Column) -> Column:
        best, opened = state["best"], state["opened"]
        gain = x["r"] * hit - missed(x["d"] - x["r"])
        run, idle = opened["run"], missed(x["before"] - state["after"])
        longer = _run(run["first"], x["hour"], run["searches"] + x["r"], run["queries"] + x["before"] + x["d"] - state["after"], run["weight"] - idle + gain)
        stay = _path(opened["gain"] - idle + gain, opened["hours"] + x["hour"] - run["last"], opened["runs"], longer)
        enter = _path(best["gain"] - start + gain, best["hours"] + 1, best["runs"], _run(x["hour"], x["hour"], x["r"], x["d"], gain))
        now = F.when(run.isNull(), enter).otherwise(_better(stay, enter))
        return F.struct(best.alias("best"), now.alias("opened"), (x["before"] + x["d"]).alias("after"))

    def close(state: Column) -> Column:
        """Going calm costs nothing, so the open run may end here."""
        opened = state["opened"]
        ended = _path(opened["gain"], opened["hours"], F.concat(opened["runs"], F.array(opened["run"])), F.lit(None))
        return F.struct(_better(state["best"], ended).alias("best"), opened.alias("opened"), state["after"].alias("after"))

    def bound(x: Column, use) -> Column:
        """``use(x)`` with x computed once."""
        return F.transform(F.array(x), use)[0]

    nothing = _path(F.lit(0.0), F.lit(0), F.array(), F.lit(None))
    begin = F.struct(nothing.alias("best"), nothing.alias("opened"), F.lit(0).cast("long").alias("after"))
    return F.aggregate(hours, begin, lambda state, x: bound(step(state, x), close), lambda state: state["best"]["runs"])


def search_word_bursts(valid_q: DataFrame) -> DataFrame:
    """Each unbroken run of hours in which a market searched a word far more than usual.

    Counts are combined before they are shuffled, so a word's rows are at most the hours
    of the log, however often it is searched.
    """
    timed = valid_q.filter("ts IS NOT NULL").withColumn("hour", (F.unix_micros(utc_hour(F.col("ts"))) / _HOUR_MICROS).cast("long"))
    earlier = Window.partitionBy("market").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = timed.groupBy("market", "hour").agg(F.count("*").alias("d"))
    hourly = hourly.withColumn("before", F.coalesce(F.sum("d").over(earlier), F.lit(0)))
    markets = hourly.groupBy("market").agg(F.sum("d").alias("all"), (F.max("hour") - F.min("hour") + 1).alias("n"))

    words = timed.filter(TX.has_text(F.col("query"))).select("market", "hour", F.explode(F.array_distinct(TX.pieces(F.col("query")))).alias("token"))
    counts = words.filter("token != ''").groupBy("market", "token", "hour").agg(F.count("*").alias("r"))
    series = counts.join(hourly, ["market", "hour"]).groupBy("market", "token").agg(
        F.sum("r").alias("with_word"), F.sort_array(F.collect_list(F.struct("hour", "r", "d", "before"))).alias("hours")
    )
    series = series.join(markets, "market")
    share, without = F.col("with_word") / F.col("all"), F.col("all") - F.col("with_word")
    hit = F.log(F.least(F.lit(2.0), 1 / share))
    miss = F.when(2 * F.col("with_word") < F.col("all"), F.log(without / (without - F.col("with_word")))).otherwise(float("inf"))
    start = F.log(F.col("n").cast("double"))
    # a word can't save more than ``hit`` for each search, so rare words have no burst
    able = series.select("market", "token", "hours", share.alias("share"), hit.alias("hit"), miss.alias("miss"), start.alias("start"), "with_word")
    able = able.filter(F.col("with_word") * F.col("hit") > F.col("start") - _EQUAL)
    runs = able.select("market", "token", "share", F.explode(_bursts(F.col("hours"), F.col("hit"), F.col("miss"), F.col("start"))).alias("run"))
    hour = {end: F.timestamp_micros(F.col(f"run.{end}") * _HOUR_MICROS).alias(f"{end}_hour") for end in ("first", "last")}
    return runs.select("market", "token", hour["first"], hour["last"], "run.searches", (F.col("share") * F.col("run.queries")).alias("expected"), "run.weight")
