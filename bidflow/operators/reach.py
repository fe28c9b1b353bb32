"""How many different searches an advertiser's ads reached, for any range of days.

One summary per advertiser and day is stored: the number of impressions, and a sketch of
their search texts.  Sketches of several days merge into that of all their texts, so any
range is answered without the impression log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.functions.text import has_text
from bidflow.functions.time import utc_day

#: Sketches have 2^14 registers: a standard error of 0.8 %, so 5 % is six of them.
SKETCH_BITS = 14


def summarize_days(imps: DataFrame, valid_q: DataFrame) -> DataFrame:
    """day, advertiser_id, impressions, and a sketch of the texts that these were shown for.

    Impressions without a valid search that has text are left out.
    """
    texts = valid_q.filter(has_text(F.col("query"))).select("qid", "query")
    shown = imps.filter("served_at IS NOT NULL").select("qid", "advertiser_id", utc_day(F.col("served_at")).alias("day"))
    return shown.join(texts, "qid").groupBy("day", "advertiser_id").agg(F.count("*").alias("impressions"), F.hll_sketch_agg("query", F.lit(SKETCH_BITS)).alias("texts"))


def store_days(summaries: DataFrame, folder: str) -> None:
    """Write summaries into ``folder``, one part for each day.

    Days that ``summaries`` holds replace their earlier versions; the others stay as they are.
    """
    few_files = summaries.repartition("day", F.pmod(F.xxhash64("advertiser_id"), F.lit(8)))
    few_files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def trailing_ranges(served: DataFrame, days: int) -> DataFrame:
    """For each day from the first to the last of an impression log, the range of ``days`` days that ends with it."""
    log = served.agg(F.min("served_at").alias("first"), F.max("served_at").alias("last"))
    ends = log.select(F.explode(F.sequence(utc_day(F.col("first")), utc_day(F.col("last")))).alias("last_day"))
    return ends.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day")


def reach_by_days(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Impressions and estimated different texts of each advertiser in each range (first_day, last_day; both included)."""
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = summaries.join(days, "day").groupBy("advertiser_id", "first_day", "last_day")
    return merged.agg(F.sum("impressions").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("texts")).cast("double").alias("reach"))
