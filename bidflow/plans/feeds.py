"""Jobs that validate and summarise the feeds before any auction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.operators import allocation as A
from bidflow.operators import validation as V
from bidflow.plans.context import AuctionData
from bidflow.session import fresh_dir
from bidflow.sources.sinks import read_validated, write_parquet, write_validated


def _validated(spark: SparkSession, classified: DataFrame, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    write_validated(classified, out)
    return read_validated(classified, out)


def validate_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct advertiser row; write valid and rejected rows separately."""
    return _validated(spark, AuctionData(spark, data_dir).adv_status, "validate_advertisers")


def validate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct keyword-bid row, orphans included; write both outputs."""
    return _validated(spark, AuctionData(spark, data_dir).kw_status, "validate_keywords")


def validate_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct search-log row so each search is auctioned at most once."""
    return _validated(spark, AuctionData(spark, data_dir).q_status, "validate_search_queries")


def validate_carried_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check saved account state: unknown policies or accounts and impossible balances."""
    ctx = AuctionData(spark, data_dir)
    return V.validate_carried_state(ctx.feeds.carried_state, ctx.valid_adv, [p.name for p in ctx.policies])


def keyword_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser ids that keyword bids name but the advertiser feed lacks."""
    f = AuctionData(spark, data_dir).feeds
    return V.keyword_reference_check(f.keywords, f.advertisers)


def dedupe_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean search log: one row per qid, conflicting qids removed."""
    f = AuctionData(spark, data_dir).feeds
    out = fresh_dir(spark, "dedupe_search_queries")
    write_parquet(V.dedupe_search_queries(f.search_queries), out)
    return spark.read.parquet(out)


def query_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct qids, valid searches and valid searches with text per market."""
    ctx = AuctionData(spark, data_dir)
    raw = ctx.feeds.search_queries.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("qid").alias("distinct_qids")
    )
    has_text = F.col("query").isNotNull() & (F.col("query") != "")
    valid = ctx.valid_q.groupBy("market").agg(
        F.count(F.lit(1)).alias("valid_queries"), F.count(F.when(has_text, True)).alias("with_text")
    )
    d = raw.join(valid, "market", "left")
    zero = F.lit(0).cast("long")
    return d.select(
        "market",
        "rows",
        "distinct_qids",
        F.coalesce("valid_queries", zero).alias("valid_queries"),
        F.coalesce("with_text", zero).alias("with_text"),
    )


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid advertiser's account under every policy at full budget."""
    ctx = AuctionData(spark, data_dir)
    return A.initial_state(ctx.valid_adv, ctx.policies)


def select_queries_range(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Valid searches with lo <= qid <= hi (a part of the log, or one search when lo == hi).

    Without bounds, the range spans the log.
    """
    ctx = AuctionData(spark, data_dir)
    return V.select_queries_range(ctx.valid_q, *ctx.qid_range(lo, hi))


def rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected per feed and reason; fails when a feed has no valid row."""
    ctx = AuctionData(spark, data_dir)
    out = fresh_dir(spark, "rejects_summary")
    write_parquet(V.rejects_summary(ctx.adv_status, ctx.kw_status, ctx.q_status), out)
    summary = spark.read.parquet(out)
    V.require_valid_rows(summary.collect())  # a handful of (feed, status) rows
    return summary
