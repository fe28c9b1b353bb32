"""Laws of the slot-count and single-market variants of the batch allocation."""

import os

from pyspark.sql import functions as F

from bidflow.plans import auctions
from bidflow.plans.context import AuctionData


def _keys(df):
    return {tuple(r) for r in df.select("policy", "qid", "rank", "advertiser_id", "balance", "impression_no", "charge").collect()}


def test_custom_slots_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    custom = auctions.allocate_custom_slots(spark, data_dir, {"greedy_first": 2, "balance_second": 0})
    assert custom.filter(F.col("policy") == "balance_second").count() == 0
    assert custom.filter((F.col("policy") == "greedy_first") & (F.col("rank") > 2)).count() == 0
    stored = auctions.allocate_custom_slots(spark, data_dir, {})
    assert _keys(stored) == _keys(AuctionData(spark, data_dir).full_ledger)


def test_single_market_range_spanning_the_market_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ctx = AuctionData(spark, data_dir)
    market = ctx.valid_q.groupBy("market").count().orderBy(F.desc("count"), "market").first()["market"]
    ranged = auctions.allocate_single_market_range(spark, data_dir, market=market, lo=0, hi=10**15)
    batch = ctx.full_ledger.filter(F.col("market") == market)
    assert ranged.count() > 0 and _keys(ranged) == _keys(batch)


def test_single_market_without_bounds_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ranged = auctions.allocate_single_market_range(spark, data_dir)
    batch = AuctionData(spark, data_dir).full_ledger.filter("market = 1")
    assert ranged.count() > 0 and _keys(ranged) == _keys(batch)
