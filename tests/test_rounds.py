"""Sharing one market among tasks gives the ledger of the ordered pass."""

import os

import pytest
from pyspark.sql import functions as F

from bidflow.operators import allocation as A
from bidflow.plans import auctions
from bidflow.plans.context import AuctionData


def _rows(ledger):
    return sorted(tuple(r) for r in ledger.collect())


@pytest.fixture(scope="module")
def one_market(spark, data_root, tmp_path_factory):
    """The feeds of the small tables as a single market, without a market column."""
    folder = str(tmp_path_factory.mktemp("one-market"))
    for name in ("advertisers", "keywords", "search_queries", "policy_settings"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).drop("market").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def ordered(spark, one_market):
    ctx = AuctionData(spark, one_market, market=7)
    return _rows(A.allocate(ctx.candidates, ctx.policies))


def test_one_market_in_slices(spark, one_market, ordered, tmp_path):
    out, slices = str(tmp_path / "run"), 9
    ledger = auctions.run_shared(spark, one_market, out, slices=slices, market=7)
    assert len(ordered) > 1000 and _rows(ledger) == ordered
    report = spark.read.parquet(f"{out}/rounds")
    ran = report.agg(F.max("slice"), F.max("rounds"), F.count_distinct("market")).first()
    assert ran[0] == slices - 1 and 1 <= ran[1] <= slices and ran[2] == 1


def test_blocks_of_slices(spark, one_market, ordered, tmp_path):
    last = AuctionData(spark, one_market).qid_range(None, None)[1]
    out = str(tmp_path / "run")
    assert _rows(auctions.run_shared(spark, one_market, out, qid_block=last // 2 + 1, slices=2, market=7)) == ordered
    assert spark.read.parquet(f"{out}/rounds").select("block").distinct().count() == 2
