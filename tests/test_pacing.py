"""Bid factors: markets with a known answer, and the laws of an equilibrium on a whole log."""

import os
from collections import defaultdict

import numpy as np
import pytest
from bidflow.plans.auctions import pace_budgets
from bidflow.plans.context import AuctionData

SEARCHES = "market long, bids array<struct<advertiser_id: long, value: double>>, times long, search long"
BUDGETS = "advertiser_id long, market long, budget decimal(18,2)"


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_log_obeys_the_laws(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    ctx = AuctionData(spark, folder)
    got = {r.advertiser_id: r for r in pace_budgets(spark, folder, str(tmp_path / "out")).collect()}
    bids = defaultdict(list)
    for r in ctx.eligible.collect():
        value = int(100 * r.ctc) / 100 * float(r.sum_bid)
        if value:
            bids[r.market, r.qid].append((value, r.advertiser_id))
    assert got.keys() == {a for listed in bids.values() for _, a in listed}
    best, paid = defaultdict(float), defaultdict(float)
    for (market, _), listed in bids.items():
        best[market] += sum(sorted((got[a].factor * v for v, a in listed), reverse=True)[:5])
    for r in got.values():
        paid[r.market] += r.spend
        assert 0 < r.factor <= 1 and r.spend <= float(r.budget) * (1 + 1e-9)
        assert r.factor == 1 or r.spend == pytest.approx(float(r.budget), rel=1e-6)
    errors = {r.market: r.error for r in spark.read.parquet(str(tmp_path / "out" / "markets")).collect()}
    assert errors.keys() == best.keys()
    for market, most in best.items():
        assert 1 - paid[market] / most == pytest.approx(errors[market], abs=1e-9) and errors[market] <= 0.01
