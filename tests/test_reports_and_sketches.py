"""Jobs without a SQL statement of their result, against brute-force versions."""

import math
import os
from collections import defaultdict

import pytest

import model
from bidflow.operators import opening as O
from bidflow.plans import auctions
from bidflow.plans.context import AuctionData


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return AuctionData(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def ledger(ctx):
    return ctx.full_ledger.collect()


def test_opening_top_k_matches_model_ranking(ctx):
    cands = [r.asDict() for r in ctx.candidates.collect()]
    by_q = defaultdict(list)
    for c in cands:
        if c["sum_bid"] <= c["budget"]:
            by_q[c["qid"]].append(c)
    want = set()
    for qid, cs in by_q.items():
        for ranking in ("greedy", "balance", "generalized"):
            scored = sorted(cs, key=lambda c: c["advertiser_id"])
            keyed = [(model._score(ranking, c, c["budget"]), c["advertiser_id"]) for c in scored]
            order = sorted(keyed, key=lambda t: (-t[0], t[1]))
            for rank, (_, aid) in enumerate(order[:5], 1):
                want.add((ranking, qid, rank, aid))
    got = {(r["ranking"], r["qid"], r["rank"], r["advertiser_id"]) for r in O.opening_top_k(ctx.candidates, 5).collect()}
    assert got == want


def test_closing_state_laws(ctx, ledger):
    from bidflow.operators import allocation as A

    closing = {(r["policy"], r["advertiser_id"]): r for r in A.closing_state(ctx.full_ledger, ctx.valid_adv, ctx.policies).collect()}
    last = {}
    for r in sorted(ledger, key=lambda r: r["qid"]):
        last[(r["policy"], r["advertiser_id"])] = r
    for key, c in closing.items():
        assert 0 <= c["balance"] <= c["budget"]
        if key in last:
            assert c["balance"] == last[key]["balance"] and c["last_qid"] == last[key]["qid"]
            assert c["impressions"] == last[key]["impression_no"]
        else:
            assert c["balance"] == c["budget"] and c["impressions"] == 0 and c["last_qid"] is None


def test_resumed_runs_chain_and_can_run_again(spark, ctx, tmp_path):
    folder, carried = ctx.feeds.data_dir, {(r["policy"], r["advertiser_id"]): r for r in ctx.feeds.carried_state.collect()}
    start, one, two = ctx.valid_q.approxQuantile("qid", [0.1, 0.4, 0.7], 0.01)
    bounds = [(int(start), int(one)), (int(one), int(two)), (int(two), None)]

    def saved(name, after):
        rows = spark.read.parquet(f"{tmp_path}/{name}/v={after:09d}").collect()
        return {(r["policy"], r["advertiser_id"]): (r["balance"], r["impressions"]) for r in rows}

    def ledger(name):
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").drop("after_qid").collect()), key=str)

    whole = auctions.resume(spark, folder, int(start), f"{tmp_path}/state", f"{tmp_path}/ledger")
    for after, until in [*bounds[:2], bounds[1], bounds[2]]:  # the second one runs twice
        auctions.resume(spark, folder, after, f"{tmp_path}/chained", f"{tmp_path}/parts", until)
    assert whole.count() > 0
    assert ledger("parts") == ledger("ledger")
    state = saved("state", int(start))
    assert saved("chained", bounds[2][0]) == state
    shown = {(r["policy"], r["advertiser_id"]) for r in whole.select("policy", "advertiser_id").distinct().collect()}
    assert all(state[key] == (c["balance"], c["impressions"]) for key, c in carried.items() if key not in shown)
