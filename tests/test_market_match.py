"""Candidates are built where a market's bids and searches meet."""

from collections import defaultdict
from decimal import Decimal

import pytest

from bidflow.operators import market_match as MM
from bidflow.operators import matching as M

QUERY = "qid long, market long, query string"
BID = "advertiser_id long, market long, keyword string, bid decimal(18,2), budget decimal(18,2), ctc decimal(5,4)"
WORDS = ["red", "car", "Car", "blue", "é"]


def _feeds(spark):
    searches = [(q, q % 3, " ".join(WORDS[(q * k) % 5] for k in range(1, 2 + q % 4)) + " " * (q % 2)) for q in range(1, 60)]
    bids = [(a, a % 3, w, Decimal(a + i) / 100, Decimal(5), Decimal("0.5")) for a in range(1, 20) for i, w in enumerate(WORDS) if (a + i) % 3]
    return searches, bids, M.query_terms(spark.createDataFrame(searches, QUERY)), M.keyword_side(spark.createDataFrame(bids, BID))


@pytest.mark.parametrize("busy, shard", [(1000, 1000), (1, 1000), (1, 7)])
def test_every_candidate_comes_once(spark, monkeypatch, busy, shard):
    monkeypatch.setattr(MM, "BUSY_BIDS", busy)
    monkeypatch.setattr(MM, "SHARD_BIDS", shard)
    searches, bids, terms, kw_side = _feeds(spark)
    want = defaultdict(lambda: (0, Decimal(0)))
    for q, market, text in searches:
        for a, m, word, bid, _, _ in bids:
            if m == market and word in text.split(" "):
                hits, total = want[q, a]
                want[q, a] = hits + text.split(" ").count(word), total + bid
    got = [(r.qid, r.advertiser_id, r.hits, r.sum_bid) for r in M.search_candidates(terms, kw_side).collect()]
    assert sorted(got) == sorted((*k, *v) for k, v in want.items())


def test_candidates_are_not_shuffled(spark):
    _, _, terms, kw_side = _feeds(spark)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(saved, ("false", "-1")):
            spark.conf.set(k, v)
        plan = M.search_candidates(terms, kw_side)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # the plan lists the last step first
    assert "Exchange" in plan and "Exchange" not in plan[: plan.index("MapInArrow")]
