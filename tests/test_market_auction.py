"""Auctions that match searches on the way give the ledger of auctions over all candidates."""

from decimal import Decimal

import pytest

from bidflow.operators import allocation as A
from bidflow.operators import matching as M
from bidflow.operators.market_auction import allocate_searches

POLICIES = [A.Policy(f"{r}_{p}", r, p, 3, i) for i, (r, p) in enumerate((r, p) for r in ("greedy", "balance", "generalized") for p in ("first", "second"))]


@pytest.fixture(scope="module")
def feeds(spark):
    words = ["red", "car", "blue"]
    searches = [(q, q % 2, " ".join(words[: 1 + q % 3])) for q in range(1, 200)]
    # market 0 has few bidders and market 1 many, with ties and accounts that run dry
    bids = [(a, int(a > 5), w, Decimal(1 + a % 7 + i), Decimal(a % 11 * 4), Decimal(a % 5) / 4) for a in range(1, 80) for i, w in enumerate(words) if (a + i) % 3]
    terms = M.query_terms(spark.createDataFrame(searches, "qid long, market long, query string"))
    columns = "advertiser_id long, market long, keyword string, bid decimal(18,2), budget decimal(18,2), ctc decimal(5,4)"
    return terms, M.keyword_side(spark.createDataFrame(bids, columns))


@pytest.mark.parametrize("resumed", [False, True])
def test_same_ledger_as_over_all_candidates(spark, feeds, resumed):
    opening = None
    if resumed:
        saved = [(p.name, a, int(a > 5), Decimal(40), Decimal(1), Decimal(a % 9 * 6), a) for p in POLICIES for a in range(1, 90, 2)]
        columns = "policy string, advertiser_id long, market long, budget decimal(18,2), ctc decimal(5,4), balance decimal(18,2), impressions long"
        rates = feeds[1].select("advertiser_id", "ctc", "budget").distinct()
        opening = spark.createDataFrame(saved, columns).drop("ctc", "budget").join(rates, "advertiser_id")
    want = A.allocate(M.search_candidates(*feeds), POLICIES, opening).collect()
    assert want and sorted(allocate_searches(*feeds, POLICIES, opening).collect()) == sorted(want)


def test_candidates_are_no_step_of_their_own(feeds):
    plan = allocate_searches(*feeds, POLICIES[:1])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "MapInArrow" in plan[: plan.index("Repartition")]
