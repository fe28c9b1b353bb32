"""Hand-derived edge cases run end to end: text, candidates, allocation and billing."""

from datetime import datetime
from decimal import Decimal as D

from bidflow.operators import allocation as A
from bidflow.operators import matching as M
from bidflow.operators import validation as V
from bidflow.schemas import ADVERTISERS, KEYWORDS

TS = datetime(2026, 3, 1)
GREEDY_FIRST = [A.Policy("greedy_first", "greedy", "first", 5, 1)]


def _run(spark, advertisers, keywords, queries, policies=GREEDY_FIRST):
    adv = spark.createDataFrame(advertisers, ADVERTISERS)
    kw = spark.createDataFrame(keywords, KEYWORDS)
    q = spark.createDataFrame(
        [(qid, 1, TS, TS, text) for qid, text in queries],
        "qid bigint, market bigint, ts timestamp, received_at timestamp, query string",
    )
    vadv = V.valid_advertisers(adv)
    cands = M.candidates(V.valid_queries(q), V.valid_keywords(kw, vadv))
    return cands, sorted(A.allocate(cands, policies).collect(), key=lambda r: (r["policy"], r["qid"], r["rank"]))


def test_billing_cycle_over_205_impressions(spark):
    led = _run(spark, [(1, 1, D("100.00"), D("0.05"))], [(1, 1, "w", D("1.00"))], [(i, "w") for i in range(1, 206)])[1]
    billed = [r["impression_no"] for r in led if r["charge"] > 0]
    assert billed == [1, 2, 3, 4, 5, 101, 102, 103, 104, 105, 201, 202, 203, 204, 205]
    assert led[-1]["balance"] == D("85.00")


def test_rate_029_bills_29_of_100(spark):
    led = _run(spark, [(1, 1, D("1000.00"), D("0.29"))], [(1, 1, "w", D("1.00"))], [(i, "w") for i in range(1, 101)])[1]
    assert sum(1 for r in led if r["charge"] > 0) == 29


def test_rates_zero_and_one(spark):
    led = _run(
        spark,
        [(1, 1, D("10.00"), D("0")), (2, 1, D("10.00"), D("1"))],
        [(1, 1, "w", D("0.10")), (2, 1, "w", D("0.10"))],
        [(i, "w") for i in range(1, 11)],
    )[1]
    assert all(r["charge"] == 0 for r in led if r["advertiser_id"] == 1)
    assert all(r["charge"] == D("0.10") for r in led if r["advertiser_id"] == 2)


def test_budget_runs_out_exactly(spark):
    led = _run(spark, [(1, 1, D("0.30"), D("1"))], [(1, 1, "w", D("0.10"))], [(i, "w") for i in range(1, 5)])[1]
    assert [r["qid"] for r in led] == [1, 2, 3] and led[-1]["balance"] == D("0.00")


def test_unaffordable_then_affordable_again(spark):
    adv = [(1, 1, D("0.50"), D("1"))]
    kw = [(1, 1, "big", D("1.00")), (1, 1, "small", D("0.40"))]
    led = _run(spark, adv, kw, [(1, "big"), (2, "small")])[1]
    assert [(r["qid"], r["charge"]) for r in led] == [(2, D("0.40"))]


def test_keyword_with_space_counts_but_never_matches(spark):
    cands, _ = _run(spark, [(1, 1, D("5.00"), D("0.10"))], [(1, 1, "red", D("0.50")), (1, 1, "red shoes", D("1.00"))], [(1, "red shoes")])
    r = cands.collect()[0]
    assert (r["hits"], r["keyword_count"], r["sum_bid"]) == (1, 2, D("0.50"))


def test_quotes_stay_in_tokens_and_spaces_make_null_tokens(spark):
    cands, _ = _run(
        spark,
        [(1, 1, D("5.00"), D("0.10"))],
        [(1, 1, '"red', D("0.50")), (1, 1, "hat", D("0.30"))],
        [(1, '"red  hat "'), (2, "red"), (3, "hat  ")],
    )
    rows = {r["qid"]: r for r in cands.collect()}
    assert set(rows) == {1, 3}
    # pieces: '"red', '', 'hat', '"'
    assert rows[1]["hits"] == 2 and rows[1]["query_norm_sq"] == 4
    # pieces: 'hat', '', '' (the two empty pieces form one group)
    assert rows[3]["hits"] == 1 and rows[3]["query_norm_sq"] == 1 + 2 * 2


def test_second_prices_skip_equal_and_ineligible_bids(spark):
    adv = [(i, 1, D("10.00"), D("0.10")) for i in range(1, 5)] + [(5, 1, D("0.50"), D("0.10"))]
    bids = [D("1.50"), D("1.00"), D("1.00"), D("0.60"), D("0.90")]
    kw = [(i + 1, 1, "w", b) for i, b in enumerate(bids)]
    pol = [A.Policy("greedy_second", "greedy", "second", 5, 2)]
    led = _run(spark, adv, kw, [(1, "w")], pol)[1]
    assert {r["advertiser_id"]: r["charge"] for r in led} == {1: D("1.00"), 2: D("0.60"), 3: D("0.60"), 4: D("0.60")}


def test_zero_slots_and_empty_queries_change_nothing(spark):
    pol = [A.Policy("greedy_first", "greedy", "first", 0, 1)]
    assert _run(spark, [(1, 1, D("5.00"), D("0.10"))], [(1, 1, "w", D("0.10"))], [(1, "w")], pol)[1] == []
    cands, led = _run(spark, [(1, 1, D("5.00"), D("0.10"))], [(1, 1, "w", D("0.10"))], [(1, None), (2, ""), (3, "w")])
    assert [r["qid"] for r in led] == [3] and led[0]["impression_no"] == 1


def test_zero_budget_is_never_eligible(spark):
    pol = [A.Policy("generalized_first", "generalized", "first", 5, 5)]
    led = _run(spark, [(1, 1, D("0.00"), D("0.10")), (2, 1, D("1.00"), D("0.10"))], [(1, 1, "w", D("0.10")), (2, 1, "w", D("0.10"))], [(1, "w")], pol)[1]
    assert [r["advertiser_id"] for r in led] == [2]
