"""Small rules of the feed jobs."""

import os

import pytest
from pyspark.sql import functions as F

from bidflow.operators import validation as V
from bidflow.plans import feeds
from bidflow.plans.context import AuctionData


def test_load_fails_without_valid_rows():
    summary = [
        {"feed": "advertisers", "status": "valid", "rows": 3},
        {"feed": "keywords", "status": "duplicate_key", "rows": 2},
        {"feed": "search_queries", "status": "valid", "rows": 5},
    ]
    with pytest.raises(ValueError, match="keywords"):
        V.require_valid_rows(summary)
    V.require_valid_rows(summary + [{"feed": "keywords", "status": "valid", "rows": 1}])


def test_range_of_one_search(spark, data_root):
    ctx = AuctionData(spark, os.path.join(data_root, "sf0.001"))
    qid = ctx.valid_q.agg(F.max("qid")).first()[0]
    one = V.select_queries_range(ctx.valid_q, qid, qid).collect()
    assert [r["qid"] for r in one] == [qid]
    assert V.select_queries_range(ctx.valid_q, qid + 1, qid).count() == 0


def test_range_without_bounds_spans_the_log(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = feeds.select_queries_range(spark, data_dir)
    assert found.count() == AuctionData(spark, data_dir).valid_q.count() > 0
    assert feeds.select_queries_range(spark, data_dir, lo=10**15).count() == 0


def test_carried_state_statuses(spark):
    from decimal import Decimal as D

    from bidflow.schemas import ACCOUNT_STATE, ADVERTISERS

    adv = spark.createDataFrame([(1, 1, D("10.00"), D("0.10")), (2, 1, D("5.00"), D("0.10"))], ADVERTISERS)
    state = spark.createDataFrame(
        [
            ("greedy_first", 1, D("4.00"), 3),
            ("no_such_policy", 1, D("4.00"), 3),
            ("greedy_first", 9, D("4.00"), 3),
            ("balance_first", 1, D("-1.00"), 3),
            ("balance_first", 2, D("1.00"), -1),
            ("generalized_first", 2, D("6.00"), 0),
        ],
        ACCOUNT_STATE,
    )
    got = {(r["policy"], r["advertiser_id"]): r["status"] for r in V.validate_carried_state(state, V.valid_advertisers(adv), ["greedy_first", "balance_first", "generalized_first"]).collect()}
    assert got == {
        ("greedy_first", 1): "valid",
        ("no_such_policy", 1): "unknown_policy",
        ("greedy_first", 9): "unknown_advertiser",
        ("balance_first", 1): "negative",
        ("balance_first", 2): "negative",
        ("generalized_first", 2): "above_budget",
    }


def test_advertiser_and_keyword_statuses(spark):
    from decimal import Decimal as D

    from bidflow.schemas import ADVERTISERS, KEYWORDS

    adv = spark.createDataFrame(
        [
            (1, 1, D("10.00"), D("0.10")),
            (1, 1, D("10.00"), D("0.10")),  # exact copy: not an error
            (2, 1, D("10.00"), D("0.10")),
            (2, 1, D("11.00"), D("0.10")),  # same id, different budget
            (3, 1, None, D("0.10")),
            (4, 1, D("1.00"), None),
            (5, 1, D("-1.00"), D("0.10")),
            (6, 1, D("1.00"), D("1.5000")),
            (7, 1, D("0.00"), D("0")),
            (8, 1, D("1.00"), D("1")),
        ],
        ADVERTISERS,
    )
    got = {(r["advertiser_id"], r["budget"]): (r["status"], r["copies"]) for r in V.validate_advertisers(adv).collect()}
    assert got[(1, D("10.00"))] == ("valid", 2)
    assert got[(2, D("10.00"))][0] == got[(2, D("11.00"))][0] == "duplicate_key"
    assert got[(3, None)][0] == "null_budget" and got[(4, D("1.00"))][0] == "null_ctc"
    assert got[(5, D("-1.00"))][0] == "negative_budget" and got[(6, D("1.00"))][0] == "ctc_out_of_range"
    assert got[(7, D("0.00"))][0] == "valid" and got[(8, D("1.00"))][0] == "valid"

    vadv = V.valid_advertisers(adv)
    kw = spark.createDataFrame(
        [
            (1, 1, None, D("0.10")),
            (1, 1, "red", D("0.10")),
            (1, 1, "red", D("0.20")),
            (1, 1, "Red", D("0.10")),
            (1, 1, "blue", None),
            (1, 1, "green", D("-0.10")),
            (1, 1, "é" * 101, D("0.10")),
            (1, 1, "é" * 100, D("0.10")),
            (1, 1, "red shoes", D("0.00")),
            (3, 1, "hat", D("0.10")),
            (99, 1, "hat", D("0.10")),
        ],
        KEYWORDS,
    )
    got = {}
    for r in V.validate_keywords(kw, vadv).collect():
        got.setdefault((r["advertiser_id"], r["keyword"]), set()).add(r["status"])
    assert got[(1, None)] == {"null_keyword"}
    assert got[(1, "red")] == {"duplicate_key"} and got[(1, "Red")] == {"valid"}
    assert got[(1, "blue")] == {"null_bid"} and got[(1, "green")] == {"negative_bid"}
    assert got[(1, "é" * 101)] == {"keyword_too_long"} and got[(1, "é" * 100)] == {"valid"}
    assert got[(1, "red shoes")] == {"valid"}
    assert got[(3, "hat")] == {"orphan"} and got[(99, "hat")] == {"orphan"}
