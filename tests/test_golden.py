"""A hand-checked example in which all six ledgers differ (one market, two slots)."""

from decimal import Decimal as D

import pytest

import model
from bidflow.operators import allocation as A
from bidflow.operators import matching as M
from bidflow.operators import validation as V
from bidflow.schemas import ADVERTISERS, KEYWORDS

ADVERTISERS_ROWS = [
    (1, 1, D("3.00"), D("0.20")),
    (2, 1, D("10.00"), D("0.10")),
    (3, 1, D("40.00"), D("0.02")),
    (4, 1, D("5.00"), D("0.10")),
    (5, 1, D("0.50"), D("0.20")),
    (6, 1, D("9.00"), D("0.15")),
]
KEYWORD_ROWS = [
    (1, 1, "red", D("1.00")),
    (1, 1, "shoes", D("0.50")),
    (2, 1, "shoes", D("1.00")),
    (3, 1, "red", D("0.40")),
    (3, 1, "shoes", D("0.20")),
    (3, 1, "hat", D("0.30")),
    (4, 1, "shoes", D("1.00")),
    (5, 1, "shoes", D("0.90")),
]
QUERY_TEXTS = {1: "red shoes", 2: "red red shoes", 3: "shoes", 4: "Red gloves", 5: "red  hat", 6: "hat", 7: "hat"}

# (qid, rank) -> per policy "advertiser: balance after the charge"; None = no ad in that slot
EXPECTED = {
    (1, 1): ["1:1.50", "1:2.00", "2:9.00", "2:9.40", "1:1.50", "1:2.00"],
    (1, 2): ["2:9.00", "2:9.40", "3:39.40", "3:39.40", "2:9.00", "2:9.40"],
    (2, 1): ["1:0.00", "1:1.00", "3:38.80", "3:38.80", "1:0.00", "1:1.00"],
    (2, 2): ["2:8.00", "2:8.80", "1:1.50", "1:2.00", "4:4.00", "4:4.40"],
    (3, 1): ["2:7.00", "2:8.30", "2:8.00", "2:8.90", "2:8.00", "2:8.90"],
    (3, 2): ["4:4.00", "4:4.50", "4:4.00", "4:4.50", "4:3.00", "4:3.90"],
    (5, 1): ["3:39.30", "1:0.30", "3:38.80", "3:38.80", "3:39.30", "1:0.30"],
    (5, 2): [None, "3:39.30", "1:0.50", "1:1.30", None, "3:39.30"],
    (6, 1): ["3:39.00", "3:39.00", "3:38.80", "3:38.80", "3:39.00", "3:39.00"],
    (7, 1): ["3:39.00", "3:39.00", "3:38.80", "3:38.80", "3:39.00", "3:39.00"],
}
POLICY_ORDER = [p for p, _, _ in model.POLICIES]


def _expected_rows():
    out = set()
    for (qid, rank), cells in EXPECTED.items():
        for policy, cell in zip(POLICY_ORDER, cells):
            if cell is not None:
                aid, bal = cell.split(":")
                out.add((policy, qid, rank, int(aid), D(bal)))
    return out


@pytest.fixture(scope="module")
def golden(spark):
    from datetime import datetime

    adv = spark.createDataFrame(ADVERTISERS_ROWS, ADVERTISERS)
    kw = spark.createDataFrame(KEYWORD_ROWS, KEYWORDS)
    ts = datetime(2026, 3, 1)
    q = spark.createDataFrame(
        [(qid, 1, ts, ts, text) for qid, text in QUERY_TEXTS.items()],
        "qid bigint, market bigint, ts timestamp, received_at timestamp, query string",
    )
    vadv = V.valid_advertisers(adv)
    cands = M.candidates(V.valid_queries(q), V.valid_keywords(kw, vadv))
    return vadv, cands


def test_candidates(golden):
    _, cands = golden
    rows = {(r["qid"], r["advertiser_id"]): r for r in cands.collect()}
    assert len(rows) == 19
    r = rows[(2, 1)]
    assert (r["hits"], r["keyword_count"], r["query_norm_sq"], r["sum_bid"]) == (3, 2, 5, D("1.50"))
    assert r["similarity"] == pytest.approx(0.948683, abs=1e-6)
    assert r["quality"] == pytest.approx(0.189737, abs=1e-6)
    assert rows[(5, 3)]["query_norm_sq"] == 3 and rows[(5, 3)]["hits"] == 2
    assert (4, 1) not in rows and not any(qid == 4 for qid, _ in rows)


def test_six_ledgers(spark, golden):
    vadv, cands = golden
    policies = [A.Policy(n, r, p, 2, i + 1) for i, (n, r, p) in enumerate(model.POLICIES)]
    led = A.allocate(cands, policies).collect()
    got = {(r["policy"], r["qid"], r["rank"], r["advertiser_id"], r["balance"]) for r in led}
    assert got == _expected_rows()


def test_model_agrees_with_golden():
    adv = [dict(zip(["advertiser_id", "market", "budget", "ctc"], r)) for r in ADVERTISERS_ROWS]
    kw = [dict(zip(["advertiser_id", "market", "keyword", "bid"], r)) for r in KEYWORD_ROWS]
    q = [{"qid": k, "market": 1, "ts": None, "received_at": None, "query": v} for k, v in QUERY_TEXTS.items()]
    vadv = model.valid_advertisers(adv)
    cands = model.candidates(model.valid_queries(q), model.valid_keywords(kw, vadv), vadv)
    led = model.all_policies(cands, vadv, k=2)
    got = {(r["policy"], r["qid"], r["rank"], r["advertiser_id"], r["balance"]) for r in led}
    assert got == _expected_rows()


def test_second_price_worked_case(golden):
    """Query 1 under greedy_second: the price skips equal and unaffordable bids."""
    vadv, cands = golden
    policies = [A.Policy("greedy_second", "greedy", "second", 2, 2)]
    led = {(r["qid"], r["rank"]): r for r in A.allocate(cands, policies).collect()}
    assert led[(1, 2)]["advertiser_id"] == 2 and led[(1, 2)]["charge"] == D("0.60")


def test_first_export_line(spark, golden):
    """Money is written without trailing zeros; fields joined by ', ' with a trailing space."""
    from pyspark.sql import functions as F

    from bidflow.sources import sinks

    _, cands = golden
    policies = [A.Policy("greedy_first", "greedy", "first", 2, 1)]
    lines = sinks.number_lines(sinks.export_lines(A.allocate(cands, policies), {"greedy_first": 1}))
    first = lines.filter(F.col("line_no") == 1).collect()[0]
    assert first["line"] == "1, 1, 1, 1.5, 3 "
    assert first["output_no"] == 1
    assert [r["line_no"] for r in lines.orderBy("qid", "rank").collect()] == list(range(1, lines.count() + 1))


def test_money_text(spark):
    from pyspark.sql import functions as F

    from bidflow.functions.money import money_text

    vals = ["1.50", "3.00", "0.00", "10.00", "12.34", "-0.50", "100.10"]
    df = spark.createDataFrame([(v,) for v in vals], "x string").select(F.col("x").cast("decimal(18,2)").alias("m"))
    assert [r[0] for r in df.select(money_text(F.col("m"))).collect()] == ["1.5", "3", "0", "10", "12.34", "-0.5", "100.1"]
