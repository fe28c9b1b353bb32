"""What jobs shuffle and store: searches travel once as text, and reports store no ledger."""

from decimal import Decimal
from pathlib import Path

import pytest

from bidflow.operators import market_match as MM
from bidflow.operators import matching as M
from bidflow.operators import validation as V
from bidflow.plans import auctions


def test_searches_are_dealt_before_they_are_compared(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (2, 2, "b"), (3, 1, None), (4, 1, None), (4, 1, "c")]
    log = spark.createDataFrame(rows, "qid long, market long, query string").selectExpr("*", "timestamp_seconds(0) ts", "timestamp_seconds(1) received_at")
    valid = V.valid_queries(log)
    plan = valid._jdf.queryExecution().executedPlan().toString()
    # the plan lists the last step first
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted((r.qid, r.query) for r in valid.collect()) == [(1, "a"), (3, None)]


def test_searches_are_cut_where_they_are_matched(spark):
    texts = ["a", " a  a b ", "b\ta", "  ", "b b a c c c"]
    terms = M.query_terms(spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "qid long, market long, query string"))
    assert "terms" not in MM.search_rows(terms)._jdf.queryExecution().optimizedPlan().toString()
    columns = "advertiser_id long, market long, keyword string, bid decimal(18,2), budget decimal(18,2), ctc decimal(5,4)"
    bids = [(a, 1, w, Decimal(1), Decimal(9), Decimal(1)) for a, w in ((7, "a"), (7, "b"), (8, ""), (9, "c"))]
    found = M.search_candidates(terms, M.keyword_side(spark.createDataFrame(bids, columns))).collect()
    # the second text has three empty pieces, which count as one term and match no keyword
    assert sorted((r.qid, r.advertiser_id, r.hits, r.query_norm_sq, r.sum_bid) for r in found) == [(0, 7, 1, 1, 1), (1, 7, 3, 14, 2), (4, 7, 3, 14, 2), (4, 9, 3, 14, 1)]


@pytest.mark.parametrize("report", ["win_rate_by_advertiser", "second_vs_first_price_savings", "spend_over_time_by_policy"])
def test_reports_store_no_ledger(spark, data_root, report):
    def stored():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("bidflow/*"))

    before = stored()
    assert getattr(auctions, report)(spark, f"{data_root}/sf0.001").count()
    assert stored() == before


def test_lines_are_written_after_the_shuffle(spark, data_root):
    lines = auctions.export_policy_files(spark, f"{data_root}/sf0.001")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # the plan lists the last step first
    assert "concat" in plan[: plan.index("Exchange")] and "concat" not in plan[plan.index("Exchange") :].split("Initial Plan")[0]
    folder = max(Path(spark.conf.get("spark.checkpoint.dir")).glob("bidflow/export_policy_files-*"), key=lambda p: p.stat().st_mtime)
    for number in range(1, 7):
        files = sorted((folder / "export" / f"output_no={number}").glob("part-*.txt"))
        want = [r.line for r in lines.filter(f"output_no = {number}").orderBy("line_no").collect()]
        assert want and "".join(f.read_text() for f in files).splitlines() == want
