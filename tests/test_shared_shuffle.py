"""Candidates are shuffled once, however many policies auction them."""

from decimal import Decimal

from bidflow.operators import allocation as A


def test_policies_share_one_shuffle(spark):
    columns = "qid long, market long, advertiser_id long, hits long, sum_bid decimal(18,2), keyword_count long, budget decimal(18,2), ctc decimal(5,4)"
    rows = [(q, 1, a, 1, Decimal(a), 1, Decimal(20), Decimal(1)) for q in range(1, 4) for a in (1, 2)]
    policies = [A.Policy(f"greedy_{pricing}", "greedy", pricing, 1, i) for i, pricing in enumerate(("first", "second"))]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ledger = A.allocate(spark.createDataFrame(rows, columns), policies)
        plan = ledger._jdf.queryExecution().executedPlan().toString()
        charges = sorted((r.policy, r.qid, r.advertiser_id, r.charge) for r in ledger.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == len(policies) - 1
    assert charges == [(p.name, q, 2, Decimal(2 - i)) for i, p in enumerate(policies) for q in (1, 2, 3)]
