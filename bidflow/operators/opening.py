"""Scores, eligibility, ranking and prices at opening budgets (before any charge).

These answer "who would win if nobody had spent yet" and give the building
blocks of the auction: the affordability filter, the three scores, the top-k
cut and the next-lower-bid price.  The next lower bid is a range window over
integer cents within one search (the bound -1 means one cent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions import scores as S
from bidflow.functions.money import basis_points, from_cents, to_cents
from bidflow.operators import auction_pass as AP
from bidflow.session import ship_code


def opening_scores(cands: DataFrame) -> DataFrame:
    q, bid, budget = F.col("quality"), F.col("sum_bid"), F.col("budget")
    return cands.select(
        "qid",
        "market",
        "advertiser_id",
        S.greedy_score(q, bid).alias("greedy_score"),
        S.balance_score(q, budget).alias("balance_score"),
        S.generalized_score(q, bid, budget, budget).alias("generalized_score"),
        (bid <= budget).alias("eligible"),
    )


def eligible_at_opening(cands: DataFrame) -> DataFrame:
    """Candidates whose full budget covers their bid (exact decimal comparison)."""
    return cands.filter(F.col("sum_bid") <= F.col("budget"))


def next_lower_bid(eligible: DataFrame) -> DataFrame:
    """The largest eligible bid of the same search strictly below each candidate's own."""
    cents = to_cents(F.col("sum_bid"))
    w = Window.partitionBy("qid").orderBy("_cents").rangeBetween(Window.unboundedPreceding, -1)
    e = eligible.withColumn("_cents", cents)
    return e.withColumn("next_lower_bid", from_cents(F.max("_cents").over(w))).drop("_cents")


def second_price_at_opening(eligible: DataFrame) -> DataFrame:
    nl = next_lower_bid(eligible)
    return nl.select(
        "qid", "market", "advertiser_id", "sum_bid", F.coalesce("next_lower_bid", "sum_bid").alias("second_price")
    )


def lower_bidders(eligible: DataFrame) -> DataFrame:
    """Every (candidate, rival) of one search where the rival bid strictly less.

    The output is the pairs themselves, so its size is the sum over searches
    of ordered lower-bid pairs; the join is an equi-join on qid with the bid
    inequality as a residual condition.
    """
    a = eligible.select("qid", "advertiser_id", "sum_bid")
    b = eligible.select("qid", F.col("advertiser_id").alias("rival_id"), F.col("sum_bid").alias("rival_bid"))
    return a.join(b, (a["qid"] == b["qid"]) & (b["rival_bid"] < a["sum_bid"])).select(
        a["qid"], "advertiser_id", "rival_id", "sum_bid", "rival_bid"
    )


def opening_top_k(cands: DataFrame, k: int = 5) -> DataFrame:
    """The top k eligible candidates of every search under each ranking rule.

    Ranking uses exact score comparison (the same as the auction pass): the
    eligible candidates are hash-partitioned by qid, sorted, and ranked in
    Arrow batches.
    """
    if k <= 0:
        return cands.sparkSession.createDataFrame(
            [], "ranking string, qid bigint, rank int, market bigint, advertiser_id bigint, sum_bid decimal(18,2), score double"
        )
    ship_code(cands.sparkSession)
    q, bid, budget = F.col("quality"), F.col("sum_bid"), F.col("budget")
    e = eligible_at_opening(cands).select(
        "*",
        S.greedy_score(q, bid).alias("greedy_score"),
        S.balance_score(q, budget).alias("balance_score"),
        S.generalized_score(q, bid, budget, budget).alias("generalized_score"),
    )
    rows = e.select(
        "qid",
        "market",
        "advertiser_id",
        F.col("hits").cast("long").alias("hits"),
        F.col("keyword_count").cast("long").alias("keyword_count"),
        basis_points(F.col("ctc")).alias("ctc_bp"),
        to_cents(F.col("sum_bid")).alias("bid_cents"),
        to_cents(F.col("budget")).alias("budget_cents"),
        (F.col("ctc").cast("double") * F.col("hits") / F.sqrt(F.col("keyword_count").cast("double"))).alias("weight"),
        "greedy_score",
        "balance_score",
        "generalized_score",
    )
    n = int(cands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "qid").sortWithinPartitions("qid", "advertiser_id")

    def run(batches):
        yield from AP.opening_top_k_batches(batches, k)

    out = rows.mapInArrow(run, AP.OPENING_OUTPUT_SCHEMA)
    return out.select(
        "ranking", "qid", "rank", "market", "advertiser_id", from_cents(F.col("bid_cents")).alias("sum_bid"), "score"
    )
