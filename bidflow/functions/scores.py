"""Relevance and ranking scores of a (search, advertiser) candidate.

similarity = hits / sqrt(query_norm_sq * keyword_count): the cosine between
the search's term-frequency vector and the advertiser's 0/1 keyword vector.
quality = ctc * similarity.  The three ranking rules:

* greedy       quality * sum_bid
* balance      quality * balance
* generalized  quality * sum_bid * (1 - exp(-balance / budget)), 0 when budget is 0
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKINGS = ("greedy", "balance", "generalized")


def similarity(hits: Column, query_norm_sq: Column, keyword_count: Column) -> Column:
    return hits.cast("double") / F.sqrt(query_norm_sq.cast("double") * keyword_count.cast("double"))


def quality(ctc: Column, similarity_col: Column) -> Column:
    return ctc.cast("double") * similarity_col


def greedy_score(quality_col: Column, sum_bid: Column) -> Column:
    return quality_col * sum_bid.cast("double")


def balance_score(quality_col: Column, balance: Column) -> Column:
    return quality_col * balance.cast("double")


def budget_discount(balance: Column, budget: Column) -> Column:
    """1 - exp(-balance/budget); 0 when the budget is 0 (no division by zero)."""
    ratio = F.try_divide(balance.cast("double"), budget.cast("double"))
    return F.when(budget == 0, F.lit(0.0)).otherwise(-F.expm1(-ratio))


def generalized_score(quality_col: Column, sum_bid: Column, balance: Column, budget: Column) -> Column:
    return quality_col * sum_bid.cast("double") * budget_discount(balance, budget)


def score(ranking: str, quality_col: Column, sum_bid: Column, balance: Column, budget: Column) -> Column:
    if ranking == "greedy":
        return greedy_score(quality_col, sum_bid)
    if ranking == "balance":
        return balance_score(quality_col, balance)
    if ranking == "generalized":
        return generalized_score(quality_col, sum_bid, balance, budget)
    raise ValueError(f"unknown ranking rule {ranking!r}")
