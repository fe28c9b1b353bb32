"""Jobs over the search log: tokens, matching, candidates and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.operators import arrivals as AR
from bidflow.operators import bursts as B
from bidflow.operators import demand as D
from bidflow.operators import matching as M
from bidflow.operators import search_log as SL
from bidflow.plans.context import AuctionData


def tokenize_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every valid search with its position; empty pieces are null tokens."""
    return M.tokenize_queries(AuctionData(spark, data_dir).valid_q)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.term_frequencies(AuctionData(spark, data_dir).terms)


def query_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.query_norms(AuctionData(spark, data_dir).terms)


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_tokens(AuctionData(spark, data_dir).terms)


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.keyword_counts(AuctionData(spark, data_dir).valid_kw)


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    m = AuctionData(spark, data_dir).matches
    return m.select("qid", "market", "advertiser_id", "keyword", "tf", "bid")


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hit_counts(AuctionData(spark, data_dir).matches)


def bid_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bid_sums(AuctionData(spark, data_dir).matches)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (search, advertiser) candidate with hits, bid sum, similarity and quality."""
    return AuctionData(spark, data_dir).candidates


def hourly_search_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.hourly_search_volume(AuctionData(spark, data_dir).feeds.search_queries)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.late_arrivals(AuctionData(spark, data_dir).feeds.search_queries)


def head_queries_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return SL.head_queries_top_k(AuctionData(spark, data_dir).valid_q, k)


def search_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a market searched a word unusually often, so that advertisers can react."""
    return B.search_word_bursts(AuctionData(spark, data_dir).valid_q)


def query_text_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.query_text_anomalies(AuctionData(spark, data_dir).feeds.search_queries)


def _matched(ctx: AuctionData) -> DataFrame:
    """The words of valid searches that somebody bids on; no candidate has to be built to find them.

    Bids take many times the space of their compressed feed, so they are not broadcast.
    """
    bids = ctx.valid_kw.select("market", F.col("keyword").alias("token"))
    return ctx.tokens.join(bids.hint("merge"), ["market", "token"], "left_semi")


def unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.unmatched_queries(ctx.valid_q, _matched(ctx))


def near_missed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that the words of unmatched searches miss by one typing error."""
    ctx = AuctionData(spark, data_dir)
    unmatched = ctx.tokens.join(_matched(ctx).select("qid").hint("merge"), "qid", "left_anti")
    return D.near_missed_keywords(unmatched, ctx.valid_kw)


def keyword_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that each advertiser could add to reach searches like those it competes in."""
    ctx = AuctionData(spark, data_dir)
    return D.keyword_suggestions(ctx.tokens, ctx.matches, ctx.valid_kw, k)


def keyword_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.keyword_competition(ctx.valid_kw, ctx.tokens)


def advertisers_without_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.advertisers_without_keywords(ctx.valid_adv, ctx.valid_kw, ctx.kw_status)


def advertiser_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.advertiser_reach(M.keyword_counts(ctx.valid_kw), ctx.candidates)


def candidate_fanout_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.candidate_fanout_by_market(ctx.valid_q, ctx.candidates, ctx.valid_adv)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return SL.token_vocabulary(ctx.tokens, ctx.valid_kw)


def stream_late_query_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the streaming auction refuses, over the whole log in stored order:
    over-long searches and ids at or below their market's high-water mark."""
    return AR.late_query_rejects(AR.gate_arrivals(AuctionData(spark, data_dir).feeds.search_queries))
