"""Tokenizing searches and matching them to keyword bids.

The search side is computed row by row: each valid search carries its pieces,
its distinct terms with frequencies and its squared norm, all as array
expressions, so tokenizing needs no shuffle.  Matching is one equi-join of
(search, distinct token) with (market, keyword) bids.  Candidates are built
where a market's bids and searches meet (``market_match``), without shuffling
the matches.

Scale notes: the keyword side is small next to the search log (about 9 bids per
advertiser, one advertiser per 40 searches) and Adaptive Query Execution
broadcasts it when its measured size is under the broadcast threshold;
otherwise the sort-merge join's skew handling splits hot (market, token)
partitions of the search side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.functions import scores as S
from bidflow.functions import text as TX
from bidflow.operators import market_match as MM
from bidflow.schemas import MONEY


def query_terms(valid_q: DataFrame, *also: Column) -> DataFrame:
    """Per valid search with text: qid, market, query, pieces, terms, token_count, query_norm_sq, and columns given."""
    q = valid_q.filter(TX.has_text(F.col("query")))
    q = q.select("qid", "market", "query", TX.pieces(F.col("query")).alias("pieces"), *also)
    q = q.withColumn("terms", TX.terms(F.col("pieces")))
    return q.withColumns({"token_count": F.size("pieces").cast("long"), "query_norm_sq": TX.norm_sq(F.col("terms"))})


def tokenize_queries(valid_q: DataFrame) -> DataFrame:
    """One row per piece: (qid, market, position, token); empty pieces give a null token."""
    q = valid_q.filter(TX.has_text(F.col("query"))).select(
        "qid", "market", F.posexplode(TX.pieces(F.col("query"))).alias("pos", "piece")
    )
    return q.select(
        "qid", "market", (F.col("pos") + 1).cast("int").alias("position"), TX.piece_to_token(F.col("piece")).alias("token")
    )


def _exploded_terms(terms_df: DataFrame, keep_null: bool) -> DataFrame:
    t = terms_df.select("qid", "market", "query_norm_sq", F.explode("terms").alias("t"))
    t = t.select(
        "qid",
        "market",
        "query_norm_sq",
        TX.piece_to_token(F.col("t.piece")).alias("token"),
        F.col("t.tf").alias("tf"),
        F.col("t.first_position").alias("first_position"),
    )
    return t if keep_null else t.filter(F.col("token").isNotNull())


def term_frequencies(terms_df: DataFrame) -> DataFrame:
    """(qid, market, token, tf); all empty pieces of a search form one null-token row."""
    return _exploded_terms(terms_df, keep_null=True).select("qid", "market", "token", "tf")


def query_norms(terms_df: DataFrame) -> DataFrame:
    return terms_df.select("qid", "market", "token_count", "query_norm_sq")


def distinct_tokens(terms_df: DataFrame) -> DataFrame:
    return _exploded_terms(terms_df, keep_null=False).select("qid", "market", "token", "first_position")


def search_tokens(terms_df: DataFrame) -> DataFrame:
    """Distinct non-null tokens of each search with tf and the search's norm."""
    return _exploded_terms(terms_df, keep_null=False).select("qid", "market", "token", "tf", "query_norm_sq")


def keyword_side(valid_kw: DataFrame) -> DataFrame:
    """Valid bids with their advertiser's keyword_count, budget and ctc.

    keyword_count is a partial aggregate per advertiser joined back, so an
    advertiser with a huge keyword list is split by the join's skew handling.
    """
    counts = valid_kw.groupBy("advertiser_id").agg(F.count(F.lit(1)).cast("long").alias("keyword_count"))
    return valid_kw.join(counts, "advertiser_id")


def keyword_counts(valid_kw: DataFrame) -> DataFrame:
    return valid_kw.groupBy("advertiser_id", "market").agg(
        F.count(F.lit(1)).alias("keyword_count"), F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid")
    )


def match_keywords(tokens: DataFrame, kw_side: DataFrame) -> DataFrame:
    """Every (search token, bid) pair of one market whose keyword equals the token byte for byte."""
    kw = kw_side.withColumnRenamed("keyword", "token")
    return tokens.join(kw, ["market", "token"]).withColumnRenamed("token", "keyword")


def hit_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("qid", "market", "advertiser_id").agg(
        F.sum("tf").cast("long").alias("hits"), F.count(F.lit(1)).alias("matched_keywords")
    )


def bid_sums(matches: DataFrame) -> DataFrame:
    return matches.groupBy("qid", "market", "advertiser_id").agg(F.sum("bid").cast(MONEY).alias("sum_bid"))


CANDIDATE_COLUMNS = [
    "qid",
    "market",
    "advertiser_id",
    "hits",
    "sum_bid",
    "keyword_count",
    "query_norm_sq",
    "budget",
    "ctc",
    "similarity",
    "quality",
]


def search_candidates(terms_df: DataFrame, kw_side: DataFrame) -> DataFrame:
    """All (search, advertiser) candidates with relevance features.

    Each keyword matches one distinct token, so summing bids over matches adds
    every matched keyword once; hits add the token frequencies.
    """
    c = MM.candidates(terms_df, kw_side)
    sim = S.similarity(F.col("hits"), F.col("query_norm_sq"), F.col("keyword_count"))
    c = c.withColumn("similarity", sim).withColumn("quality", S.quality(F.col("ctc"), F.col("similarity")))
    return c.select(*CANDIDATE_COLUMNS)


def candidates(valid_q: DataFrame, valid_kw: DataFrame) -> DataFrame:
    """All candidates of the valid searches against the valid bids."""
    return search_candidates(query_terms(valid_q), keyword_side(valid_kw))
