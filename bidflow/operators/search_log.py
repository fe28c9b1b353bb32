"""Reports over the search log and the keyword feed: traffic, text quality,
vocabulary, competition and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions import text as TX
from bidflow.functions.time import seconds_between, utc_hour
from bidflow.operators.scan import blocked_running, time_block_micros
from bidflow.operators.validation import QUERY_COLS, distinct_rows

# Whitespace other than U+0020: the Unicode White_Space characters and the
# information separators U+001C..U+001F (what str.isspace accepts).
OTHER_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
LATE_AFTER_SECONDS = 600


def hourly_search_volume(search_queries: DataFrame) -> DataFrame:
    d = distinct_rows(search_queries.select(*QUERY_COLS), QUERY_COLS)
    d = d.withColumn("hour", utc_hour(F.col("ts")))
    late = seconds_between(F.col("ts"), F.col("received_at")) > LATE_AFTER_SECONDS
    return d.groupBy("market", "hour").agg(
        F.count_distinct("qid").alias("searches"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, True)).alias("late"),
    )


def late_arrivals(search_queries: DataFrame, block_micros: int | None = None) -> DataFrame:
    """Distinct rows whose qid is below a qid that reached the log earlier in the market.

    The running maximum is scanned in received_at blocks sized from the data
    (``block_micros`` overrides), so a busy market is split across tasks.
    """
    d = distinct_rows(search_queries.select(*QUERY_COLS), QUERY_COLS).drop("copies")
    width = block_micros or time_block_micros(search_queries, "received_at")
    d = blocked_running(
        d,
        ["market"],
        F.floor(F.unix_micros("received_at") / width),
        [F.col("received_at"), F.col("qid")],
        F.col("qid"),
        "max",
        "max_before",
        include_current=False,
    )
    d = d.filter(F.col("qid") < F.col("max_before"))
    return d.select(
        "qid",
        "market",
        "ts",
        "received_at",
        "max_before",
        seconds_between(F.col("ts"), F.col("received_at")).alias("delay_seconds"),
    )


def head_queries_top_k(valid_q: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent texts of each market; ties broken by text in binary order."""
    g = valid_q.filter(TX.has_text(F.col("query"))).groupBy("market", "query").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("market").orderBy(F.col("searches").desc(), F.col("query"))
    g = g.withColumn("rank", F.row_number().over(w))
    return g.filter(F.col("rank") <= k).select("market", F.col("rank").cast("int"), "query", "searches")


def query_text_anomalies(search_queries: DataFrame) -> DataFrame:
    d = distinct_rows(search_queries.select(*QUERY_COLS), QUERY_COLS)
    q = F.col("query")

    def count_if(cond):
        return F.count(F.when(cond, True))

    return d.groupBy("market").agg(
        count_if(q.isNull() | (q == "")).alias("null_or_empty"),
        count_if(F.length(q) > TX.MAX_QUERY_CHARS).alias("too_long"),
        count_if(q.contains("  ")).alias("double_space"),
        count_if(q.startswith(" ") | q.endswith(" ")).alias("edge_space"),
        count_if((F.length(q) >= 2) & q.startswith('"') & q.endswith('"')).alias("quoted"),
        count_if(q.rlike("\\p{L}") & ~q.rlike("\\p{Ll}")).alias("no_letters_lower"),
        count_if(q.rlike(OTHER_SPACE_CLASS)).alias("other_space"),
    )


def unmatched_queries(valid_q: DataFrame, cands: DataFrame) -> DataFrame:
    """Valid searches without any candidate, with their number of pieces."""
    matched = cands.select("qid").distinct()
    d = valid_q.join(matched, "qid", "left_anti")
    tc = F.when(TX.has_text(F.col("query")), F.size(TX.pieces(F.col("query")))).otherwise(0).cast("long")
    return d.select("qid", "market", "query", tc.alias("token_count"))


def keyword_competition(valid_kw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per (market, keyword): bidders, bid spread and searches containing the keyword."""
    kw = valid_kw.groupBy("market", "keyword").agg(
        F.count(F.lit(1)).alias("bidders"),
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg(F.col("bid").cast("double")).alias("avg_bid"),
    )
    searches = tokens.groupBy("market", F.col("token").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    d = kw.join(searches, ["market", "keyword"], "left")
    return d.select(
        "market", "keyword", "bidders", "min_bid", "max_bid", "avg_bid", F.coalesce("searches", F.lit(0)).alias("searches")
    )


def advertisers_without_keywords(valid_adv: DataFrame, valid_kw: DataFrame, kw_status: DataFrame) -> DataFrame:
    has_kw = valid_kw.select("advertiser_id").distinct()
    rejected = kw_status.filter(F.col("status") != "valid").groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("rejected_keywords")
    )
    d = valid_adv.join(has_kw, "advertiser_id", "left_anti").join(rejected, "advertiser_id", "left")
    return d.select("advertiser_id", "market", "budget", F.coalesce("rejected_keywords", F.lit(0)).alias("rejected_keywords"))


def advertiser_reach(kw_counts: DataFrame, cands: DataFrame) -> DataFrame:
    c = cands.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("candidacies"),
        F.count(F.when(F.col("sum_bid") <= F.col("budget"), True)).alias("affordable"),
        F.sum("hits").alias("total_hits"),
        F.max("sum_bid").alias("max_sum_bid"),
    )
    d = kw_counts.select("advertiser_id", "market").join(c, "advertiser_id", "left")
    return d.select(
        "advertiser_id",
        "market",
        F.coalesce("candidacies", F.lit(0)).alias("candidacies"),
        F.coalesce("affordable", F.lit(0)).alias("affordable"),
        F.coalesce("total_hits", F.lit(0)).cast("long").alias("total_hits"),
        "max_sum_bid",
    )


def candidate_fanout_by_market(valid_q: DataFrame, cands: DataFrame, valid_adv: DataFrame) -> DataFrame:
    per_q = cands.groupBy("market", "qid").agg(F.count(F.lit(1)).alias("_n"))
    c = per_q.groupBy("market").agg(
        F.count(F.lit(1)).alias("with_candidate"), F.sum("_n").alias("candidates"), F.max("_n").alias("max_per_query")
    )
    q = valid_q.groupBy("market").agg(F.count(F.lit(1)).alias("queries"))
    a = valid_adv.groupBy("market").agg(F.count(F.lit(1)).alias("advertisers"))
    d = q.join(c, "market", "left").join(a, "market", "left")
    zero = F.lit(0).cast("long")
    return d.select(
        "market",
        "queries",
        F.coalesce("with_candidate", zero).alias("with_candidate"),
        F.coalesce("candidates", zero).cast("long").alias("candidates"),
        F.coalesce("max_per_query", zero).alias("max_per_query"),
        F.coalesce("advertisers", zero).alias("advertisers"),
    )


def token_vocabulary(tokens: DataFrame, valid_kw: DataFrame) -> DataFrame:
    """Per (market, token): searches containing it, occurrences, and bidders on it."""
    v = tokens.groupBy("market", "token").agg(F.count(F.lit(1)).alias("searches"), F.sum("tf").alias("occurrences"))
    b = valid_kw.groupBy("market", F.col("keyword").alias("token")).agg(F.count(F.lit(1)).alias("bidders"))
    d = v.join(b, ["market", "token"], "left")
    return d.select(
        "market", "token", "searches", F.col("occurrences").cast("long"), F.coalesce("bidders", F.lit(0)).alias("bidders")
    )
