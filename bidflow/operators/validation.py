"""Validation of the three feeds.

Every classifier returns one row per *distinct* input row (rows equal in all
columns, nulls equal) with ``copies`` (how often it occurs) and ``status``,
the first rule that applies.  A key that occurs in two or more distinct rows
is a ``duplicate_key`` in all of them: no copy is preferred.

Distinct rows come from a ``groupBy`` over all columns, which combines copies
on the map side before the shuffle, so a row repeated millions of times costs
one partial row per task.  The downstream jobs use the cheaper ``valid_*``
functions, which find keys whose rows are all identical with one partially
aggregated ``groupBy`` on the key and give the same valid rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.functions.text import MAX_KEYWORD_CHARS, MAX_QUERY_CHARS

ADVERTISER_COLS = ["advertiser_id", "market", "budget", "ctc"]
KEYWORD_COLS = ["advertiser_id", "market", "keyword", "bid"]
QUERY_COLS = ["qid", "market", "ts", "received_at", "query"]
STATE_COLS = ["policy", "advertiser_id", "balance", "impressions"]


def _status(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("valid"))


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct row with its number of copies (nulls compare equal)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def with_variants(distinct: DataFrame, key: list[str], nullable: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_variants``: how many distinct rows share the row's key.

    A partial aggregate per key joined back on the key, so a key with very
    many variants is split by the join's skew handling instead of landing in
    one window partition.  Key columns listed in ``nullable`` match null to
    null; the others are never null.
    """
    counts = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"))
    if not nullable:
        return distinct.join(counts, key)
    cond = reduce(
        lambda a, b: a & b,
        [distinct[k].eqNullSafe(counts[k]) if k in nullable else distinct[k] == counts[k] for k in key],
    )
    return distinct.join(counts, cond).select(distinct["*"], counts["_variants"])


def uniform_keys(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key whose rows are all identical, carrying that common row.

    Per value column: all null, or no null and min == max.  Every aggregate is
    partial, so a hot key is combined on the map side.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in values:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_c_{c}")]
    g = df.groupBy(*key).agg(*aggs)
    same = [
        (F.col(f"_c_{c}") == 0) | ((F.col(f"_c_{c}") == F.col("_n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}")))
        for c in values
    ]
    cond = reduce(lambda a, b: a & b, same) if same else F.lit(True)
    return g.filter(cond).select(*key, *[F.col(f"_lo_{c}").alias(c) for c in values], F.col("_n").alias("copies"))


def validate_rows(
    df: DataFrame,
    cols: list[str],
    key: list[str],
    rules: list[tuple[Column, str]],
    before_key: list[tuple[Column, str]] | None = None,
    nullable_key: tuple[str, ...] = (),
) -> DataFrame:
    """Classify distinct rows of ``df``: one row per distinct row with ``copies``
    and ``status``, the first rule that applies.

    ``before_key`` rules are checked before the key rule, then
    ``duplicate_key`` (the key occurs in two or more distinct rows), then
    ``rules``; a row that passes all of them is ``valid``.
    """
    d = with_variants(distinct_rows(df.select(*cols), cols), key, nullable_key)
    status = _status((before_key or []) + [(F.col("_variants") > 1, "duplicate_key")] + rules)
    return d.select(*cols, "copies", status.alias("status"))


# ---------------------------------------------------------------- advertisers


def _advertiser_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("budget").isNull(), "null_budget"),
        (F.col("ctc").isNull(), "null_ctc"),
        (F.col("budget") < 0, "negative_budget"),
        ((F.col("ctc") < 0) | (F.col("ctc") > 1), "ctc_out_of_range"),
    ]


def validate_advertisers(advertisers: DataFrame) -> DataFrame:
    """Classify distinct advertiser rows: duplicate_key, null_budget, null_ctc,
    negative_budget, ctc_out_of_range or valid.  Budget 0 and ctc 0 or 1 are valid."""
    return validate_rows(advertisers, ADVERTISER_COLS, ["advertiser_id"], _advertiser_rules())


def valid_advertisers(advertisers: DataFrame) -> DataFrame:
    """The valid advertisers (advertiser_id, market, budget, ctc), one row each."""
    u = uniform_keys(advertisers, ["advertiser_id"], ["market", "budget", "ctc"])
    ok = reduce(lambda a, b: a & b, [~c for c, _ in _advertiser_rules()])
    return u.filter(ok).select(*ADVERTISER_COLS)


# ------------------------------------------------------------------- keywords


def _keyword_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("bid").isNull(), "null_bid"),
        (F.col("bid") < 0, "negative_bid"),
        (F.length("keyword") > MAX_KEYWORD_CHARS, "keyword_too_long"),
    ]


def _with_advertiser_flag(df: DataFrame, valid_adv: DataFrame) -> DataFrame:
    ids = valid_adv.select(F.col("advertiser_id"), F.lit(True).alias("_known"))
    return df.join(ids, "advertiser_id", "left")


def validate_keywords(keywords: DataFrame, valid_adv: DataFrame) -> DataFrame:
    """Classify distinct keyword rows: null_keyword, duplicate_key, null_bid,
    negative_bid, keyword_too_long, orphan (advertiser not valid) or valid."""
    known = _with_advertiser_flag(keywords.select(*KEYWORD_COLS), valid_adv)
    d = validate_rows(
        known,
        KEYWORD_COLS + ["_known"],
        ["advertiser_id", "keyword"],
        _keyword_rules() + [(F.col("_known").isNull(), "orphan")],
        before_key=[(F.col("keyword").isNull(), "null_keyword")],
        nullable_key=("keyword",),
    )
    return d.select(*KEYWORD_COLS, "copies", "status")


def valid_keywords(keywords: DataFrame, valid_adv: DataFrame) -> DataFrame:
    """Valid keyword bids joined to their (valid) advertiser.

    Columns: advertiser_id, market (the advertiser's), keyword, bid, budget, ctc.
    """
    u = uniform_keys(keywords.filter(F.col("keyword").isNotNull()), ["advertiser_id", "keyword"], ["market", "bid"])
    ok = reduce(lambda a, b: a & b, [~c for c, _ in _keyword_rules()])
    u = u.filter(ok).select("advertiser_id", "keyword", "bid")
    return u.join(valid_adv, "advertiser_id").select(
        "advertiser_id", "market", "keyword", "bid", "budget", "ctc"
    )


# ------------------------------------------------------------- search queries


def validate_search_queries(search_queries: DataFrame) -> DataFrame:
    """Classify distinct search-log rows: duplicate_key (qid in two or more
    distinct rows), query_too_long (over 400 code points) or valid."""
    return validate_rows(search_queries, QUERY_COLS, ["qid"], [(F.length("query") > MAX_QUERY_CHARS, "query_too_long")])


def _uniform_searches(search_queries: DataFrame) -> DataFrame:
    """One row per qid whose rows are all identical.

    Rows are dealt by qid first: hardly any qid repeats, and an aggregate made before
    the shuffle would send the least and the greatest value of every column.
    """
    return uniform_keys(search_queries.repartition("qid"), ["qid"], ["market", "ts", "received_at", "query"])


def valid_queries(search_queries: DataFrame) -> DataFrame:
    """The valid searches, one row per qid (exact re-deliveries collapsed)."""
    u = _uniform_searches(search_queries)
    ok = F.col("query").isNull() | (F.length("query") <= MAX_QUERY_CHARS)
    return u.filter(ok).select(*QUERY_COLS)


def dedupe_search_queries(search_queries: DataFrame) -> DataFrame:
    """One row per qid whose rows are all identical; conflicting qids are left out."""
    return _uniform_searches(search_queries).select(*QUERY_COLS)


def select_queries_range(valid_q: DataFrame, lo: int, hi: int) -> DataFrame:
    """Valid searches with lo <= qid <= hi (the filter reaches the Parquet scan)."""
    return valid_q.filter(F.col("qid").between(lo, hi))


# -------------------------------------------------------------- carried state


def validate_carried_state(state: DataFrame, valid_adv: DataFrame, policy_names: list[str]) -> DataFrame:
    """Classify saved account rows: unknown_policy, unknown_advertiser, negative,
    above_budget or valid."""
    adv = valid_adv.select("advertiser_id", F.col("budget").alias("_budget"), F.lit(True).alias("_known"))
    d = state.select(*STATE_COLS).join(adv, "advertiser_id", "left")
    status = _status(
        [
            (~F.col("policy").isin(list(policy_names)), "unknown_policy"),
            (F.col("_known").isNull(), "unknown_advertiser"),
            ((F.col("balance") < 0) | (F.col("impressions") < 0), "negative"),
            (F.col("balance") > F.col("_budget"), "above_budget"),
        ]
    )
    return d.select(*STATE_COLS, status.alias("status"))


# ---------------------------------------------------------------- references


def keyword_reference_check(keywords: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Advertiser ids named by keyword rows but absent from every advertiser row."""
    missing = keywords.join(advertisers.select("advertiser_id").distinct(), "advertiser_id", "left_anti")
    return missing.groupBy("advertiser_id").agg(
        F.min("market").alias("market"),
        F.count(F.lit(1)).alias("keyword_rows"),
        F.count_distinct("keyword").alias("distinct_keywords"),
    )


def rejects_summary(adv_status: DataFrame, kw_status: DataFrame, q_status: DataFrame) -> DataFrame:
    """Per feed and status: distinct rows, input rows and distinct keys."""

    def summarise(df: DataFrame, feed: str, key: list[str]) -> DataFrame:
        key_expr = F.struct(*key) if len(key) > 1 else F.col(key[0])
        return df.groupBy("status").agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("copies").cast("long").alias("rows"),
            F.count_distinct(key_expr).alias("keys"),
        ).select(F.lit(feed).alias("feed"), "status", "distinct_rows", "rows", "keys")

    return (
        summarise(adv_status, "advertisers", ["advertiser_id"])
        .unionByName(summarise(kw_status, "keywords", ["advertiser_id", "keyword"]))
        .unionByName(summarise(q_status, "search_queries", ["qid"]))
    )


def require_valid_rows(summary_rows: list, feeds=("advertisers", "keywords", "search_queries")) -> None:
    """Fail a load when a feed has no valid row (takes the small summary's rows)."""
    valid = {r["feed"] for r in summary_rows if r["status"] == "valid" and r["rows"] > 0}
    missing = [f for f in feeds if f not in valid]
    if missing:
        raise ValueError(f"no valid rows in feed(s): {', '.join(missing)}")
