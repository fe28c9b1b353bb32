"""Billing the live ad server's impression log.

Impressions are numbered per (policy, advertiser) in the order qid, slot,
impression_id.  The counter cycles 1..100 and an impression is charged when
100 x ctc >= counter, so the first floor(100 x ctc) of every hundred are
billed.  Running numbers and balances use ``blocked_running``, so an
advertiser holding a large share of the log is still scanned in parallel
blocks of qid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.money import billable, charge_amount, cycle_counter
from bidflow.functions.time import utc_day
from bidflow.operators.scan import blocked_running
from bidflow.schemas import MONEY

SERVED_COLS = ["impression_id", "policy", "qid", "slot", "advertiser_id", "price", "served_at"]
ACCOUNT = ["policy", "advertiser_id"]
BILLING_ORDER = ["qid", "slot", "impression_id"]
# qid span of one scan block: bounds the rows one task scans for one account
DEFAULT_QID_BLOCK = 1 << 20


def dedupe_served_ads(served: DataFrame) -> DataFrame:
    """One row per impression_id with the number of times it was logged."""
    return served.groupBy(*SERVED_COLS).agg(F.count(F.lit(1)).alias("copies"))


def impressions(served: DataFrame) -> DataFrame:
    return dedupe_served_ads(served).drop("copies")


def impression_counter(imps: DataFrame, qid_block: int = DEFAULT_QID_BLOCK) -> DataFrame:
    """Running impression number per account and the cyclic 1..100 counter."""
    d = blocked_running(
        imps,
        ACCOUNT,
        F.floor(F.col("qid") / qid_block),
        [F.col(c) for c in BILLING_ORDER],
        F.lit(1).cast("long"),
        "sum",
        "impression_no",
    )
    return d.withColumn("impression_no", F.col("impression_no").cast("long")).withColumn(
        "counter", cycle_counter(F.col("impression_no"))
    )


def billable_impressions(counted: DataFrame, valid_adv: DataFrame) -> DataFrame:
    """Counted impressions of valid advertisers with their ctc and billable flag."""
    adv = valid_adv.select("advertiser_id", "ctc", "budget")
    d = counted.join(adv, "advertiser_id")
    return d.withColumn("billable", billable(F.col("ctc"), F.col("counter")))


def charges(billed: DataFrame) -> DataFrame:
    return billed.withColumn("charge", charge_amount(F.col("price"), F.col("billable")))


def bill_served_ads(charged: DataFrame, qid_block: int = DEFAULT_QID_BLOCK) -> DataFrame:
    """Running balance after each impression: budget minus all charges so far."""
    d = blocked_running(
        charged, ACCOUNT, F.floor(F.col("qid") / qid_block), [F.col(c) for c in BILLING_ORDER], F.col("charge"), "sum", "_spent"
    )
    d = d.withColumn("balance", (F.col("budget") - F.col("_spent")).cast(MONEY)).drop("_spent")
    return d.withColumn("overdrawn", F.col("balance") < 0)


def balance_before_impression(billed_log: DataFrame) -> DataFrame:
    """Balance as it stood before the impression's search (same for one search's impressions).

    It is the balance after the account's first impression of that search
    plus that impression's charge; the window only spans one (account, search).
    """
    w = Window.partitionBy("policy", "advertiser_id", "qid").orderBy("slot", "impression_id")
    first = F.first(F.col("balance") + F.col("charge")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return billed_log.select("impression_id", "policy", "advertiser_id", "qid", first.cast(MONEY).alias("balance_before"))


def overspend_check(billed_log: DataFrame) -> DataFrame:
    """Accounts whose charges exceed the budget, with the impression that first overdrew them."""
    first = F.min(F.when(F.col("overdrawn"), F.struct("qid", "slot", "impression_id")))
    g = billed_log.groupBy("policy", "advertiser_id", "budget").agg(
        F.sum("charge").cast(MONEY).alias("spent"), first.alias("_first")
    )
    g = g.filter(F.col("spent") > F.col("budget"))
    return g.select(
        "policy",
        "advertiser_id",
        "budget",
        "spent",
        (F.col("spent") - F.col("budget")).cast(MONEY).alias("overspend"),
        F.col("_first.impression_id").alias("first_overdrawn_id"),
        F.col("_first.qid").alias("first_overdrawn_qid"),
    )


def daily_spend_by_advertiser(charged: DataFrame) -> DataFrame:
    d = charged.withColumn("day", utc_day(F.col("served_at")))
    return d.groupBy("policy", "advertiser_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("billable"), True)).alias("billed"),
        F.sum("charge").cast(MONEY).alias("spend"),
    )


def arm_revenue_by_day(imps: DataFrame, charged: DataFrame) -> DataFrame:
    """Per live arm and UTC day: searches, impressions, advertisers and revenue."""
    c = charged.select("impression_id", F.col("charge").alias("_charge"))
    d = imps.join(c, "impression_id", "left").withColumn("day", utc_day(F.col("served_at")))
    return d.groupBy("policy", "day").agg(
        F.count_distinct("qid").alias("searches"),
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("advertiser_id").alias("advertisers"),
        F.coalesce(F.sum("_charge"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def slot_position_stats(charged: DataFrame) -> DataFrame:
    return charged.groupBy("policy", "slot").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        (F.count(F.when(F.col("billable"), True)) / F.count(F.lit(1))).alias("billed_share"),
    )


def served_ads_orphans(imps: DataFrame, advertisers: DataFrame, search_queries: DataFrame) -> DataFrame:
    """Impressions naming an advertiser or a search that no feed row has."""
    adv = advertisers.select("advertiser_id").distinct().withColumn("_adv", F.lit(True))
    qs = search_queries.select("qid").distinct().withColumn("_q", F.lit(True))
    d = imps.select("impression_id", "policy", "qid", "advertiser_id")
    d = d.join(adv, "advertiser_id", "left").join(qs, "qid", "left")
    no_adv, no_q = F.col("_adv").isNull(), F.col("_q").isNull()
    reason = F.when(no_adv & no_q, "both").when(no_adv, "unknown_advertiser").when(no_q, "unknown_search")
    return d.filter(no_adv | no_q).select("impression_id", "policy", "qid", "advertiser_id", reason.alias("reason"))


def competitor_overlap(imps: DataFrame) -> DataFrame:
    """How often each pair of advertisers was shown on one page (a search under a policy), from both sides.

    An advertiser's place is its smallest slot on the page.  Pairs come from each
    page's short list of ads and are counted before the shuffle.
    """
    shown = imps.groupBy("policy", "qid", "advertiser_id").agg(F.min("slot").alias("place"))
    pages = shown.groupBy("advertiser_id").agg(F.count("*").alias("pages"))
    lists = shown.groupBy("policy", "qid").agg(F.sort_array(F.collect_list(F.struct("advertiser_id", "place"))).alias("ads"))
    later = F.transform("ads", lambda a, i: F.transform(F.slice("ads", i + 2, F.size("ads")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = lists.filter(F.size("ads") > 1).select(F.explode(F.flatten(later)).alias("p")).select("p.*")
    counts = pairs.groupBy(F.col("a.advertiser_id").alias("a"), F.col("b.advertiser_id").alias("b")).agg(
        F.count("*").alias("shared"), F.count_if(F.col("a.place") < F.col("b.place")).alias("a_above"), F.count_if(F.col("b.place") < F.col("a.place")).alias("b_above")
    )
    sides = [F.struct(F.col(x).alias("advertiser_id"), F.col(y).alias("rival_id"), F.col(f"{y}_above").alias("above")) for x, y in ("ab", "ba")]
    both = counts.select("shared", F.explode(F.array(*sides)).alias("s")).select("s.*", "shared").join(pages, "advertiser_id")
    return both.select(
        "advertiser_id", "rival_id", "pages", "shared", (F.col("shared") / F.col("pages")).alias("overlap"), (F.col("above") / F.col("shared")).alias("rival_above")
    )
