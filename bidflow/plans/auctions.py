"""Auction jobs: opening-budget analysis, the six allocations, the whole batch
job with its outputs, restarts from saved state, and ledger reports."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.operators import allocation as A
from bidflow.operators import opening as O
from bidflow.operators import pacing as PC
from bidflow.operators import reports as R
from bidflow.operators import reserves as RP
from bidflow.operators.market_auction import allocate_searches
from bidflow.operators.rounds import allocate_in_rounds
from bidflow.plans.context import AuctionData
from bidflow.session import fresh_dir
from bidflow.sources import sinks
from bidflow.sources.versioned import latest_version, mark_published, read_version, write_version
from bidflow.schemas import LEDGER, LEDGER_COLUMNS

POLICY_LEDGER_COLUMNS = [c for c in LEDGER_COLUMNS if c != "policy"]

# ------------------------------------------------------------- opening budgets


def opening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.opening_scores(AuctionData(spark, data_dir).candidates)


def eligible_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    e = AuctionData(spark, data_dir).eligible
    return e.select("qid", "market", "advertiser_id", "sum_bid", "budget", "quality")


def opening_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return O.opening_top_k(AuctionData(spark, data_dir).candidates, k)


def second_price_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.second_price_at_opening(AuctionData(spark, data_dir).eligible)


def next_lower_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    d = O.next_lower_bid(AuctionData(spark, data_dir).eligible)
    return d.select("qid", "advertiser_id", "sum_bid", "next_lower_bid")


def lower_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.lower_bidders(AuctionData(spark, data_dir).eligible)


def keyword_reserve_prices(spark: SparkSession, data_dir: str, policy: str = "greedy_second") -> DataFrame:
    """The smallest bid to accept for each keyword so that second-price auctions earn most."""
    ctx = AuctionData(spark, data_dir)
    slots = next(p.num_ads for p in ctx.policies if p.name == policy)
    return RP.keyword_reserve_prices(ctx.kw_side, slots)


def pace_budgets(spark: SparkSession, data_dir: str, out_dir: str, policy: str = "greedy_first") -> DataFrame:
    """Write ``factors``, one per advertiser, and ``markets`` with each market's remaining error."""
    ctx = AuctionData(spark, data_dir)
    slots = next(p.num_ads for p in ctx.policies if p.name == policy)
    sinks.write_parquet(PC.repeated_searches(ctx.eligible), f"{out_dir}/searches")
    factors, markets = PC.pacing_factors(spark.read.parquet(f"{out_dir}/searches"), ctx.valid_adv, slots)
    sinks.write_parquet(markets, f"{out_dir}/markets")
    sinks.write_parquet(factors, f"{out_dir}/factors")
    return spark.read.parquet(f"{out_dir}/factors")


def budget_pacing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor on each advertiser's bids that makes its budget last while all rivals do the same."""
    return pace_budgets(spark, data_dir, fresh_dir(spark, "budget_pacing_factors"))


# ----------------------------------------------------------------- allocation


def allocate_policy(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    """The ledger of one policy over the whole log (k from the policy settings)."""
    ctx = AuctionData(spark, data_dir)
    chosen = [p for p in ctx.policies if p.name == policy]
    if not chosen:
        raise ValueError(f"policy {policy!r} is not in the policy settings")
    return ctx.ledger(chosen).select(*POLICY_LEDGER_COLUMNS)


def allocate_greedy_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "greedy_first")


def allocate_greedy_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "greedy_second")


def allocate_balance_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "balance_first")


def allocate_balance_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "balance_second")


def allocate_generalized_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "generalized_first")


def allocate_generalized_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_policy(spark, data_dir, "generalized_second")


def run_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    k_by_policy: dict[str, int] | None = None,
    qid_block: int | None = None,
) -> DataFrame:
    """The whole batch job into ``out_dir``.

    Writes rejected rows of the three feeds (``rejects/<feed>``), the ledger
    partitioned by policy (``ledger``), one text export per policy
    (``export/output_no=<n>``) and the closing state (``closing_state``);
    the ``_PUBLISHED`` marker is written last.  With ``qid_block``, the log is
    auctioned in blocks of that many ids, carrying account state between them
    (bounded memory per task for very large markets); the ledger is the same.
    """
    ctx = AuctionData(spark, data_dir)
    for feed, classified in (
        ("advertisers", ctx.adv_status),
        ("keywords", ctx.kw_status),
        ("search_queries", ctx.q_status),
    ):
        sinks.write_parquet(classified.filter(F.col("status") != "valid"), f"{out_dir}/rejects/{feed}")
    policies = A.with_slots(ctx.policies, k_by_policy)
    if qid_block:
        ledger = A.allocate_in_blocks(ctx.candidates, policies, ctx.valid_adv, f"{out_dir}/_work", qid_block)
    else:
        ledger = allocate_searches(ctx.terms, ctx.kw_side, policies)
    sinks.write_parquet(ledger, f"{out_dir}/ledger", partition_by=["policy"])
    ledger = spark.read.parquet(f"{out_dir}/ledger").select(*LEDGER_COLUMNS)
    sinks.write_policy_files(ledger, {p.name: p.output_no for p in policies}, f"{out_dir}/export")
    sinks.write_parquet(A.closing_state(ledger, ctx.valid_adv, policies), f"{out_dir}/closing_state")
    mark_published(spark, out_dir)
    return ledger


QID_BLOCK_CONF = "spark.bidflow.auction.qidBlock"


def run_all_policies_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feeds, auction every search under all six policies, publish all outputs.

    Setting ``spark.bidflow.auction.qidBlock`` auctions the log in blocks of
    that many qids (account state carried between blocks).
    """
    block = spark.conf.get(QID_BLOCK_CONF, None)
    return run_batch(spark, data_dir, fresh_dir(spark, "run_all_policies_batch"), qid_block=int(block) if block else None)


def run_shared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    qid_block: int | None = None,
    slices: int | None = None,
    max_rounds: int | None = None,
    market: int = 1,
) -> DataFrame:
    """Auction the log into ``out_dir`` with the searches of each market shared among tasks.

    For logs with one dominant market, or with a single one: feeds without a market column
    form market number ``market``.  The ledger equals that of ``run_batch`` for any
    ``qid_block`` (searches decided together; default: all), ``slices`` (tasks that share
    them) and ``max_rounds``.  ``rounds`` tells how often each slice of each block ran.
    If a block needs more than ``max_rounds``, the job fails and publishes nothing.
    """
    ctx = AuctionData(spark, data_dir, market)
    block = count()

    def in_rounds(cands: DataFrame, policies: list[A.Policy], opening_state: DataFrame | None = None, capped: bool = False) -> DataFrame:
        report = f"{out_dir}/rounds/block={next(block)}"
        return allocate_in_rounds(cands, policies, opening_state, capped, slices, max_rounds, report)

    if qid_block:
        ledger = A.allocate_in_blocks(ctx.candidates, ctx.policies, ctx.valid_adv, f"{out_dir}/_work", qid_block, allocate_block=in_rounds)
    else:
        ledger = in_rounds(ctx.candidates, ctx.policies)
    sinks.write_parquet(ledger, f"{out_dir}/ledger", partition_by=["policy"])
    mark_published(spark, out_dir)
    return spark.read.schema(LEDGER).parquet(f"{out_dir}/ledger").select(*LEDGER_COLUMNS)


def allocate_market_partitioned_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six auctions over the whole log, where busy markets are shared among tasks."""
    return run_shared(spark, data_dir, fresh_dir(spark, "allocate_market_partitioned_iterative"))


def allocate_custom_slots(
    spark: SparkSession,
    data_dir: str,
    k_by_policy: dict[str, int] | None = None,
) -> DataFrame:
    """All six auctions with caller-chosen slot counts (unnamed policies keep their settings)."""
    ctx = AuctionData(spark, data_dir)
    return ctx.ledger(A.with_slots(ctx.policies, k_by_policy or {})).select(*LEDGER_COLUMNS)


def allocate_single_market_range(
    spark: SparkSession, data_dir: str, market: int = 1, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """One market's searches with lo <= qid <= hi, all policies, from fresh budgets.

    Without bounds, the range spans the log.
    """
    ctx = AuctionData(spark, data_dir)
    searches = ctx.terms.filter((F.col("market") == market) & F.col("qid").between(*ctx.qid_range(lo, hi)))
    return ctx.ledger(searches=searches).select(*LEDGER_COLUMNS)


def closing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's balance and impression count after the whole log."""
    ctx = AuctionData(spark, data_dir)
    out = fresh_dir(spark, "closing_state")
    sinks.write_parquet(A.closing_state(ctx.ledger_stream, ctx.valid_adv, ctx.policies), out)
    return spark.read.parquet(out)


def upsert_state(carried: DataFrame, ledger: DataFrame) -> DataFrame:
    """Saved state merged with a run's ledger: accounts with ledger rows take the
    balance of their last row and add their rows to the count; others keep their row."""
    return A.merge_accounts(carried, ledger)


def resume(
    spark: SparkSession, data_dir: str, after_qid: int, state_base: str, ledger_path: str, until_qid: int | None = None
) -> DataFrame:
    """Restart after a stop at ``after_qid``: auction later searches, up to ``until_qid`` if given.

    Accounts open with the state that the last run with a smaller ``after_qid`` saved under
    ``state_base``, or with ``carried_state`` if there is none.  The ledger rows go to a
    folder of their own and the merged state to a version of its own, both named by
    ``after_qid``, so running again replaces this run's results and nothing else.
    """
    ctx = AuctionData(spark, data_dir)
    before = latest_version(spark, state_base, before=after_qid)
    saved = ctx.feeds.carried_state if before is None else read_version(spark, state_base, before)
    searches = ctx.terms.filter(F.col("qid") > after_qid)
    if until_qid is not None:
        searches = searches.filter(F.col("qid") <= until_qid)
    ledger = ctx.ledger(opening=A.opening_accounts(saved, ctx.valid_adv), searches=searches).select(*LEDGER_COLUMNS)
    sinks.write_parquet(ledger, f"{ledger_path}/after_qid={after_qid}", partition_by=["policy"])
    write_version(upsert_state(saved, ledger), state_base, after_qid)
    return ledger


def resume_from_carried_state(spark: SparkSession, data_dir: str, after_qid: int = 1_600_000) -> DataFrame:
    out = fresh_dir(spark, "resume_from_carried_state")
    led = resume(spark, data_dir, after_qid, f"{out}/state", f"{out}/ledger")
    return led


def upsert_account_state(spark: SparkSession, data_dir: str, after_qid: int = 1_600_000) -> DataFrame:
    out = fresh_dir(spark, "upsert_account_state")
    resume(spark, data_dir, after_qid, f"{out}/state", f"{out}/ledger")
    return read_version(spark, f"{out}/state", after_qid)


def export_policy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one numbered text file per policy and return its lines in order."""
    ctx = AuctionData(spark, data_dir)
    output_no = {p.name: p.output_no for p in ctx.policies}
    sinks.write_policy_files(ctx.full_ledger, output_no, f"{fresh_dir(spark, 'export_policy_files')}/export")
    numbered = sinks.number_lines(sinks.exported_columns(ctx.full_ledger, output_no))
    return numbered.select("policy", "output_no", "line_no", sinks.line_text().alias("line"))


# -------------------------------------------------------------------- reports


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.policy_comparison(ctx.full_ledger, ctx.policies)


def budget_exhaustion_report(spark: SparkSession, data_dir: str, threshold: float = 1.00) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.budget_exhaustion_report(ctx.ledger_stream, ctx.valid_adv, threshold)


def advertiser_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.advertiser_spend_summary(ctx.ledger_stream, ctx.valid_adv, ctx.policies)


def market_revenue_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.market_revenue_by_policy(ctx.ledger_stream, ctx.valid_q, ctx.policies)


def fill_rate_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.fill_rate_by_policy(ctx.full_ledger, ctx.valid_q, ctx.policies)


def win_rate_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.win_rate_by_advertiser(ctx.ledger_stream, ctx.candidates, ctx.policies)


def second_vs_first_price_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.second_vs_first_price_savings(ctx.ledger_stream, ctx.policies)


def spend_over_time_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.spend_over_time_by_policy(ctx.ledger_stream, ctx.valid_q)


def live_vs_offline_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = AuctionData(spark, data_dir)
    return R.live_vs_offline_agreement(ctx.impressions, ctx.full_ledger, ctx.valid_q)


def ledger_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline ledger revenue next to live billed revenue, per policy and day."""
    ctx = AuctionData(spark, data_dir)
    return R.ledger_reconciliation_by_day(ctx.ledger_stream, ctx.valid_q, ctx.charged_impressions)


def advertiser_daily_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each advertiser spends its budget, day by day, under each policy."""
    ctx = AuctionData(spark, data_dir)
    return R.advertiser_daily_pacing(ctx.ledger_stream, ctx.valid_q)
