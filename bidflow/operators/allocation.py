"""Budget-constrained allocation of ad slots over a whole search log.

``allocate`` turns candidates into a ledger under any set of policies:

* candidates that can never be afforded (sum_bid above the opening balance,
  which only falls) are dropped;
* opening account state, when given, is unioned into the same stream as
  ``kind = 0`` rows, so it travels with its market without a join;
* the stream is hash-partitioned by market once, and every policy reads that
  same shuffle, sorted by (market, kind, qid, advertiser_id);
* ``mapInArrow`` walks each partition in that order (``auction_pass``) and
  emits one ledger row per ad shown.

Different markets and different policies are independent, so they run in
parallel; a market's six policies go to different tasks.  Memory per task is
the accounts of one market plus one Arrow batch: Spark's sort spills, and the
walker never holds a group's candidates.  The pass is deterministic (the sort
is total), so a lost task recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.functions.money import basis_points, from_cents, to_cents
from bidflow.operators import auction_pass as AP
from bidflow.schemas import LEDGER, LEDGER_COLUMNS
from bidflow.session import ship_code

MAX_POLICIES = 64


@dataclass(frozen=True)
class Policy:
    name: str
    ranking: str
    pricing: str
    num_ads: int
    output_no: int


def read_policies(policy_settings: DataFrame) -> list[Policy]:
    """Collect the policy settings: a fixed, tiny table (checked to be so)."""
    rows = policy_settings.select("policy", "ranking", "pricing", "num_ads", "output_no").limit(MAX_POLICIES + 1).collect()
    if len(rows) > MAX_POLICIES:
        raise ValueError("policy_settings is a settings table of a few rows")
    out = [Policy(r["policy"], r["ranking"], r["pricing"], int(r["num_ads"]), int(r["output_no"])) for r in rows]
    for p in out:
        if p.ranking not in ("greedy", "balance", "generalized") or p.pricing not in ("first", "second"):
            raise ValueError(f"unknown rule in policy {p.name}: {p.ranking}/{p.pricing}")
    return sorted(out, key=lambda p: p.output_no)


def with_slots(policies: list[Policy], k_by_policy: dict[str, int] | None) -> list[Policy]:
    """Replace num_ads for the named policies (slot counts must be >= 0)."""
    if not k_by_policy:
        return policies
    unknown = set(k_by_policy) - {p.name for p in policies}
    if unknown:
        raise ValueError(f"unknown policies: {sorted(unknown)}")
    out = []
    for p in policies:
        k = int(k_by_policy.get(p.name, p.num_ads))
        if k < 0:
            raise ValueError("slot counts must be >= 0")
        out.append(Policy(p.name, p.ranking, p.pricing, k, p.output_no))
    return out


def pass_input(
    cands: DataFrame, policies: list[Policy], opening_state: DataFrame | None, capped: bool = False, shared: bool = False
) -> DataFrame:
    """Rows of the ordered pass, all non-null int64 so Arrow hands the pass exact values.

    ``policy`` is the policy's index; opening-state rows (kind 0) carry the
    balance in ``bid_cents`` and the impression count in ``hits``.  Candidates come
    once per policy, or if ``shared``, once for all (``AP.EVERY_POLICY``).
    """
    names = [p.name for p in policies]
    policy = F.lit(AP.EVERY_POLICY).cast("long") if shared else F.explode(F.array(*[F.lit(i).cast("long") for i in range(len(names))]))
    c = cands.select(
        "market",
        policy.alias("policy"),
        F.lit(1).cast("long").alias("kind"),
        "qid",
        "advertiser_id",
        F.col("hits").cast("long").alias("hits"),
        F.col("keyword_count").cast("long").alias("keyword_count"),
        basis_points(F.col("ctc")).alias("ctc_bp"),
        to_cents(F.col("sum_bid")).alias("bid_cents"),
        to_cents(F.col("budget")).alias("budget_cents"),
        (F.col("ctc").cast("double") * F.col("hits") / F.sqrt(F.col("keyword_count").cast("double"))).alias("weight"),
    )
    if opening_state is None or capped:
        # accounts open at their budget or less and balances only fall: other bids are never affordable
        c = c.filter(F.col("bid_cents") <= F.col("budget_cents"))
    if opening_state is None:
        return c
    index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    s = opening_state.filter(F.col("policy").isin(names)).select(
        "market",
        index[F.col("policy")].cast("long").alias("policy"),
        "advertiser_id",
        basis_points(F.col("ctc")).alias("ctc_bp"),
        to_cents(F.col("budget")).alias("budget_cents"),
        to_cents(F.col("balance")).alias("balance_cents"),
        F.col("impressions").cast("long").alias("impressions"),
    )
    return account_rows(s).unionByName(c)


def account_rows(accounts: DataFrame) -> DataFrame:
    """Opening accounts (money in cents) as rows of the ordered pass."""
    return accounts.select(
        "market",
        "policy",
        F.lit(0).cast("long").alias("kind"),
        F.lit(0).cast("long").alias("qid"),
        "advertiser_id",
        F.col("impressions").alias("hits"),
        F.lit(0).cast("long").alias("keyword_count"),
        "ctc_bp",
        F.col("balance_cents").alias("bid_cents"),
        "budget_cents",
        F.lit(0.0).alias("weight"),
    )


def run_pass(rows: DataFrame, settings: dict[int, tuple[str, str, int]], num_partitions: int | None = None) -> DataFrame:
    """Walk the rows of each (market, policy) in order; money stays in cents."""
    spark = rows.sparkSession
    ship_code(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "market", "policy").sortWithinPartitions("market", "policy", "kind", "qid", "advertiser_id")

    def run(batches):
        yield from AP.run_sorted_batches(batches, settings)

    return rows.mapInArrow(run, AP.OUTPUT_SCHEMA)


def run_policies(rows: DataFrame, settings: dict[int, tuple[str, str, int]], num_partitions: int | None = None) -> DataFrame:
    """Walk the rows of each market in order, once per policy; ``rows`` hold shared candidates.

    The policies' plans differ only above the shuffle, so Spark writes it once.
    """
    spark = rows.sparkSession
    ship_code(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "market").sortWithinPartitions("market", "kind", "qid", "advertiser_id")

    def under(policy: int) -> DataFrame:
        def run(batches):
            yield from AP.run_sorted_batches(AP.of_policy(batches, policy), {policy: settings[policy]})

        return rows.mapInArrow(run, AP.OUTPUT_SCHEMA)

    return reduce(DataFrame.unionAll, map(under, settings))


def ledger_rows(shown: DataFrame, policies: list[Policy]) -> DataFrame:
    """The ledger of the pass's output, with policy names and money, and days if it has them."""
    names = F.array(*[F.lit(p.name) for p in policies])
    return shown.select(
        F.element_at(names, (F.col("policy") + 1).cast("int")).alias("policy"),
        "market",
        "qid",
        "rank",
        "advertiser_id",
        from_cents(F.col("balance_cents")).alias("balance"),
        from_cents(F.col("budget_cents")).alias("budget"),
        "impression_no",
        from_cents(F.col("charge_cents")).alias("charge"),
        *[c for c in shown.columns if c == "day"],
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def allocate(
    cands: DataFrame,
    policies: list[Policy],
    opening_state: DataFrame | None = None,
    num_partitions: int | None = None,
    capped: bool = False,
) -> DataFrame:
    """The ledger of every policy: one row per ad shown.

    ``cands``: candidate rows (qid, market, advertiser_id, hits, sum_bid,
    keyword_count, budget, ctc).  ``opening_state``: optional saved accounts
    (policy, advertiser_id, market, budget, ctc, balance, impressions);
    accounts without a row open at their budget with no impressions.
    ``capped`` states that no saved balance exceeds its budget, so that bids
    above the budget are dropped before the shuffle.
    """
    active = [p for p in policies if p.num_ads > 0]
    if not active:
        return empty_ledger(cands.sparkSession)
    settings = {i: (p.ranking, p.pricing, p.num_ads) for i, p in enumerate(active)}
    rows = pass_input(cands, active, opening_state, capped, shared=True)
    return ledger_rows(run_policies(rows, settings, num_partitions), active)


def opening_accounts(carried_state: DataFrame, valid_adv: DataFrame) -> DataFrame:
    """Saved accounts of valid advertisers, with market, budget and ctc attached."""
    return carried_state.select("policy", "advertiser_id", "balance", "impressions").join(
        valid_adv.select("advertiser_id", "market", "budget", "ctc"), "advertiser_id"
    )


def initial_state(valid_adv: DataFrame, policies: list[Policy]) -> DataFrame:
    """Every valid advertiser under every policy at its full budget with no impressions."""
    names = [p.name for p in policies]
    return valid_adv.select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("policy"),
        "advertiser_id",
        "market",
        "budget",
        F.col("budget").alias("balance"),
        F.lit(0).cast("long").alias("impressions"),
    )


def closing_state(ledger: DataFrame, valid_adv: DataFrame, policies: list[Policy], opening: DataFrame | None = None) -> DataFrame:
    """Balance and impression count of every (policy, valid advertiser) after a run.

    impressions is the total count (opening count plus ledger rows); spent is
    the sum of this run's charges; last_qid the last search that showed it.
    """
    base = initial_state(valid_adv, policies).drop("balance", "impressions")
    if opening is not None:
        base = base.join(
            opening.select("policy", "advertiser_id", F.col("balance").alias("_open_bal"), F.col("impressions").alias("_open_imp")),
            ["policy", "advertiser_id"],
            "left",
        )
    else:
        base = base.withColumn("_open_bal", F.lit(None).cast("decimal(18,2)")).withColumn("_open_imp", F.lit(None).cast("long"))
    agg = ledger.groupBy("policy", "advertiser_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("charge").alias("_spent"), F.max("qid").alias("last_qid")
    )
    j = base.join(agg, ["policy", "advertiser_id"], "left")
    opening_balance = F.coalesce(F.col("_open_bal"), F.col("budget"))
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(18,2)")
    return j.select(
        "policy",
        "advertiser_id",
        "market",
        "budget",
        (opening_balance - spent).cast("decimal(18,2)").alias("balance"),
        (F.coalesce(F.col("_open_imp"), F.lit(0)) + F.coalesce(F.col("_rows"), F.lit(0))).cast("long").alias("impressions"),
        spent.alias("spent"),
        "last_qid",
    )


def merge_accounts(accounts: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """Saved accounts (policy, advertiser_id, balance, impressions) updated by a ledger:
    accounts shown take the balance of their last row and add their rows to the count."""
    last = ledger.groupBy("policy", "advertiser_id").agg(
        F.max_by("balance", "qid").alias("_bal"), F.count(F.lit(1)).alias("_rows")
    )
    if accounts is None:
        return last.select("policy", "advertiser_id", F.col("_bal").alias("balance"), F.col("_rows").cast("long").alias("impressions"))
    d = accounts.select("policy", "advertiser_id", "balance", "impressions").join(last, ["policy", "advertiser_id"], "full")
    return d.select(
        "policy",
        "advertiser_id",
        F.coalesce("_bal", "balance").alias("balance"),
        (F.coalesce("impressions", F.lit(0)) + F.coalesce("_rows", F.lit(0))).cast("long").alias("impressions"),
    )


def allocate_in_blocks(
    cands: DataFrame,
    policies: list[Policy],
    valid_adv: DataFrame,
    work_dir: str,
    qid_block: int,
    opening_accounts_df: DataFrame | None = None,
    allocate_block: Callable[..., DataFrame] = allocate,
) -> DataFrame:
    """The same ledger as ``allocate``, computed one block of ``qid_block`` ids at a time.

    Each block runs the ordered pass from the accounts left by the blocks
    before it, and only the accounts that appear in the block are sent to it,
    so a task's memory is bounded by the accounts active in one block rather
    than by a whole market.  Candidates are written once partitioned by
    block (later reads prune to one block); each block's ledger and the
    merged accounts are written under ``work_dir`` before the next block
    starts, which also cuts the lineage.  ``allocate_block`` auctions one block,
    with the arguments of ``allocate``.
    """
    spark = cands.sparkSession
    blocked = cands.withColumn("_block", F.floor(F.col("qid") / qid_block).cast("long"))
    blocked.write.mode("overwrite").partitionBy("_block").parquet(f"{work_dir}/candidates")
    stored = spark.read.parquet(f"{work_dir}/candidates")
    blocks = sorted(r["_block"] for r in stored.select("_block").distinct().collect())  # one row per block
    accounts = None
    if opening_accounts_df is not None:
        accounts = opening_accounts_df.select("policy", "advertiser_id", "balance", "impressions")
    for i, b in enumerate(blocks):
        block = stored.filter(F.col("_block") == b).drop("_block")
        opening = None
        if accounts is not None:
            active = block.select("advertiser_id").distinct()
            opening = opening_accounts(accounts.join(active, "advertiser_id", "left_semi"), valid_adv)
        led = allocate_block(block, policies, opening_state=opening, capped=opening_accounts_df is None)
        led.write.mode("overwrite").parquet(f"{work_dir}/ledger/_block={b}")
        led = spark.read.parquet(f"{work_dir}/ledger/_block={b}")
        merge_accounts(accounts, led).write.mode("overwrite").parquet(f"{work_dir}/accounts/v={i}")
        accounts = spark.read.parquet(f"{work_dir}/accounts/v={i}")
    if not blocks:
        return allocate(cands.limit(0), policies)
    return spark.read.parquet(f"{work_dir}/ledger").drop("_block").select(*LEDGER_COLUMNS)
