"""The auctions of a whole log, where each task builds the candidates of its market.

A market's bids and searches travel to one partition, which every policy reads.
There each search is matched and auctioned in ascending qid by the rules of
``auction_pass``, so candidates are neither shuffled nor stored.

Balances only fall.  So an account that can no longer pay its lowest bid leaves the
match, and a candidate that is too dear when its stretch of searches begins is dropped
before the auctions.  Memory per task is the bids and accounts of one market.
"""

from __future__ import annotations

from functools import reduce
from math import expm1

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.functions.money import to_cents
from bidflow.operators import auction_pass as AP
from bidflow.operators import market_match as MM
from bidflow.operators.allocation import Policy, empty_ledger, ledger_rows
from bidflow.session import ship_code

STRETCH = 512  # searches matched together
WIDE = 32  # from so many candidates on, arrays are faster than lists


def account_rows(opening_state: DataFrame, policies: list[Policy]) -> DataFrame:
    """Saved accounts as rows of the match: policy, balance and impressions in ``amounts``."""
    names = [p.name for p in policies]
    index = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("policy")) - 1
    return opening_state.filter(F.col("policy").isin(names)).select(
        "market",
        F.lit(MM.ACCOUNT).alias("kind"),
        "advertiser_id",
        F.array(index, to_cents(F.col("balance")), F.col("impressions").cast("long")).alias("amounts"),
    )


def allocate_searches(terms: DataFrame, bids: DataFrame, policies: list[Policy], opening_state: DataFrame | None = None) -> DataFrame:
    """The ledger of ``allocation.allocate`` for all candidates of the searches.

    ``terms`` are searches (``matching.query_terms``), ``bids`` valid bids with their
    accounts (``matching.keyword_side``), and ``opening_state`` saved accounts.  If the
    searches have a ``day``, so has the ledger.
    """
    spark = terms.sparkSession
    active = [p for p in policies if p.num_ads > 0]
    dated = "day" in terms.columns
    if not active:
        return empty_ledger(spark).withColumns({"day": F.lit(None).cast("date")} if dated else {})
    ship_code(spark)
    rows = MM.search_rows(terms).unionByName(MM.bid_rows(bids), allowMissingColumns=True)
    if opening_state is not None:
        rows = rows.unionByName(account_rows(opening_state, active), allowMissingColumns=True)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.filter(F.col("market").isNotNull()).repartition(n, "market").sortWithinPartitions("market", "kind", "qid", "advertiser_id")

    def under(index: int, policy: Policy) -> DataFrame:
        def run(batches):
            yield from auction_batches(batches, index, policy)

        return rows.mapInArrow(run, AP.OUTPUT_SCHEMA + ", day date" * dated)

    return ledger_rows(reduce(DataFrame.unionAll, [under(i, p) for i, p in enumerate(active)]), active)


def auction_batches(batches, index: int, policy: Policy):
    """mapInArrow body: one policy's ledger of rows sorted by (market, kind, qid, advertiser_id)."""
    auction = None
    for (market,), bids, searches in MM.searches_with_bids(batches, ["market"]):
        if auction is None or auction.bids is not bids:
            auction = MarketAuction(market, bids, index, policy)
        for lo in range(0, searches.num_rows, STRETCH):
            auction.retire()
            for c in bids.match(searches.slice(lo, STRETCH)):
                auction.decide(c)
        if auction.shown:
            shown = AP.ledger_records(auction.shown)
            if "day" in searches.schema.names:
                at = np.searchsorted(searches.column("qid").to_numpy(), shown.column("qid").to_numpy())
                shown = shown.append_column("day", searches.column("day").take(pa.array(at)))
            yield shown
            auction.shown = []


class MarketAuction:
    """The accounts of one market under one policy; an account is known by its place in the bids."""

    def __init__(self, market: int, bids: MM.MarketBids, index: int, policy: Policy):
        self.market, self.bids, self.index, self.policy = market, bids, index, policy
        a = bids.accounts
        self.ids = a.column("advertiser_id").to_numpy()
        self.size = a.column("size").to_numpy()
        self.budget = MM.whole(a.column("budget"))
        self.rate = MM.whole(a.column("ctc"))  # basis points
        self.balance = self.budget.copy()
        self.impressions = np.zeros(len(self.ids), np.int64)
        for rows in bids.saved:
            of, balance, impressions = rows.column("amounts").flatten().to_numpy().reshape(-1, 3).T
            ids = rows.column("advertiser_id").to_numpy()
            at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
            mine = (of == index) & (self.ids[at] == ids)
            self.balance[at[mine]], self.impressions[at[mine]] = balance[mine], impressions[mine]
        self.lowest = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(self.lowest, bids.account, bids.cents)
        self.live = len(self.ids)
        self.shown: list[tuple] = []

    def retire(self) -> None:
        """Take the accounts that can't pay any of their bids out of the match."""
        live = self.balance >= self.lowest
        if live.sum() < self.live:
            self.live = live.sum()
            self.bids.keep(live)

    def scores(self, weight, bid, balance, budget):
        """The scores of ``auction_pass`` for arrays."""
        if self.policy.ranking == "greedy":
            return weight * bid
        if self.policy.ranking == "balance":
            return weight * balance
        return np.where(budget > 0, weight * bid * -np.expm1(-balance / np.maximum(budget, 1)), 0.0)

    def decide(self, c: MM.Candidates) -> None:
        """Auction some searches in order."""
        payable = c.cents <= self.balance[c.account]
        search, account, hits, cents = (x[payable] for x in (c.search, c.account, c.hits, c.cents))
        if not len(search):
            return
        weight = self.rate[account] / 10000 * hits / np.sqrt(self.size[account])
        starts = np.flatnonzero(np.append(True, search[1:] != search[:-1]))
        qids = c.searches.column("qid").take(pa.array(search[starts])).to_pylist()
        for qid, lo, hi in zip(qids, starts.tolist(), [*starts[1:].tolist(), len(search)]):
            find = self._few if hi - lo < WIDE else self._many
            entries, bids = find(account[lo:hi], cents[lo:hi], weight[lo:hi])
            if entries:
                self._show(qid, entries, bids, account[lo:hi], hits[lo:hi], cents[lo:hi])

    def _few(self, account, cents, weight) -> tuple[list, list]:
        """Entries to rank (negative score, advertiser_id, place) and all bids that can be paid."""
        entries, bids = [], []
        ranking = self.policy.ranking
        columns = (cents, self.balance[account], weight, self.ids[account], self.budget[account])
        for j, (bid, balance, w, advertiser, budget) in enumerate(zip(*(x.tolist() for x in columns))):
            if bid <= balance:
                if ranking == "greedy":
                    s = w * bid
                elif ranking == "balance":
                    s = w * balance
                else:
                    s = w * bid * -expm1(-balance / budget) if budget > 0 else 0.0
                entries.append((-s, advertiser, j))
                bids.append(bid)
        return entries, bids

    def _many(self, account, cents, weight) -> tuple[list, np.ndarray]:
        """The same for many candidates, without entries that surely miss the slots."""
        balance = self.balance[account]
        at = np.flatnonzero(cents <= balance)
        bids = cents[at]
        s = self.scores(weight[at], bids, balance[at], self.budget[account[at]])
        k = self.policy.num_ads
        if len(at) > k:
            last = np.partition(s, len(s) - k)[len(s) - k]
            near = s >= last * (1 - 1e-8)  # what rounding could hide is ranked exactly
            at, s = at[near], s[near]
        return list(zip((-s).tolist(), self.ids[account[at]].tolist(), at.tolist())), bids

    def _show(self, qid: int, entries: list, bids, account, hits, cents) -> None:
        """Rank, price and bill the ads of one search."""
        ranking = self.policy.ranking

        def exact(j):
            a = account[j]
            balance = int(self.balance[a])
            money = balance if ranking == "balance" else int(cents[j])
            return int(self.rate[a]) * int(hits[j]) * money, int(self.size[a]), balance, int(self.budget[a])

        for rank, (_, advertiser, j) in enumerate(AP.rank_top(entries, self.policy.num_ads, ranking, exact), 1):
            a, price = account[j], int(cents[j])
            if self.policy.pricing == "second":
                if isinstance(bids, list):
                    price = max((b for b in bids if b < price), default=price)
                else:
                    price = int(bids.max(where=bids < price, initial=-1)) if (bids < price).any() else price
            shown = int(self.impressions[a]) + 1
            charge = price if self.rate[a] >= ((shown - 1) % 100 + 1) * 100 else 0
            balance = int(self.balance[a]) - charge
            self.impressions[a], self.balance[a] = shown, balance
            self.shown.append((self.index, self.market, qid, rank, advertiser, balance, int(self.budget[a]), shown, charge))
