"""The ordered auction pass of one (market, policy) stream of candidates.

Searches of a market must be decided one at a time in ascending qid, because a
charge changes the balance that decides later auctions.  Spark partitions the
candidates by (market, policy) and sorts each partition; this module walks a
partition's Arrow batches in that order, keeping only the accounts of the
current (market, policy) in memory.

For one search, using balances from before it:

1. eligible: sum_bid <= balance (whole cents, exact at equality);
2. rank eligible candidates by score descending, then advertiser_id ascending,
   and keep the first k;
3. price: first price is the own sum_bid; second price is the largest eligible
   sum_bid strictly below it (losers included), else the own sum_bid;
4. bill: the winner's impression number n rises by 1 and the impression is
   charged when 100 x ctc >= ((n - 1) mod 100) + 1.

Columns move between Arrow and Python lists directly (``mapInArrow``), with
no pandas layer, and a search whose rows straddle two Arrow batches is carried
over to the next one.

Scores are compared exactly.  The factor 1/sqrt(query_norm_sq) is common to a
search and dropped, leaving weight = ctc x hits / sqrt(keyword_count) times
the bid (greedy), the balance (balance) or the bid times
1 - exp(-balance / budget) (generalized).  Floating-point scores order the
candidates; near ties (relative gap under 1e-9) are settled exactly: with
n = ctc_bp x hits x cents, greedy and balance compare n^2 / keyword_count as
integers, and generalized compares its two factors by cross-multiplication,
or 50-digit decimals when both factors differ.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from decimal import Context, Decimal
from functools import cmp_to_key

import pyarrow as pa
import pyarrow.compute as pc

# Columns of the pass input (cents are whole cents, rates basis points).
INPUT_COLUMNS = [
    "market",
    "policy",  # index of the policy in the settings
    "kind",  # 0 = opening account state, 1 = candidate
    "qid",
    "advertiser_id",
    "hits",  # opening impressions on kind-0 rows
    "keyword_count",
    "ctc_bp",
    "bid_cents",  # opening balance on kind-0 rows
    "budget_cents",
]
EVERY_POLICY = -1  # the policy of candidates that all policies share
WEIGHT_COLUMN = "weight"  # ctc x hits / sqrt(keyword_count), a double
OUTPUT_SCHEMA = (
    "policy bigint, market bigint, qid bigint, rank int, advertiser_id bigint, "
    "balance_cents bigint, budget_cents bigint, impression_no bigint, charge_cents bigint"
)
OUTPUT_COLUMNS = [
    "policy",
    "market",
    "qid",
    "rank",
    "advertiser_id",
    "balance_cents",
    "budget_cents",
    "impression_no",
    "charge_cents",
]

_NEAR = 1e-9
_CTX = Context(prec=50)


def _hp_generalized(n: int, kc: int, bal: int, bud: int) -> Decimal:
    root = _CTX.sqrt(_CTX.divide(Decimal(n * n), Decimal(kc)))
    factor = _CTX.subtract(Decimal(1), _CTX.exp(_CTX.minus(_CTX.divide(Decimal(bal), Decimal(bud)))))
    return _CTX.multiply(root, factor)


def exact_order(ranking: str, exact):
    """A comparator of entries (neg_score, advertiser_id, j) using exact inputs.

    ``exact(j)`` returns (n, keyword_count, balance, budget) of entry j, where
    n = ctc_bp x hits x cents (bid cents, or balance cents for balance ranking).
    """

    def cmp(a, b) -> int:
        n_a, kc_a, bal_a, bud_a = exact(a[2])
        n_b, kc_b, bal_b, bud_b = exact(b[2])
        # n^2 / keyword_count compared by cross-multiplication (exact integers)
        left, right = n_a * n_a * kc_b, n_b * n_b * kc_a
        if ranking == "generalized":
            zero_a = n_a == 0 or bal_a == 0 or bud_a == 0
            zero_b = n_b == 0 or bal_b == 0 or bud_b == 0
            if zero_a or zero_b:
                diff = 0 if (zero_a and zero_b) else (-1 if zero_a else 1)
            else:
                x_left, x_right = bal_a * bud_b, bal_b * bud_a
                if x_left == x_right:
                    diff = (left > right) - (left < right)
                elif left == right:
                    diff = (x_left > x_right) - (x_left < x_right)
                else:
                    s_a = _hp_generalized(n_a, kc_a, bal_a, bud_a)
                    s_b = _hp_generalized(n_b, kc_b, bal_b, bud_b)
                    diff = (s_a > s_b) - (s_a < s_b)
        else:
            diff = (left > right) - (left < right)
        if diff:
            return -diff
        return (a[1] > b[1]) - (a[1] < b[1])

    return cmp_to_key(cmp)


def rank_top(entries: list, k: int, ranking: str, exact) -> list:
    """Top k of entries (neg_score, advertiser_id, j) by score desc, id asc, exactly."""
    entries.sort()
    m = len(entries)
    lim = k if k < m else m
    i = 0
    while i < lim:
        j = i
        while j + 1 < m and entries[j + 1][0] - entries[j][0] <= _NEAR * abs(entries[j][0]):
            j += 1
        if j > i:
            entries[i : j + 1] = sorted(entries[i : j + 1], key=exact_order(ranking, exact))
        i = j + 1
    return entries[:lim]


class AuctionPass:
    """Stateful walker over sorted rows of possibly many (market, policy) groups."""

    def __init__(self, settings: dict[int, tuple[str, str, int]]):
        # settings: policy index -> (ranking, pricing, k)
        self.settings = settings
        self.group = None
        self.last_key = None
        self.out: list[tuple] = []

    def feed(self, col: dict[str, list], n: int) -> None:
        """Process rows [0, n) of column lists holding complete searches."""
        weight = col[WEIGHT_COLUMN]
        market, policy, kind, qid = col["market"], col["policy"], col["kind"], col["qid"]
        aid, hits, kc, ctc = col["advertiser_id"], col["hits"], col["keyword_count"], col["ctc_bp"]
        bid, budget = col["bid_cents"], col["budget_cents"]
        emit = self.out.append
        expm1 = math.expm1
        i = 0
        while i < n:
            if self.group != (market[i], policy[i]):
                self.group = (market[i], policy[i])
                self.balance, self.imps, self.ctc = {}, {}, {}
                self.ranking, self.pricing, self.k = self.settings[policy[i]]
            balance, imps, ctcs = self.balance, self.imps, self.ctc
            ranking, k = self.ranking, self.k
            if kind[i] == 0:
                balance[aid[i]] = bid[i]
                imps[aid[i]] = hits[i]
                ctcs[aid[i]] = ctc[i]
                i += 1
                continue
            m, p, q = market[i], policy[i], qid[i]
            key = (m, p, q)
            if self.last_key is not None and key <= self.last_key:
                raise ValueError(f"auction input is not sorted by (market, policy, qid): {key} after {self.last_key}")
            self.last_key = key
            j = i
            entries = []
            bids = []
            while j < n and qid[j] == q and policy[j] == p and market[j] == m and kind[j] == 1:
                a = aid[j]
                bal = balance.get(a)
                if bal is None:
                    bal = balance[a] = budget[j]
                    imps[a] = 0
                    ctcs[a] = ctc[j]
                b = bid[j]
                if b <= bal:
                    if ranking == "greedy":
                        s = weight[j] * b
                    elif ranking == "balance":
                        s = weight[j] * bal
                    else:
                        bud = budget[j]
                        s = weight[j] * b * -expm1(-bal / bud) if bud > 0 else 0.0
                    entries.append((-s, a, j))
                    bids.append(b)
                j += 1
            if entries:

                def exact(r, _bal=balance):
                    money = _bal[aid[r]] if ranking == "balance" else bid[r]
                    return ctc[r] * hits[r] * money, kc[r], _bal[aid[r]], budget[r]

                winners = rank_top(entries, k, ranking, exact)
                ladder = sorted(set(bids)) if self.pricing == "second" else None
                for rank, (_, a, r) in enumerate(winners, 1):
                    price = bid[r]
                    if ladder is not None:
                        pos = bisect_left(ladder, price)
                        if pos:
                            price = ladder[pos - 1]
                    n_imp = imps[a] + 1
                    imps[a] = n_imp
                    charge = price if ctcs[a] >= ((n_imp - 1) % 100 + 1) * 100 else 0
                    bal_after = balance[a] - charge
                    balance[a] = bal_after
                    emit((p, m, q, rank, a, bal_after, budget[r], n_imp, charge))
            i = j

    def drain(self) -> pa.RecordBatch:
        rows = self.out
        self.out = []
        return ledger_records(rows)


def ledger_records(rows: list[tuple]) -> pa.RecordBatch:
    """Ads shown, as tuples in the order of ``OUTPUT_COLUMNS``."""
    return _records(rows, OUTPUT_COLUMNS, [pa.int64(), pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 5)


def _records(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(cols, types)], names=names)


def _lists(rb: pa.RecordBatch) -> dict[str, list]:
    return {name: rb.column(i).to_numpy(zero_copy_only=False).tolist() for i, name in enumerate(rb.schema.names)}


def sorted_searches(batches, keys: list[str]):
    """Yield (columns, n) so that rows [0, n) hold only complete searches.

    ``batches`` are Arrow record batches sorted by ``keys`` (then anything);
    rows of the last key of a batch are carried into the next batch.  Opening
    accounts (``kind`` 0) stand alone and are never carried, so reading them takes
    time in proportion to their number.
    """
    carry = None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        cols = _lists(rb)
        if carry is not None:
            cols = {c: carry[c] + cols[c] for c in cols}
        n = len(cols[keys[0]])
        if "kind" in cols and cols["kind"][-1] == 0:
            carry = None
            yield cols, n
            continue
        key_cols = [cols[k] for k in keys]
        last = tuple(c[n - 1] for c in key_cols)
        cut = n - 1
        while cut > 0 and tuple(c[cut - 1] for c in key_cols) == last:
            cut -= 1
        carry = {c: v[cut:] for c, v in cols.items()}
        if cut:
            yield cols, cut
    if carry is not None and carry[keys[0]]:
        yield carry, len(carry[keys[0]])


def of_policy(batches, policy: int):
    """The batches' rows of one policy, those that all policies share included."""
    for rb in batches:
        at = rb.schema.get_field_index("policy")
        rb = rb.filter(pc.is_in(rb.column(at), value_set=pa.array([EVERY_POLICY, policy], pa.int64())))
        yield rb.set_column(at, rb.schema.field(at), pa.repeat(pa.scalar(policy, pa.int64()), rb.num_rows))


def run_sorted_batches(batches, settings):
    """mapInArrow body: batches sorted by (market, policy, kind, qid, advertiser_id)."""
    walker = AuctionPass(settings)
    for cols, n in sorted_searches(batches, ["market", "policy", "kind", "qid"]):
        walker.feed(cols, n)
        out = walker.drain()
        if out.num_rows:
            yield out


# ----------------------------------------------------------------- opening ranking

OPENING_INPUT_COLUMNS = [
    "qid",
    "market",
    "advertiser_id",
    "hits",
    "keyword_count",
    "ctc_bp",
    "bid_cents",
    "budget_cents",
]
OPENING_SCORE_COLUMNS = ["weight", "greedy_score", "balance_score", "generalized_score"]
OPENING_OUTPUT_SCHEMA = (
    "ranking string, qid bigint, rank int, market bigint, advertiser_id bigint, bid_cents bigint, score double"
)
_DISCOUNT_AT_FULL_BUDGET = -math.expm1(-1.0)


def opening_top_k_batches(batches, k: int):
    """mapInArrow body: eligible candidates sorted by qid; top k per ranking rule at opening budgets."""
    for cols, n in sorted_searches(batches, ["qid"]):
        yield _opening_rank(cols, n, k)


def _opening_rank(col: dict[str, list], n: int, k: int) -> pa.RecordBatch:
    sc = col
    qid, aid, hits, kc, ctc = col["qid"], col["advertiser_id"], col["hits"], col["keyword_count"], col["ctc_bp"]
    bid, budget, weight = col["bid_cents"], col["budget_cents"], sc["weight"]
    out = []
    i = 0
    while i < n:
        j = i
        while j < n and qid[j] == qid[i]:
            j += 1
        for ranking in ("greedy", "balance", "generalized"):
            entries = []
            for r in range(i, j):
                if ranking == "greedy":
                    s = weight[r] * bid[r]
                elif ranking == "balance":
                    s = weight[r] * budget[r]
                else:
                    s = weight[r] * bid[r] * _DISCOUNT_AT_FULL_BUDGET if budget[r] > 0 else 0.0
                entries.append((-s, aid[r], r))

            def exact(r, _ranking=ranking):
                money = budget[r] if _ranking == "balance" else bid[r]
                return ctc[r] * hits[r] * money, kc[r], budget[r], budget[r]

            for rank, (_, a, r) in enumerate(rank_top(entries, k, ranking, exact), 1):
                out.append((ranking, qid[r], rank, col["market"][r], a, bid[r], sc[f"{ranking}_score"][r]))
        i = j
    return _records(
        out,
        ["ranking", "qid", "rank", "market", "advertiser_id", "bid_cents", "score"],
        [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()],
    )
