"""Properties of the ordered auction pass on generated inputs with many ties.

The pass core runs in plain Python here (no Spark), against the brute-force
model, on small markets with tied scores, equal bids and tight budgets.
"""

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

import model
from bidflow.operators.auction_pass import INPUT_COLUMNS, AuctionPass

CTCS = [Decimal(x) for x in ("0", "0.05", "0.10", "0.20", "0.29", "0.57", "1")]
BIDS = [Decimal(x) for x in ("0.00", "0.10", "0.20", "0.40", "0.50", "1.00", "2.00")]
BUDGETS = [Decimal(x) for x in ("0.00", "0.30", "0.50", "1.00", "2.00", "5.00")]


@st.composite
def markets(draw):
    n_adv = draw(st.integers(1, 6))
    adv = {}
    for aid in range(1, n_adv + 1):
        adv[aid] = {
            "advertiser_id": aid,
            "market": 1,
            "budget": draw(st.sampled_from(BUDGETS)),
            "ctc": draw(st.sampled_from(CTCS)),
            "kc": draw(st.sampled_from([1, 2, 4])),
        }
    cands = []
    for qid in range(1, draw(st.integers(1, 25)) + 1):
        for aid in draw(st.sets(st.integers(1, n_adv), max_size=n_adv)):
            a = adv[aid]
            cands.append(
                {
                    "qid": qid,
                    "market": 1,
                    "advertiser_id": aid,
                    "hits": draw(st.sampled_from([1, 2])),
                    "sum_bid": draw(st.sampled_from(BIDS)),
                    "keyword_count": a["kc"],
                    "query_norm_sq": 4,
                    "budget": a["budget"],
                    "ctc": a["ctc"],
                }
            )
    return adv, cands


def _cents(x):
    return int(x * 100)


def run_pass(cands, ranking, pricing, k):
    rows = sorted(cands, key=lambda c: (c["qid"], c["advertiser_id"]))
    cols = {c: [] for c in INPUT_COLUMNS + ["weight"]}
    for c in rows:
        vals = {
            "market": 1,
            "policy": 0,
            "kind": 1,
            "qid": c["qid"],
            "advertiser_id": c["advertiser_id"],
            "hits": c["hits"],
            "keyword_count": c["keyword_count"],
            "ctc_bp": int(c["ctc"] * 10000),
            "bid_cents": _cents(c["sum_bid"]),
            "budget_cents": _cents(c["budget"]),
            "weight": float(c["ctc"]) * c["hits"] / math.sqrt(c["keyword_count"]),
        }
        for name, v in vals.items():
            cols[name].append(v)
    walker = AuctionPass({0: (ranking, pricing, k)})
    walker.feed(cols, len(rows))
    return [(q, r, a, bal, imp, ch) for _, _, q, r, a, bal, _, imp, ch in walker.out]


@settings(max_examples=300, deadline=None)
@given(markets(), st.sampled_from(model.POLICIES), st.integers(0, 3))
def test_pass_equals_model(market, policy, k):
    adv, cands = market
    _, ranking, pricing = policy
    want = [
        (r["qid"], r["rank"], r["advertiser_id"], _cents(r["balance"]), r["impression_no"], _cents(r["charge"]))
        for r in model.auction(cands, adv, ranking, pricing, k)
    ]
    assert sorted(run_pass(cands, ranking, pricing, k)) == sorted(want)


@settings(max_examples=200, deadline=None)
@given(markets(), st.sampled_from(model.POLICIES), st.integers(1, 3))
def test_ledger_laws(market, policy, k):
    adv, cands = market
    _, ranking, pricing = policy
    out = run_pass(cands, ranking, pricing, k)
    bids = {(c["qid"], c["advertiser_id"]): _cents(c["sum_bid"]) for c in cands}
    by_q = {}
    last_bal = {}
    for qid, rank, aid, bal, imp, charge in sorted(out):
        by_q.setdefault(qid, []).append(rank)
        assert 0 <= bal <= _cents(adv[aid]["budget"])
        assert charge <= bids[(qid, aid)]
        if aid in last_bal:
            assert bal <= last_bal[aid]
        last_bal[aid] = bal
    for ranks in by_q.values():
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= k
    for aid, a in adv.items():
        n = sum(1 for r in out if r[2] == aid)
        c = int(a["ctc"] * 100)
        billed = sum(1 for r in out if r[2] == aid and r[5] > 0)
        charged_possible = (n // 100) * c + min(n % 100, c)
        assert billed <= charged_possible


def test_unsorted_input_is_refused():
    import pytest

    cols = {c: [] for c in INPUT_COLUMNS + ["weight"]}
    for qid in (2, 1):
        for name, v in (("market", 1), ("policy", 0), ("kind", 1), ("qid", qid), ("advertiser_id", 1), ("hits", 1),
                        ("keyword_count", 1), ("ctc_bp", 1000), ("bid_cents", 10), ("budget_cents", 100), ("weight", 0.1)):
            cols[name].append(v)
    with pytest.raises(ValueError):
        AuctionPass({0: ("greedy", "first", 1)}).feed(cols, 2)
