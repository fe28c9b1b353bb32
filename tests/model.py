"""A brute-force model of the auction service in plain Python, for tests.

It follows the written rules directly: exact decimals for money, rationals and
60-digit decimals for score comparisons, full sorts, one search at a time.
It is slow and simple on purpose.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Context, Decimal
from fractions import Fraction
from functools import cmp_to_key

CTX = Context(prec=60)
POLICIES = [
    ("greedy_first", "greedy", "first"),
    ("greedy_second", "greedy", "second"),
    ("balance_first", "balance", "first"),
    ("balance_second", "balance", "second"),
    ("generalized_first", "generalized", "first"),
    ("generalized_second", "generalized", "second"),
]


def valid_advertisers(rows):
    """rows: dicts advertiser_id, market, budget, ctc -> {aid: row}"""
    variants = defaultdict(set)
    for r in rows:
        variants[r["advertiser_id"]].add((r["market"], r["budget"], r["ctc"]))
    out = {}
    for aid, vs in variants.items():
        if len(vs) != 1:
            continue
        market, budget, ctc = next(iter(vs))
        if budget is None or ctc is None or budget < 0 or ctc < 0 or ctc > 1:
            continue
        out[aid] = {"advertiser_id": aid, "market": market, "budget": budget, "ctc": ctc}
    return out


def valid_keywords(rows, vadv):
    """-> {aid: {keyword: bid}} of valid bids"""
    variants = defaultdict(set)
    for r in rows:
        if r["keyword"] is None:
            continue
        variants[(r["advertiser_id"], r["keyword"])].add((r["market"], r["bid"]))
    out = defaultdict(dict)
    for (aid, kw), vs in variants.items():
        if len(vs) != 1:
            continue
        _, bid = next(iter(vs))
        if bid is None or bid < 0 or len(kw) > 100 or aid not in vadv:
            continue
        out[aid][kw] = bid
    return dict(out)


def valid_queries(rows):
    variants = defaultdict(set)
    for r in rows:
        variants[r["qid"]].add((r["market"], r["ts"], r["received_at"], r["query"]))
    out = {}
    for qid, vs in variants.items():
        if len(vs) != 1:
            continue
        market, ts, rec, query = next(iter(vs))
        if query is not None and len(query) > 400:
            continue
        out[qid] = {"qid": qid, "market": market, "ts": ts, "received_at": rec, "query": query}
    return out


def candidates(vq, vkw, vadv):
    """-> list of candidate dicts (qid, market, advertiser_id, hits, sum_bid, keyword_count, query_norm_sq, budget, ctc)"""
    bidders = defaultdict(list)
    for aid, kws in vkw.items():
        for kw, bid in kws.items():
            bidders[(vadv[aid]["market"], kw)].append((aid, bid))
    out = []
    for qid, q in vq.items():
        text = q["query"]
        if text is None or text == "":
            continue
        pieces = text.split(" ")
        tf = Counter(pieces)
        norm = sum(c * c for c in tf.values())
        hits, bids = defaultdict(int), defaultdict(Decimal)
        for tok, c in tf.items():
            if tok == "":
                continue
            for aid, bid in bidders.get((q["market"], tok), ()):
                hits[aid] += c
                bids[aid] += bid
        for aid in hits:
            a = vadv[aid]
            out.append(
                {
                    "qid": qid,
                    "market": q["market"],
                    "advertiser_id": aid,
                    "hits": hits[aid],
                    "sum_bid": bids[aid],
                    "keyword_count": len(vkw[aid]),
                    "query_norm_sq": norm,
                    "budget": a["budget"],
                    "ctc": a["ctc"],
                }
            )
    return out


def _score(ranking, c, balance):
    """An exactly comparable score: (is_zero, Fraction or Decimal)."""
    base = Fraction(c["ctc"]) * c["hits"]
    money = Fraction(balance) if ranking == "balance" else Fraction(c["sum_bid"])
    sq = (base * money) ** 2 / (c["query_norm_sq"] * c["keyword_count"])
    if ranking != "generalized":
        return sq
    if c["budget"] == 0 or balance == 0 or sq == 0:
        return Decimal(0)
    root = CTX.sqrt(CTX.divide(Decimal(sq.numerator), Decimal(sq.denominator)))
    x = CTX.divide(Decimal(balance), Decimal(c["budget"]))
    return CTX.multiply(root, CTX.subtract(Decimal(1), CTX.exp(CTX.minus(x))))


def auction(cands, vadv, ranking, pricing, k, opening=None, policy=None):
    """Sequential auction of one policy; opening: {aid: (balance, impressions)}."""
    by_market = defaultdict(lambda: defaultdict(list))
    for c in cands:
        by_market[c["market"]][c["qid"]].append(c)
    ledger = []
    for market, queries in by_market.items():
        bal, imp = {}, {}
        for qid in sorted(queries):
            cs = queries[qid]
            for c in cs:
                aid = c["advertiser_id"]
                if aid not in bal:
                    o = (opening or {}).get(aid)
                    bal[aid], imp[aid] = (o if o is not None else (vadv[aid]["budget"], 0))
            elig = [c for c in cs if c["sum_bid"] <= bal[c["advertiser_id"]]]
            if not elig or k <= 0:
                continue
            scored = [(_score(ranking, c, bal[c["advertiser_id"]]), c) for c in elig]

            def cmp(a, b):
                if a[0] != b[0]:
                    return -1 if a[0] > b[0] else 1
                return a[1]["advertiser_id"] - b[1]["advertiser_id"]

            scored.sort(key=cmp_to_key(cmp))
            bids = [c["sum_bid"] for c in elig]
            for rank, (_, c) in enumerate(scored[:k], 1):
                aid = c["advertiser_id"]
                price = c["sum_bid"]
                if pricing == "second":
                    lower = [b for b in bids if b < c["sum_bid"]]
                    if lower:
                        price = max(lower)
                imp[aid] += 1
                counter = (imp[aid] - 1) % 100 + 1
                charge = price if c["ctc"] * 100 >= counter else Decimal("0.00")
                bal[aid] = bal[aid] - charge
                ledger.append(
                    {
                        "policy": policy,
                        "market": market,
                        "qid": qid,
                        "rank": rank,
                        "advertiser_id": aid,
                        "balance": bal[aid],
                        "budget": c["budget"],
                        "impression_no": imp[aid],
                        "charge": charge,
                    }
                )
    return ledger


def all_policies(cands, vadv, k=5, opening=None):
    out = []
    for name, ranking, pricing in POLICIES:
        op = None if opening is None else opening.get(name, {})
        out += auction(cands, vadv, ranking, pricing, k, op, policy=name)
    return out
