"""The Spark jobs against the brute-force model on whole small tables.

The "odd" copy carries nulls, repeated rows and repeated keys.
"""

import os

import pyarrow.parquet as pq
import pytest

import model
from bidflow.operators import allocation as A
from bidflow.plans.context import AuctionData

FOLDERS = ["sf0.001", "odd"]


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    vadv = model.valid_advertisers(_rows(data_dir, "advertisers"))
    vkw = model.valid_keywords(_rows(data_dir, "keywords"), vadv)
    vq = model.valid_queries(_rows(data_dir, "search_queries"))
    cands = model.candidates(vq, vkw, vadv)
    return AuctionData(spark, data_dir), vadv, vkw, vq, cands


def test_valid_sets(case):
    ctx, vadv, vkw, vq, _ = case
    assert {r["advertiser_id"] for r in ctx.valid_adv.collect()} == set(vadv)
    assert {(r["advertiser_id"], r["keyword"]) for r in ctx.valid_kw.collect()} == {
        (a, k) for a, kws in vkw.items() for k in kws
    }
    assert {r["qid"] for r in ctx.valid_q.collect()} == set(vq)


def test_candidates(case):
    ctx, _, _, _, cands = case
    got = {
        (r["qid"], r["advertiser_id"]): (r["hits"], r["sum_bid"], r["keyword_count"], r["query_norm_sq"])
        for r in ctx.candidates.collect()
    }
    want = {
        (c["qid"], c["advertiser_id"]): (c["hits"], c["sum_bid"], c["keyword_count"], c["query_norm_sq"]) for c in cands
    }
    assert got == want


def _key(r):
    return (r["policy"], r["qid"], r["rank"], r["advertiser_id"], r["balance"], r["impression_no"], r["charge"])


def test_all_policies(case):
    ctx, vadv, _, _, cands = case
    got = {_key(r) for r in A.allocate(ctx.candidates, ctx.policies).collect()}
    want = {_key(r) for r in model.all_policies(cands, vadv, k=5)}
    assert got == want


def test_resume_from_carried_state(case, data_root):
    ctx, vadv, _, _, cands = case
    carried = _rows(ctx.feeds.data_dir, "carried_state")
    opening = {}
    for r in carried:
        if r["advertiser_id"] in vadv:
            opening.setdefault(r["policy"], {})[r["advertiser_id"]] = (r["balance"], r["impressions"])
    qids = sorted({c["qid"] for c in cands})
    after = qids[len(qids) // 2]
    later = [c for c in cands if c["qid"] > after]
    want = {_key(r) for r in model.all_policies(later, vadv, k=5, opening=opening)}
    opening_df = A.opening_accounts(ctx.feeds.carried_state, ctx.valid_adv)
    got_df = A.allocate(ctx.candidates.filter(f"qid > {after}"), ctx.policies, opening_state=opening_df)
    assert {_key(r) for r in got_df.collect()} == want


def test_split_and_resume_equals_one_run(case):
    """Running the first half, carrying its closing state, and resuming gives one run's rows."""
    ctx, vadv, _, _, cands = case
    qids = sorted({c["qid"] for c in cands})
    after = qids[len(qids) // 3]
    first = A.allocate(ctx.candidates.filter(f"qid <= {after}"), ctx.policies)
    closing = A.closing_state(first, ctx.valid_adv, ctx.policies)
    opening = closing.select("policy", "advertiser_id", "balance", "impressions").join(
        ctx.valid_adv.select("advertiser_id", "ctc"), "advertiser_id"
    ).join(ctx.valid_adv.select("advertiser_id", "market", "budget"), "advertiser_id")
    second = A.allocate(ctx.candidates.filter(f"qid > {after}"), ctx.policies, opening_state=opening)
    whole = A.allocate(ctx.candidates, ctx.policies)
    assert {_key(r) for r in first.unionByName(second).collect()} == {_key(r) for r in whole.collect()}


def test_blocked_allocation_equals_one_pass(case, tmp_path):
    """Auctioning qid blocks in order, carrying accounts, gives the one-pass ledger."""
    ctx, vadv, _, _, cands = case
    qids = sorted({c["qid"] for c in cands})
    span = max(1, (qids[-1] - qids[0]) // 5)
    blocked = A.allocate_in_blocks(ctx.candidates, ctx.policies, ctx.valid_adv, str(tmp_path / "work"), span)
    want = {_key(r) for r in model.all_policies(cands, vadv, k=5)}
    assert {_key(r) for r in blocked.collect()} == want
