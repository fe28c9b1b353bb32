"""Streaming jobs: equal to their batch definitions, across a stop and restart."""

import os
import shutil
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from bidflow.plans.context import AuctionData
from bidflow.streaming import billing as SB


def _split_files(spark, df, order, files, folder):
    """Write a table as files that each hold a contiguous run of stored order."""
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(str(folder))
    return sorted(str(p) for p in folder.iterdir() if p.name.endswith(".parquet"))


def _feed(parts, src, start, stop):
    for i in range(start, stop):
        dest = src / f"part-{i:04d}.parquet"
        shutil.copyfile(parts[i], dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return AuctionData(spark, os.path.join(data_root, "odd"))


def _ledger_key(r):
    return (r["policy"], r["qid"], r["rank"], r["advertiser_id"], r["balance"], r["impression_no"], r["charge"])


def _billing_model(data_dir):
    adv = model.valid_advertisers(pq.read_table(os.path.join(data_dir, "advertisers.parquet")).to_pylist())
    rows = sorted(
        pq.read_table(os.path.join(data_dir, "served_ads.parquet")).to_pylist(),
        key=lambda r: (r["served_at"], r["impression_id"]),
    )
    seen, count, spent, out = set(), defaultdict(int), defaultdict(Decimal), {}
    for r in rows:
        if r["impression_id"] in seen:
            continue
        seen.add(r["impression_id"])
        a = adv.get(r["advertiser_id"])
        if a is None:
            continue
        acct = (r["policy"], r["advertiser_id"])
        count[acct] += 1
        counter = (count[acct] - 1) % 100 + 1
        charge = r["price"] if (a["ctc"] * 100 >= counter and r["price"] is not None) else Decimal("0.00")
        spent[acct] += charge
        out[r["impression_id"]] = (r["policy"], r["advertiser_id"], count[acct], counter, charge, a["budget"] - spent[acct], r["served_at"])
    return out


def test_billing_stream_and_windows(spark, ctx, tmp_path):
    order = ["served_at", "impression_id"]
    parts = _split_files(spark, ctx.feeds.served_ads, order, 5, tmp_path / "staged")
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    _feed(parts, src, 0, 2)
    SB.start_billing_stream(spark, str(src), ctx.valid_adv, out, files_per_batch=1).awaitTermination()
    _feed(parts, src, 2, len(parts))
    SB.start_billing_stream(spark, str(src), ctx.valid_adv, out, files_per_batch=2).awaitTermination()
    want = _billing_model(ctx.feeds.data_dir)
    got = {
        r["impression_id"]: (r["policy"], r["advertiser_id"], r["arrival_no"], r["counter"], r["charge"], r["balance"])
        for r in SB.stream_billed(spark, out).collect()
    }
    assert got == {k: v[:6] for k, v in want.items()}
    windows = defaultdict(lambda: [0, Decimal(0)])
    for policy, aid, _, _, charge, _, served_at in want.values():
        hour = served_at.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        w = windows[(policy, aid, hour)]
        w[0] += 1
        w[1] += charge
    got_w = {
        (r["policy"], r["advertiser_id"], r["window_start"].replace(tzinfo=None)): [r["impressions"], r["spend"]]
        for r in SB.stream_windows(spark, out).collect()
    }
    assert got_w == dict(windows)


def test_late_impressions_are_billed_once(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    accounts = spark.createDataFrame([(1, Decimal("1.0000"), Decimal("100.00"))], "advertiser_id long, ctc decimal(5,4), budget decimal(18,2)")
    # the third file has an impression that is a day late, and a copy of the first one
    files = [[(1, "2026-03-01 00:10:00")], [(2, "2026-03-02 02:00:00")], [(3, "2026-03-01 00:20:00"), (1, "2026-03-01 00:10:00")]]
    for i, rows in enumerate(files):
        frame = spark.createDataFrame(rows, "impression_id long, at string").select(
            "impression_id", F.lit("greedy_first").alias("policy"), F.lit(7).cast("long").alias("qid"), F.lit(1).alias("slot"),
            F.lit(1).cast("long").alias("advertiser_id"), F.lit("2.50").cast("decimal(18,2)").alias("price"), F.to_timestamp("at").alias("served_at"),
        )
        frame.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))
        _feed({i: next((tmp_path / f"staged{i}").glob("*.parquet"))}, src, i, i + 1)
    SB.start_billing_stream(spark, str(src), accounts, out, files_per_batch=1).awaitTermination()
    billed = sorted((r.impression_id, r.arrival_no, r.balance) for r in SB.stream_billed(spark, out).collect())
    assert billed == [(1, 1, Decimal("97.50")), (2, 2, Decimal("95.00")), (3, 3, Decimal("92.50"))]
    assert sorted((r.impressions, r.spend) for r in SB.stream_windows(spark, out).collect()) == [(1, Decimal("2.50")), (2, Decimal("5.00"))]
