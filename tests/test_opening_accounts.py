"""Saved accounts reach the auction pass whole, however Arrow cuts the stream."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest

from bidflow.operators.auction_pass import INPUT_COLUMNS, WEIGHT_COLUMN, run_sorted_batches
from bidflow.sources.sinks import read_validated, write_validated

SETTINGS = {0: ("greedy", "first", 1)}


def stream(accounts: int) -> pa.Table:
    """Accounts with balances of 10 x id cents, then one search per account that bids exactly that."""
    ids = range(1, accounts + 1)
    rows = [(1, 0, 0, 0, a, 5, 0, 10_000, 10 * a, 10) for a in ids]
    rows += [(1, 0, 1, a, a, 1, 1, 10_000, 10 * a, 10) for a in ids]
    table = pa.table({name: pa.array(values, pa.int64()) for name, values in zip(INPUT_COLUMNS, zip(*rows))})
    return table.append_column(WEIGHT_COLUMN, pa.array([1.0] * len(rows)))


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_accounts_span_batches(size):
    found = [r for b in run_sorted_batches(stream(10).to_batches(max_chunksize=size), SETTINGS) for r in b.to_pylist()]
    # each account can pay its bid only from its saved balance, and its sixth impression is next
    assert [(r["qid"], r["advertiser_id"], r["balance_cents"], r["impression_no"], r["charge_cents"]) for r in found] == [
        (a, a, 0, 6, 10 * a) for a in range(1, 11)
    ]


def test_reading_accounts_takes_linear_time():
    def seconds(accounts: int) -> float:
        batches = stream(accounts).slice(0, accounts).to_batches(max_chunksize=500)
        start = time.process_time()
        assert not list(run_sorted_batches(batches, SETTINGS))
        return time.process_time() - start

    seconds(1000)
    # eight times the accounts: about 8 when linear, about 64 when every batch copies all before it
    assert seconds(400_000) < 24 * seconds(50_000)


def test_validated_rows_come_back_from_one_write(spark, tmp_path):
    rows = spark.createDataFrame([(1, "valid"), (2, "null_bid"), (None, "valid")], "id int, status string")
    for name, some in {"all": rows, "none": rows.limit(0)}.items():
        write_validated(some, f"{tmp_path}/{name}")
        back = read_validated(some, f"{tmp_path}/{name}")
        assert back.columns == ["id", "status"]
        assert sorted(map(str, back.collect())) == sorted(map(str, some.collect()))
    assert spark.read.parquet(f"{tmp_path}/all/valid=false").collect()[0].id == 2
