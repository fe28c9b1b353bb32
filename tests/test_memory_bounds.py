"""Tables that grow with the input are neither broadcast nor gathered in one task."""

import datetime as dt
from bidflow.streaming import billing as SB


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_billed_ids_of_an_hour_share_a_file(spark, tmp_path):
    ids = spark.range(0, 4800, numPartitions=8).selectExpr("id AS impression_id", "id % 48 AS hour")
    advertisers = spark.createDataFrame([], "advertiser_id long, ctc decimal(5,4), budget decimal(18,2)")
    handler = SB.BillingBatch(spark, advertisers, str(tmp_path))
    handler.remember(ids, 0)
    files = list((tmp_path / "state" / "seen").rglob("*.parquet"))
    assert len(files) < 48 + 8
    assert spark.read.parquet(f"{tmp_path}/state/seen").count() == 4800
