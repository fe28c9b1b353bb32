"""Billing the impression stream, and hourly spend windows over it.

An impression is billed on its first arrival, however late that is.  Copies of
an impression carry the same served_at, so the ids seen so far are stored by
hour, and a batch only reads the hours that its own rows fall in.  Each
micro-batch then numbers the account's arrivals, flags billable ones with the
cyclic counter, and debits the balance, continuing from the saved counts and
spend of the accounts in the batch (a delta state: each batch writes only the
accounts it changed).

Spend windows are kept in the same handler: each batch adds its charges to
open hourly windows (state), and emits a window once the event-time
watermark (latest served_at minus the allowed lateness) has passed its end.
A charge that comes later still is emitted as a further part of its window, and
``stream_windows`` adds the parts up, so that it lists each window once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.functions.money import billable, charge_amount, cycle_counter
from bidflow.functions.time import utc_hour
from bidflow.schemas import MONEY, SERVED_ADS
from bidflow.sources.versioned import existing_paths
from bidflow.streaming.common import DeltaState, VersionedState, read_batches, write_batch

ACCOUNT_SCHEMA = "policy string, advertiser_id bigint, arrivals bigint, spent decimal(18,2)"
WINDOW_SCHEMA = "policy string, advertiser_id bigint, window_start timestamp, impressions bigint, spend decimal(18,2)"
CLOCK_SCHEMA = "max_served_at timestamp"
BILLED_SCHEMA = (
    "impression_id bigint, policy string, advertiser_id bigint, arrival_no bigint, counter int, "
    "charge decimal(18,2), balance decimal(18,2), served_at timestamp"
)
LATENESS_MICROS = 3_600_000_000
WINDOW_MICROS = 3_600_000_000


def add_windows(parts: DataFrame) -> DataFrame:
    """One row for each window, from any number of parts."""
    totals = F.sum("impressions").cast("long").alias("impressions"), F.sum("spend").cast(MONEY).alias("spend")
    return parts.groupBy("policy", "advertiser_id", "window_start").agg(*totals)


class BillingBatch:
    def __init__(self, spark: SparkSession, valid_adv: DataFrame, out_dir: str):
        self.spark = spark
        self.adv = valid_adv.select("advertiser_id", "ctc", "budget").cache()
        self.out_dir = out_dir
        self.accounts = DeltaState(spark, f"{out_dir}/state/accounts", ["policy", "advertiser_id"], ACCOUNT_SCHEMA)
        self.windows = VersionedState(spark, f"{out_dir}/state/windows", WINDOW_SCHEMA)
        self.clock = VersionedState(spark, f"{out_dir}/state/clock", CLOCK_SCHEMA)
        self.seen = f"{out_dir}/state/seen"

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's impressions that no earlier batch billed, once each, with their hour."""
        hour = F.coalesce(F.floor(F.unix_micros("served_at") / WINDOW_MICROS), F.lit(-1)).cast("long")
        rows = batch.dropDuplicates(["impression_id"]).withColumn("hour", hour)
        hours = [r.hour for r in rows.select("hour").distinct().collect()]  # one value an hour
        earlier = existing_paths(self.spark, [f"{self.seen}/hour={h}" for h in hours])
        if not earlier:
            return rows
        seen = self.spark.read.schema("impression_id bigint, hour bigint, batch_id bigint").option("basePath", self.seen).parquet(*earlier)
        return rows.join(seen.filter(F.col("batch_id") < batch_id), ["hour", "impression_id"], "left_anti")

    def remember(self, imps: DataFrame, batch_id: int) -> None:
        """Store the ids that a batch billed; a replayed batch replaces only its own folders.

        Ids are dealt by hour, so that an hour's folder gets one file or few, not one from every task.
        """
        ids = imps.select("impression_id", "hour", F.lit(batch_id).cast("long").alias("batch_id"))
        ids = ids.repartitionByRange("hour", "impression_id")
        ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(self.seen)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        imps = self.first_arrivals(batch, batch_id).join(self.adv, "advertiser_id").persist()
        prior = self.accounts.before(batch_id, keys=imps.select("policy", "advertiser_id"))
        w = Window.partitionBy("policy", "advertiser_id").orderBy("served_at", "impression_id")
        d = imps.join(prior, ["policy", "advertiser_id"], "left")
        d = d.withColumn("arrival_no", F.coalesce("arrivals", F.lit(0)) + F.row_number().over(w))
        d = d.withColumn("counter", cycle_counter(F.col("arrival_no")))
        d = d.withColumn("charge", charge_amount(F.col("price"), billable(F.col("ctc"), F.col("counter"))))
        run = F.sum("charge").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        d = d.withColumn("balance", (F.col("budget") - F.coalesce("spent", F.lit(0)) - run).cast(MONEY))
        billed = d.select(
            "impression_id", "policy", "advertiser_id", F.col("arrival_no").cast("long"), "counter", "charge", "balance", "served_at"
        )
        write_batch(billed, f"{self.out_dir}/billed", batch_id)
        billed = spark.read.parquet(f"{self.out_dir}/billed/batch_id={batch_id}")

        step = billed.groupBy("policy", "advertiser_id").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("charge").alias("_s")
        )
        acc = prior.join(step, ["policy", "advertiser_id"], "right").select(
            "policy",
            "advertiser_id",
            (F.coalesce("arrivals", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("arrivals"),
            (F.coalesce("spent", F.lit(0)) + F.coalesce("_s", F.lit(0))).cast(MONEY).alias("spent"),
        )

        # hourly windows: add this batch, emit the complete ones, keep the rest
        clock_prev = self.clock.before(batch_id)
        clock = clock_prev.unionByName(billed.select(F.max("served_at").alias("max_served_at"))).agg(
            F.max("max_served_at").alias("max_served_at")
        )
        add = billed.groupBy("policy", "advertiser_id", utc_hour(F.col("served_at")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("impressions"), F.sum("charge").cast(MONEY).alias("spend")
        )
        merged = add_windows(self.windows.before(batch_id).unionByName(add))
        latest = clock.select(F.unix_micros("max_served_at")).collect()[0][0]  # one value
        if latest is None:
            done = F.lit(False)
        else:
            done = (F.unix_micros("window_start") + WINDOW_MICROS) <= F.lit(latest - LATENESS_MICROS)
        tagged = merged.withColumn("_done", done).persist()
        write_batch(tagged.filter("_done").drop("_done"), f"{self.out_dir}/windows", batch_id)
        self.windows.write(tagged.filter(~F.col("_done")).drop("_done"), batch_id)
        self.clock.write(clock, batch_id)
        self.accounts.write(acc, batch_id)
        self.remember(imps, batch_id)
        tagged.unpersist()
        imps.unpersist()


def served_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(SERVED_ADS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_billing_stream(spark: SparkSession, source_dir: str, valid_adv: DataFrame, out_dir: str, files_per_batch: int = 1):
    handler = BillingBatch(spark, valid_adv, out_dir)
    return (
        served_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_billed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/billed", BILLED_SCHEMA)


def stream_windows(spark: SparkSession, out_dir: str, close_open: bool = True) -> DataFrame:
    """Emitted windows, plus (for a finished bounded input) the windows still open."""
    parts = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
    if close_open:
        parts = parts.unionByName(VersionedState(spark, f"{out_dir}/state/windows", WINDOW_SCHEMA).latest())
    return add_windows(parts)
