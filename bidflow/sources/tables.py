"""The feeds as Parquet tables in one folder, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = (
    "advertisers",
    "keywords",
    "search_queries",
    "served_ads",
    "carried_state",
    "policy_settings",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the scan is lazy, so pruning and filters push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """Lazy handles on the auction feeds of one data folder.

    Feeds that have no ``market`` column all belong to the market numbered ``market``.
    """

    spark: SparkSession
    data_dir: str
    market: int = 1

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _in_market(self, name: str) -> DataFrame:
        feed = self.table(name)
        return feed if "market" in feed.columns else feed.withColumn("market", F.lit(self.market).cast("long"))

    @property
    def advertisers(self) -> DataFrame:
        return self._in_market("advertisers")

    @property
    def keywords(self) -> DataFrame:
        return self._in_market("keywords")

    @property
    def search_queries(self) -> DataFrame:
        return self._in_market("search_queries")

    @property
    def served_ads(self) -> DataFrame:
        return self.table("served_ads")

    @property
    def carried_state(self) -> DataFrame:
        return self.table("carried_state")

    @property
    def policy_settings(self) -> DataFrame:
        return self.table("policy_settings")
