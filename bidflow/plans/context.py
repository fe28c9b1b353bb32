"""Derived datasets shared by the jobs of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.functions.time import utc_day
from bidflow.operators import allocation as A
from bidflow.operators import matching as M
from bidflow.operators import served as SV
from bidflow.operators import validation as V
from bidflow.operators.market_auction import allocate_searches
from bidflow.schemas import LEDGER
from bidflow.session import fresh_dir
from bidflow.sources.sinks import write_parquet
from bidflow.sources.tables import Feeds


class AuctionData:
    """Lazy, memoised views of one data folder: valid feeds, candidates, ledgers."""

    def __init__(self, spark: SparkSession, data_dir: str, market: int = 1):
        # ``market`` is the number given to feeds without a market column
        self.spark = spark
        self.feeds = Feeds(spark, data_dir, market)

    @cached_property
    def policies(self) -> list[A.Policy]:
        return A.read_policies(self.feeds.policy_settings)

    @cached_property
    def valid_adv(self) -> DataFrame:
        return V.valid_advertisers(self.feeds.advertisers)

    @cached_property
    def valid_kw(self) -> DataFrame:
        return V.valid_keywords(self.feeds.keywords, self.valid_adv)

    @cached_property
    def valid_q(self) -> DataFrame:
        return V.valid_queries(self.feeds.search_queries)

    def qid_range(self, lo: int | None, hi: int | None) -> tuple[int | None, int | None]:
        """The given bounds, where a missing one is the least or greatest qid of the log."""
        if lo is None or hi is None:
            least, greatest = self.feeds.search_queries.agg(F.min("qid"), F.max("qid")).first()
            lo, hi = least if lo is None else lo, greatest if hi is None else hi
        return lo, hi

    @cached_property
    def adv_status(self) -> DataFrame:
        return V.validate_advertisers(self.feeds.advertisers)

    @cached_property
    def kw_status(self) -> DataFrame:
        return V.validate_keywords(self.feeds.keywords, self.valid_adv)

    @cached_property
    def q_status(self) -> DataFrame:
        return V.validate_search_queries(self.feeds.search_queries)

    @cached_property
    def terms(self) -> DataFrame:
        return M.query_terms(self.valid_q)

    @cached_property
    def tokens(self) -> DataFrame:
        return M.search_tokens(self.terms)

    @cached_property
    def kw_side(self) -> DataFrame:
        return M.keyword_side(self.valid_kw)

    @cached_property
    def matches(self) -> DataFrame:
        return M.match_keywords(self.tokens, self.kw_side)

    @cached_property
    def candidates(self) -> DataFrame:
        return M.search_candidates(self.terms, self.kw_side)

    @cached_property
    def eligible(self) -> DataFrame:
        from bidflow.operators.opening import eligible_at_opening

        return eligible_at_opening(self.candidates)

    def ledger(self, policies: list[A.Policy] | None = None, opening: DataFrame | None = None, searches: DataFrame | None = None) -> DataFrame:
        """The ledger of the given policies and searches (``terms``; default: all), computed once and stored in a folder of its own."""
        led = allocate_searches(self.terms if searches is None else searches, self.kw_side, policies or self.policies, opening)
        out = fresh_dir(self.spark, "ledger")
        write_parquet(led, out)
        return self.spark.read.schema(LEDGER).parquet(out)

    @cached_property
    def full_ledger(self) -> DataFrame:
        return self.ledger()

    @cached_property
    def ledger_stream(self) -> DataFrame:
        """The full ledger with the UTC ``day`` of each search, for a job that reads it once.

        It is auctioned while it is read, and not stored.
        """
        terms = M.query_terms(self.valid_q, utc_day(F.col("ts")).alias("day"))
        return allocate_searches(terms, self.kw_side, self.policies)

    @cached_property
    def impressions(self) -> DataFrame:
        return SV.impressions(self.feeds.served_ads)

    @cached_property
    def charged_impressions(self) -> DataFrame:
        counted = SV.impression_counter(self.impressions)
        return SV.charges(SV.billable_impressions(counted, self.valid_adv))
