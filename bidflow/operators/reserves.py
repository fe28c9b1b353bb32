"""The reserve price that would earn most for each keyword."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.money import basis_points, to_cents
from bidflow.session import ship_code

_RESULT = pa.schema(
    [("market", pa.int64()), ("keyword", pa.string()), ("reserve", pa.decimal128(18, 2)), ("income", pa.decimal128(38, 2)), ("income_without", pa.decimal128(38, 2))]
)
# two scores that differ also differ after division by the number of keywords, up to 10^12 keywords
_SCALE = 10**24


class _Sweep:
    """One keyword's bids from the highest amount down: who wins at each reserve, and what that earns."""

    def __init__(self, slots: int):
        self.slots = slots
        self.winners: list[list] = []  # negative score, advertiser, charged per hundred, amount, price
        self.amount = self.reserve = self.best = self.income = None

    def add(self, amount: int, advertiser: int, rate: int, keywords: int) -> None:
        if amount != self.amount:
            self.settle()
            for winner in self.winners:  # the lowest amount so far now has one below it
                if winner[3] == self.amount:
                    winner[4] = amount
            self.amount = amount
        score = (rate * amount) ** 2 * _SCALE // keywords
        self.winners.append([-score, advertiser, rate // 100, amount, amount])

    def settle(self) -> None:
        """Close the current amount: the income if it were the reserve."""
        if self.amount is None:
            return
        self.winners = sorted(self.winners)[: self.slots]
        self.income = sum(charged * price for _, _, charged, _, price in self.winners)
        if self.best is None or self.income >= self.best:
            self.reserve, self.best = self.amount, self.income


def _sweep_all(slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyword, sweep = None, None

        def result() -> tuple:
            sweep.settle()
            return *keyword, *(Decimal(x).scaleb(-2) for x in (sweep.reserve, sweep.best, sweep.income))

        for batch in batches:
            done = []
            for market, word, *bid in zip(*(column.to_pylist() for column in batch.columns)):
                if (market, word) != keyword:
                    if sweep:
                        done.append(result())
                    keyword, sweep = (market, word), _Sweep(slots)
                sweep.add(*bid)
            yield _rows(done)
        if sweep:
            yield _rows([result()])

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, row)) for row in rows], schema=_RESULT)


def keyword_reserve_prices(keyword_bids: DataFrame, slots: int) -> DataFrame:
    """For each keyword, the smallest bid to accept that earns most from searches for that word alone.

    ``keyword_bids`` holds each valid bid with its account's budget, ctc and keyword_count.
    All accounts have their full budget; ads are ranked by quality times bid, and winners
    pay the next lower bid that the reserve leaves, or their own.  Incomes are those of a
    hundred searches.

    Lowering the reserve admits bids one amount at a time, so one pass over a keyword's
    bids in descending order finds the income of every reserve, with only the current
    winners in memory.  Of equal bids only the best ``slots`` can win.  The others go
    before the shuffle, so a keyword that everybody bids on stays small.
    """
    spark = keyword_bids.sparkSession
    ship_code(spark)
    # a search is cut at spaces, so no token equals a keyword that is empty or has one
    bids = keyword_bids.filter((F.col("bid") <= F.col("budget")) & (F.col("keyword") != "") & ~F.contains("keyword", F.lit(" ")))
    rate, keywords = basis_points(F.col("ctc")), F.col("keyword_count")
    strength = (rate * rate).cast("decimal(9,0)") / keywords.cast("decimal(18,0)")
    order = Window.partitionBy("market", "keyword", "bid").orderBy(strength.desc(), "advertiser_id")
    able = bids.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= max(slots, 1))
    rows = able.select("market", "keyword", to_cents(F.col("bid")).alias("amount"), "advertiser_id", rate.alias("rate"), keywords.alias("keywords"))
    swept = rows.repartition("market", "keyword").sortWithinPartitions("market", "keyword", F.desc("amount")).mapInArrow(
        _sweep_all(slots), "market bigint, keyword string, reserve decimal(18,2), income decimal(38,2), income_without decimal(38,2)"
    )
    bidders = bids.groupBy("market", "keyword").agg(F.count("*").alias("bidders"))
    return swept.join(bidders, ["market", "keyword"]).select("market", "keyword", "bidders", "reserve", "income", "income_without")
