"""Money and rates.

Money is DECIMAL(18,2) at the edges and whole cents (BIGINT) inside the
auction, so that affordability (bid <= balance) is exact at equality.  Rates
(ctc) are DECIMAL(5,4), i.e. whole basis points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidflow.schemas import MONEY


def to_cents(money: Column) -> Column:
    return (money * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def basis_points(rate: Column) -> Column:
    """A DECIMAL(5,4) rate as an exact integer number of basis points."""
    return (rate * 10000).cast("long")


def billable(ctc: Column, counter: Column) -> Column:
    """An impression is charged when 100 x ctc >= counter, compared exactly in decimal."""
    return (ctc * 100) >= counter.cast("decimal(5,0)")


def cycle_counter(impression_no: Column) -> Column:
    """The cyclic impression counter 1..100 of a running impression number."""
    return (((impression_no - 1) % 100) + 1).cast("int")


def money_text(money: Column) -> Column:
    """Money as text without trailing zeros or a bare point: 1.50 -> 1.5, 3.00 -> 3.

    DECIMAL(18,2) text always ends in two decimals, so dropping ".00" or one
    trailing "0" is enough (no regular expression per row).
    """
    txt = money.cast("string")
    n = F.length(txt)
    return (
        F.when(txt.endswith(".00"), F.substring(txt, F.lit(1), n - 3))
        .when(txt.endswith("0"), F.substring(txt, F.lit(1), n - 1))
        .otherwise(txt)
    )


def charge_amount(price: Column, is_billable: Column) -> Column:
    """What an impression costs: its price when billable and priced, else 0."""
    return F.when(is_billable & price.isNotNull(), price).otherwise(F.lit(0)).cast("decimal(18,2)")
