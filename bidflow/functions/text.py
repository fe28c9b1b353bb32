"""Tokenizing search text.

A search is cut at every space character U+0020 and nothing else, so a text
with s spaces gives s + 1 pieces.  Leading, trailing and doubled spaces give
empty pieces; all empty pieces of a search form one "null token" group that
matches no keyword but still counts in the query norm.  Case, punctuation,
quotes, accents and other whitespace (tabs, U+00A0) stay inside tokens.

Everything here is a per-row array expression, so tokenizing and term
frequencies need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_QUERY_CHARS = 400
MAX_KEYWORD_CHARS = 100


def has_text(query: Column) -> Column:
    """True for a non-null, non-empty search text (only those yield tokens)."""
    return query.isNotNull() & (F.length(query) > 0)


def pieces(query: Column) -> Column:
    """The pieces of a search, cut at U+0020; empty pieces are kept as ''."""
    return F.split(query, " ", -1)


def terms(pieces_col: Column) -> Column:
    """Distinct piece values with counts: array<struct<piece, tf, first_position>>.

    The empty piece '' stands for the null-token group.
    """
    distinct = F.array_distinct(pieces_col)
    return F.transform(
        distinct,
        lambda t: F.struct(
            t.alias("piece"),
            F.size(F.filter(pieces_col, lambda x: x == t)).cast("long").alias("tf"),
            F.array_position(pieces_col, t).cast("int").alias("first_position"),
        ),
    )


def norm_sq(terms_col: Column) -> Column:
    """Sum of squared term frequencies, null-token group included."""
    return F.aggregate(terms_col, F.lit(0).cast("long"), lambda acc, t: acc + t["tf"] * t["tf"])


def piece_to_token(piece: Column) -> Column:
    """An empty piece is the null token."""
    return F.when(piece == "", F.lit(None).cast("string")).otherwise(piece)
