"""Finding secrets in texts with Spark's own functions.

Three known forms come first: ``assign``, a value given to a name such as
``password``; ``access``, a key that starts with AKIA; ``hex``, a long run of
hexadecimal digits.

A battery of randomness tests then judges the other long runs of letters, digits
and ``+/_-`` (``random``).  The characters in use tell the encoding: base32,
upper-case hexadecimal, base36 in either case, or base64.  If a run is random,

* its characters use the encoding's alphabet evenly (chi-squared), and digits as
  often as other characters,
* its characters cross the middle of the alphabet as often as independent ones
  do (runs test),
* neighbours don't depend on each other (lag-1 serial correlation).

The smallest of the chances, times their number, is the run's chance of being
random.  Benjamini-Hochberg's step over the runs of a text finds those that are
not, at rate ``fdr``; the rest are reported.  Short runs give weak evidence, so a
run's chance is first multiplied by its length over 32: a short word needs less
proof that it is not random.

Positions count code points, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MASK = "[secret]"
CHUNK = 128

_DIGITS, _CAPITALS, _SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where value is computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """array<start, stop, found, value> of the leftmost matches that don't overlap, null without any."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(found.alias("found"), value.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start:int,stop:int,found:string,value:string>>")

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        stop = start + F.length(part["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["found"].alias("found"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    def chunk_step(so_far: Column, chunk: Column) -> Column:
        done = F.aggregate(chunk, F.struct(so_far["at"].alias("at"), none.alias("spans")), step)
        return _bound(done, lambda x: F.struct(x["at"].alias("at"), F.concat(so_far["chunks"], F.array(x["spans"])).alias("chunks")))

    def positions(all_parts: Column) -> Column:
        # appending copies an array, so long lists are put together from short ones
        chunks = F.transform(F.sequence(F.lit(0), F.size(all_parts) - 1, F.lit(CHUNK)), lambda at: F.slice(all_parts, at + 1, F.lit(CHUNK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,stop:int,found:string,value:string>>>").alias("chunks"))
        return F.aggregate(chunks, start, chunk_step, lambda x: F.flatten(x["chunks"]))

    return F.when(text.rlike(pattern), _bound(parts, positions))


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z, from the usual rational approximation."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _alphabet(run: Column) -> Column:
    return (
        F.when(run.rlike("^[A-F0-9]+$"), _DIGITS + "ABCDEF")
        .when(run.rlike("^[A-Z2-7]+$"), _CAPITALS + "234567")
        .when(run.rlike("^[A-Z0-9]+$"), _DIGITS + _CAPITALS)
        .when(run.rlike("^[a-z0-9]+$"), _DIGITS + _SMALL)
        .otherwise(_CAPITALS + _SMALL + _DIGITS + "+/")
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def chance_random(run: Column) -> Column:
    """How likely a random string of the run's encoding deviates as much as ``run``, by the worst of the tests."""
    letters = F.split(F.translate(run, "-_", "+/"), "")

    def tests(x: Column) -> Column:
        codes, size, n = x["codes"], x["size"], F.size(x["codes"]).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), 2))
        free = size - 1
        spread = 2 / (9 * free)
        # Wilson and Hilferty's normal form of chi-squared
        uneven = (F.pow((_sum(counts) * size / n - n) / free, 1 / 3) - (1 - spread)) / F.sqrt(spread)
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        middle = size / 2
        turns = F.size(F.filter(pairs, lambda p: (p["a"] < middle) != (p["b"] < middle)))
        crossing = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        mean, variance = free / 2, (size * size - 1) / 12
        serial = _sum(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / variance / F.sqrt(n - 1)
        share = x["digits_in_alphabet"] / size
        digits = (x["digits"] - n * share) / F.sqrt(n * share * (1 - share))
        chances = [_upper_tail(uneven), *(2 * _upper_tail(F.abs(z)) for z in (digits, crossing, serial))]
        return F.least(F.lit(1.0), len(chances) * F.least(*chances))

    alphabet = _alphabet(run)
    codes = F.transform(letters, lambda c: F.position(c, alphabet) - 1)
    digits = [F.regexp_count(x, F.lit("[0-9]")).alias(name) for x, name in ((run, "digits"), (alphabet, "digits_in_alphabet"))]
    return F.transform(F.array(F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("size"), *digits)), tests)[0]


def _random_runs(runs: Column, assigned: Column, fdr: float) -> Column:
    """Of the long runs outside known spans, those that pass as random."""

    def is_known(run: Column) -> Column:
        # keys and hexadecimal numbers lie inside one run, so the run itself tells
        in_value = F.exists(assigned, lambda a: (a["start"] < run["stop"]) & (run["start"] < a["stop"]))
        return run["found"].rlike(f"{HEX}|{ACCESS}") | F.coalesce(in_value, F.lit(False))

    judged = F.transform(
        F.filter(runs, lambda r: ~is_known(r)),
        lambda r: F.struct(r["start"].alias("start"), r["stop"].alias("stop"), (chance_random(r["found"]) * F.length(r["found"]) / 32).alias("chance")),
    )

    def random_ones(all_runs: Column) -> Column:
        chances = F.array_sort(F.transform(all_runs, lambda r: r["chance"]))
        proven = _bound(chances, lambda c: F.array_max(F.filter(c, lambda p, i: p <= (i + 1) * fdr / F.size(c))))
        return _bound(F.coalesce(proven, F.lit(-1.0)), lambda limit: F.filter(all_runs, lambda r: r["chance"] > limit))

    return _bound(judged, random_ones)


def secret_spans(text: Column, fdr: float = 0.05) -> Column:
    """array<start, kind, stop> of the secrets in a text, in order; kind is the position in ``KINDS``.

    A null text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")

    def spans(matches: Column, kind: str) -> Column:
        rank = F.lit(KINDS.index(kind)).alias("kind")
        return F.coalesce(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), rank, m["stop"].alias("stop"))), none)

    def all_spans(found: Column) -> Column:
        known = F.concat(spans(found["assigned"], "assign"), spans(_matches(text, ACCESS), "access"), spans(_matches(text, HEX), "hex"))
        others = F.when(F.size(found["runs"]) > 0, spans(_random_runs(found["runs"], found["assigned"], fdr), "random")).otherwise(none)
        return F.array_sort(F.concat(known, others))

    assigned = F.filter(_matches(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= 12)
    return _bound(F.struct(assigned.alias("assigned"), _matches(text, LONG_RUN).alias("runs")), all_spans)


def find_secrets(docs: DataFrame, fdr: float = 0.05) -> DataFrame:
    """``docs`` with one more column, spans, as ``secret_spans`` gives them.

    A column of ``docs`` that is itself called spans is replaced.
    """
    return docs.withColumn("spans", secret_spans(F.col("text"), fdr))


def mask_secrets(docs: DataFrame, fdr: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; other texts stay as they are."""
    text = F.col("text")

    def step(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        added = F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], before, F.lit(MASK))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], span["stop"]).alias("at"), added.alias("out"))

    def masked(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        whole = F.aggregate(spans, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
        return F.when(F.size(spans) > 0, whole).otherwise(text)

    return docs.withColumn("text", _bound(secret_spans(text, fdr), masked))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")
