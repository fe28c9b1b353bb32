"""Bursts of search words, against every sequence of states on short logs."""

import datetime as dt
import itertools
import math
import random

import pytest

from bidflow.operators.bursts import search_word_bursts

START = dt.datetime(2026, 3, 1)


def _log(spark, searches):
    """Searches given as (hour, text), all of market 1."""
    rows = [(i, 1, START + dt.timedelta(hours=h, minutes=i % 60), text) for i, (h, text) in enumerate(searches)]
    return spark.createDataFrame(rows, "qid long, market long, ts timestamp, query string")


def _cheapest(hours):
    """The bursts of one word by trying every sequence of states; ``hours`` holds (with the word, all)."""
    found, total, n = sum(r for r, _ in hours), sum(d for _, d in hours), len(hours)
    shares = found / total, min(1.0, 2 * found / total)

    def cost(state, r, d):
        p = shares[state]
        return sum(count * (math.inf if x == 0 else -math.log(x)) for count, x in ((r, p), (d - r, 1 - p)) if count)

    def price(states):
        starts = sum(now and not before for before, now in zip((0, *states), states))
        return round(starts * math.log(n) + sum(cost(s, r, d) for s, (r, d) in zip(states, hours)), 9)

    states = min(itertools.product((0, 1), repeat=n), key=lambda s: (price(s), sum(s)))
    runs, at = [], 0
    for state, group in itertools.groupby(states):
        size = len(list(group))
        if state:
            own = hours[at : at + size]
            weight = sum(cost(0, r, d) - cost(1, r, d) for r, d in own)
            runs.append((at, at + size - 1, sum(r for r, _ in own), shares[0] * sum(d for _, d in own), weight))
        at += size
    return runs


@pytest.mark.parametrize("seed", range(6))
def test_bursts_cost_least(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(2, 10)
    searches = [(0, "first"), (n - 1, None)]
    for hour in range(n):
        busy = rng.random() < 0.4
        for _ in range(rng.choice([0, 3, 10, 30])):
            words = [w for w, p in (("rain", 0.8 if busy else 0.1), ("sun", 0.5), ("all", 1.0), ("rare", 0.9 if hour == 1 else 0.0)) if rng.random() < p]
            searches.append((hour, " ".join(words)))
    found = {}
    for r in search_word_bursts(_log(spark, searches)).collect():
        ends = [(t - START) // dt.timedelta(hours=1) for t in (r.first_hour, r.last_hour)]
        found.setdefault(r.token, []).append((*ends, r.searches, r.expected, r.weight))
    for word in ("rain", "sun", "all", "rare", "first"):
        hours = [(sum(h == at and word in (text or "").split() for h, text in searches), sum(h == at for h, _ in searches)) for at in range(n)]
        want = _cheapest(hours) if any(r for r, _ in hours) else []
        assert sorted(found.get(word, [])) == [pytest.approx(run) for run in want]


def test_a_planted_burst_is_found(spark):
    searches = [(hour, "umbrella" if 100 <= hour < 104 or i == hour % 40 == 0 else "shoes") for hour in range(200) for i in range(20)]
    (run,) = search_word_bursts(_log(spark, searches)).filter("token = 'umbrella'").collect()
    assert (run.first_hour, run.last_hour) == tuple(START + dt.timedelta(hours=h) for h in (100, 103))
    assert search_word_bursts(_log(spark, searches).limit(0)).collect() == []
