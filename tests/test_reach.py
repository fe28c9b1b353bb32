"""Reach over ranges of days, from stored daily summaries."""

import datetime as dt
import os

from bidflow.operators import reach


def test_a_day_replaces_only_itself(spark, tmp_path):
    searches = spark.createDataFrame([(i, f"text {i % 30}") for i in range(100)], "qid long, query string")

    def day(number, qids):
        rows = [(q, 7, dt.datetime(2026, 3, number, 12)) for q in qids]
        return reach.summarize_days(spark.createDataFrame(rows, "qid long, advertiser_id long, served_at timestamp"), searches)

    folder = str(tmp_path / "days")
    reach.store_days(day(1, range(10)), folder)
    first = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "days" / "day=2026-03-01").iterdir()}
    reach.store_days(day(2, range(50)), folder)
    reach.store_days(day(2, range(5, 20)), folder)
    assert {p.name: p.stat().st_mtime_ns for p in (tmp_path / "days" / "day=2026-03-01").iterdir()} == first
    ranges = spark.createDataFrame([(dt.date(2026, 3, 1), dt.date(2026, 3, 2)), (dt.date(2026, 3, 2), dt.date(2026, 3, 9))], "first_day date, last_day date")
    found = {r.first_day.day: (r.impressions, round(r.reach)) for r in reach.reach_by_days(spark.read.parquet(folder), ranges).collect()}
    assert found == {1: (25, 20), 2: (15, 15)}
