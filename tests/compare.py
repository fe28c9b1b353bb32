"""Row comparison helpers: multisets of rows with exact keys and approximate floats."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("advertisers", "keywords", "search_queries", "served_ads", "carried_state", "policy_settings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", Decimal(v))
    return ("v", v)


def split_row(row):
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            floats.append(v)
            exact.append(("float",))
        else:
            exact.append(_norm(v))
    return tuple(exact), floats


def assert_same_rows(got: list, want: list, rel: float = 1e-9) -> None:
    """Same multiset of rows; float columns equal within ``rel`` (matched by the other columns)."""
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    g = [split_row(r) for r in got]
    w = [split_row(r) for r in want]
    gk, wk = Counter(k for k, _ in g), Counter(k for k, _ in w)
    if gk != wk:
        extra = list((gk - wk).items())[:5]
        missing = list((wk - gk).items())[:5]
        raise AssertionError(f"rows differ; only in result: {extra}; only in reference: {missing}")
    gf, wf = {}, {}
    for k, f in g:
        gf.setdefault(k, []).append(f)
    for k, f in w:
        wf.setdefault(k, []).append(f)
    for k in gf:
        a, b = sorted(gf[k], key=lambda x: [(-1e308 if y is None else y) for y in x]), sorted(
            wf[k], key=lambda x: [(-1e308 if y is None else y) for y in x]
        )
        for fa, fb in zip(a, b):
            for x, y in zip(fa, fb):
                if x is None or y is None:
                    assert x is None and y is None, (k, fa, fb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (k, fa, fb)
