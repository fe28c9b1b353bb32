"""TSV feeds: exact round trips of rows the test builds, odd text included."""

from datetime import datetime, timezone
from decimal import Decimal as D

from bidflow.schemas import ADVERTISERS, KEYWORDS, SEARCH_QUERIES
from bidflow.sources import tsv


def _roundtrip(spark, tmp_path, rows, schema, reader):
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "feed")
    tsv.write_tsv(df, path)
    return reader(spark, path).collect()


def test_advertisers_roundtrip_and_short_lines(spark, tmp_path):
    rows = [
        (1, 7, D("12.34"), D("0.0500")),
        (1, 7, D("12.34"), D("0.0500")),
        (2, 7, None, D("1.0000")),
        (3, 8, D("0.00"), None),
        (4, 8, D("9999999999999999.99"), D("-0.0100")),
    ]
    got = _roundtrip(spark, tmp_path, rows, ADVERTISERS, tsv.read_advertisers_tsv)
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
    short = tmp_path / "short"
    short.mkdir()
    (short / "part.txt").write_text("5\t9\t1.50\n6\t9\n")
    got = {r["advertiser_id"]: r for r in tsv.read_advertisers_tsv(spark, str(short)).collect()}
    assert got[5]["ctc"] is None and got[5]["budget"] == D("1.50")
    assert got[6]["market"] == 9 and got[6]["budget"] is None


def test_keywords_keep_text_exactly(spark, tmp_path):
    rows = [
        (1, 1, " red", D("0.10")),
        (1, 1, "red ", D("0.10")),
        (1, 1, "Red", D("0.20")),
        (1, 1, '"red"', D("0.30")),
        (1, 1, "rouge vif", D("0.40")),
        (1, 1, "crème", D("0.50")),
        (2, 1, None, D("1.00")),
    ]
    got = _roundtrip(spark, tmp_path, rows, KEYWORDS, tsv.read_keywords_tsv)
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_search_queries_keep_spaces_and_times(spark, tmp_path):
    """Text stays byte for byte; timestamps are UTC whatever the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _check_queries(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _check_queries(spark, tmp_path):
    t = datetime(2026, 3, 1, 12, 30, 45, 123456, tzinfo=timezone.utc)
    rows = [
        (1, 1, t, t, "  red  shoes "),
        (2, 1, t, t, '"quoted"'),
        (3, 1, t, t, None),
        (4, 1, t, t, ""),
        (5, 1, t, t, "UPPER case"),
    ]
    got = {r["qid"]: r for r in _roundtrip(spark, tmp_path, rows, SEARCH_QUERIES, tsv.read_search_queries_tsv)}
    assert got[1]["query"] == "  red  shoes "
    assert got[2]["query"] == '"quoted"'
    assert got[3]["query"] is None and got[4]["query"] is None
    assert got[5]["query"] == "UPPER case"
    assert got[1]["ts"].astimezone(timezone.utc) == t
    text = tsv.tsv_lines(spark.createDataFrame(rows[:1], SEARCH_QUERIES)).collect()[0]["value"]
    assert text.split("\t")[2] == "2026-03-01 12:30:45.123456"


def test_keyword_text_roundtrip_property(spark, tmp_path):
    """Any text without tabs or line breaks survives a write and read byte for byte."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",))
    counter = iter(range(10**6))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=30)), min_size=1, max_size=20))
    def check(texts):
        rows = [(i, 1, t, D("0.10")) for i, t in enumerate(texts)]
        path = str(tmp_path / f"kw{next(counter)}")
        tsv.write_tsv(spark.createDataFrame(rows, KEYWORDS), path)
        got = {r["advertiser_id"]: r["keyword"] for r in tsv.read_keywords_tsv(spark, path).collect()}
        # an empty field reads back as null
        assert got == {i: (t if t else None) for i, t in enumerate(texts)}

    check()
