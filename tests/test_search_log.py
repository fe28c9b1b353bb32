"""Search-log reports on rows built here."""

from datetime import datetime

from bidflow.operators import search_log as SL

T0 = datetime(2026, 3, 1)
SCHEMA = "qid bigint, market bigint, ts timestamp, received_at timestamp, query string"


def test_text_anomalies(spark):
    texts = [None, "", "x" * 401, "a  b", " a", "a ", '"ab"', '"', "ABC 12", "日本", "a b", "a\tb", "plain text"]
    rows = spark.createDataFrame([(i, 1, T0, T0, t) for i, t in enumerate(texts)], SCHEMA)
    r = SL.query_text_anomalies(rows).collect()[0]
    assert r["null_or_empty"] == 2 and r["too_long"] == 1 and r["double_space"] == 1
    assert r["edge_space"] == 2 and r["quoted"] == 1
    # upper-case text and text in scripts without case have letters but none in lower case
    assert r["no_letters_lower"] == 2
    assert r["other_space"] == 2


def test_head_queries_ties_in_binary_order(spark):
    texts = ["b", "a", "B", "a", "b", "é", "é", "c"]
    rows = spark.createDataFrame([(i, 1, T0, T0, t) for i, t in enumerate(texts)], SCHEMA)
    got = [(r["rank"], r["query"], r["searches"]) for r in SL.head_queries_top_k(rows, k=4).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "é", 2), (4, "B", 1)]
