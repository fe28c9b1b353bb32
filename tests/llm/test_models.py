"""Trained operators: accuracy on rows that took no part in training, recall, and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidflow.llm import jobs, language, neighbours, page_text, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).filter("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !?", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    models = language.train(docs.withColumnRenamed("doc_id", "id"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, models).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.doc_id for r in language.keep_identified(docs, models).collect()} == {1, 2}
    assert language.train(docs.limit(0).withColumnRenamed("doc_id", "id")) == {}


def test_a_rare_label_takes_no_texts_of_other_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")
    labelled = docs.withColumnRenamed("doc_id", "id")
    before = language.identify_languages(docs, language.train(labelled))
    rare = spark.createDataFrame([(10**9, "ok", "xx"), (10**9 + 1, "hello there", "yy")], "id long, text string, lang string")
    after = language.identify_languages(docs, language.train(labelled.unionByName(rare)))
    changed = before.join(after.withColumnRenamed("lang_pred", "now"), "doc_id").filter("lang_pred != now").count()
    assert changed <= docs.count() // 100


def test_missing_labels_are_filled(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, "the cat and the mat", None), (4, "!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {(1, "en"), (2, "de"), (3, "en")}


@pytest.mark.parametrize("lang", [None, "und"])
def test_unlabelled_documents_stay(spark, lang):
    rows = [(1, "the cat sat", lang), (2, "12 !?", lang), (3, None, lang), (4, "日本", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(1)
    words, bad = [f"word{i}" for i in range(200)], ["nasty", "awful"]  # stand-ins for insults
    rows = []
    for i in range(1500):
        toxic = i % 4 == 0
        text = rng.choices(words, k=40)
        if toxic:
            text[rng.randrange(40)] = rng.choice(bad)
        rows.append((i, " ".join(text), int(toxic), "en"))
    frame = spark.createDataFrame(rows, "id long, text string, toxic int, lang string")
    model = toxicity.train(frame.filter("id < 1200"))
    test = frame.filter("id >= 1200")
    right = toxicity.score(test, model, "id").join(test, "id").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")))
    assert right.first()[0] > 0.95
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], "id long, text string"), model, "id").collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == 2
    assert toxicity.train(frame.limit(0)) is None


def test_neighbours_find_most_of_the_nearest(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.orderBy("vec_id").collect()
    vectors = np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(group["vec_id"]))
    assert hits / len(found) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [0.0, 1.0]), (9, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 2, 1.0), (2, 3, 1.0), (3, 8, 0.0)]


# a made-up page whose markup doesn't name an article
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="post"><h1>A  &amp; B</h1><p>First part,
of it.<p>Second part, with <b>bold</b> text.</div><div class="comments"><p>Nice one, thanks!</p></div><script>var x = "</p>";</script><footer>Imprint</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in page_text.extract(pages, page_text.train(pages)).collect()}
    assert found == {1: "A & B\nFirst part, of it.\nSecond part, with bold text.", 2: "", 3: ""}


@pytest.mark.parametrize(
    "start, end",
    [
        ("<datalist><option value=a><option value=b></datalist>", ""),
        ("<option value=a>", "<select><option>One</option></select>"),
        ("<select><option>One<option>Two<optgroup><option>Three</select>", ""),
        ("<template><p>One</p><template>Two</template><p>Three</template>", "<noscript><p>Four</p></noscript>"),
    ],
)
def test_options_and_templates_hide_only_their_own_text(start, end):
    blocks = page_text.leaf_blocks(f"<body>{start}<article><p>Main <svg><g><text>x</text></g></svg>text.</p></article>{end}<p>End")
    assert [(b.text, b.place.tag) for b in blocks] == [("Main text.", "p"), ("End", "p")]


def test_vectors_of_extreme_length_get_exact_scores(spark):
    rows = [(0, [3e200, 4e200]), (1, [3e-200, 4e-200]), (2, [4.0, 3.0]), (3, [0.0, 0.0]), (4, [float("inf"), 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, pytest.approx(r.score)) for r in found] == [(1, 1, 1.0), (2, 2, 0.96)]
