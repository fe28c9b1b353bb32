"""Corpus jobs over a folder of tables, each ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.llm import exact_dedup, language, line_dedup, near_duplicates, neighbours, packing, page_text, piece_bpe, secret_scan, toxicity, web_archive
from bidflow.session import fresh_dir
from bidflow.sources.tables import read_table


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays (the largest id)."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents")).drop("place")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, by digest."""
    docs = read_table(spark, data_dir, "documents")
    kept = line_dedup.drop_frequent_lines(docs, line_dedup.build_index(spark, docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens in sequences of 1024, as few as best fit finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them, by digest."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_bpe.encode(read_table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets: counts of the known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count_of(kind) for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known).cast("binary"), 256).alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language.train(docs.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return language.identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from training to measure accuracy."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.filter(~held_out).join(labels.select("doc_id", "toxic"), "doc_id")
    model = toxicity.train(labelled.select(F.col("doc_id").alias("id"), "text", "toxic", "lang"))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return page_text.extract(pages, page_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least 0.9 of their three-word shingles."""
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all web pages in WARC archives and list the records read back."""
    folder = fresh_dir(spark, "archives")
    index = web_archive.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = web_archive.read_records(index, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
