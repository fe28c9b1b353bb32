"""Exact deduplication as a stream with state that never expires.

Every row enters an arrival log: the digest of its text, its id, and its
locator, which is the file and the position in it where the text lies.  A
Structured Streaming query folds the log into RocksDB state, one entry for each
digest, with the row that stays (the largest id, then the largest locator) and
the number of copies.  Later arrivals with the same ``state_dir`` meet all
earlier ones.

A matching digest alone doesn't make a copy.  Each such row is compared byte
for byte with the text at the locator of the row that stays; rows that differ
from it are grouped by their full text.

A null text counts as empty.  Every row gets a result, repeated rows too, and
of rows with the same text exactly one stays.  A null id counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.session import fresh_dir

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Stores are many and small, so they don't reserve disk ahead.
_RESERVE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
_LOG = "digest binary, place struct<id:bigint,file:string,row:bigint>, sha binary"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def stored_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as rows that come straight from files, which a locator can name."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        path = fresh_dir(docs.sparkSession, "texts")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path)


def _located(docs: DataFrame, id_col: str) -> DataFrame:
    """text and place of each row."""
    docs = stored_rows(docs)
    at = docs.metadataColumn("_metadata")
    place = F.struct(F.col(id_col).cast("long").alias("id"), at["file_path"].alias("file"), at["row_index"].alias("row"))
    return docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), place.alias("place"))


def _fold(spark: SparkSession, log_dir: str, state_dir: str) -> None:
    """Run the arrival log through the keyed state; each batch writes the entries that it changed."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/entries/batch={batch_id}")

    settings = {_PROVIDER: _ROCKSDB, _RESERVE: "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        entries = spark.readStream.schema(_LOG).parquet(f"{log_dir}/*").groupBy("digest").agg(F.max("place").alias("keep"), F.count("*").alias("copies"))
        query = (
            entries.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    state_dir: str | None = None,
    earlier: DataFrame | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Find the rows of ``docs`` whose texts are identical.

    Returns for each row: ``id_col``, place (its locator), keep_id, group_size long,
    kept boolean and text_sha256 (lowercase hex).  To continue, pass a shared folder
    as ``state_dir`` and the documents of the calls before as ``earlier``; their rows
    count as copies and may be the ones that stay.  ``digest`` gives the state's key.
    """
    spark = docs.sparkSession
    state_dir = state_dir or fresh_dir(spark, "exact-dedup")
    rows = _located(docs, id_col)
    arrivals = fresh_dir(spark, "arrivals").rsplit("/", 1)[-1]
    key = digest(F.col("text")).alias("digest")
    rows.select(key, "place", sha256(F.col("text")).alias("sha")).write.parquet(f"{state_dir}/log/{arrivals}")
    _fold(spark, f"{state_dir}/log", state_dir)
    entries = spark.read.parquet(f"{state_dir}/entries").groupBy("digest").agg(F.max_by(F.struct("keep", "copies"), "batch").alias("entry"))
    entries = entries.select("digest", "entry.*")

    known = rows if earlier is None else rows.unionByName(_located(earlier, id_col))
    hits = known.select(key, "text").join(entries.filter("copies > 1").select("digest"), "digest", "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.count("*").alias("rows")).groupBy("digest").agg(F.count("*").alias("texts"))
    differing = fresh_dir(spark, "differing")
    texts.filter("texts > 1").select("digest").write.parquet(differing)
    differing = spark.read.schema("digest binary").parquet(differing)

    log = spark.read.parquet(f"{state_dir}/log/{arrivals}")
    if not differing.isEmpty():
        # texts that differ under one digest: the text itself is the key
        own = known.select(key, "text", "place").join(differing, "digest", "left_semi")
        classes = own.groupBy("digest", "text").agg(F.max("place").alias("keep"), F.count("*").alias("copies"))
        settled = own.join(classes, ["digest", "text"]).select("place", "keep", "copies")
        plain = log.join(differing, "digest", "left_anti").join(entries, "digest").select("place", "sha", "keep", "copies")
        found = log.select("place", "sha").join(settled, "place").select("place", "sha", "keep", "copies").unionByName(plain)
    else:
        found = log.join(entries, "digest")
    return found.select(
        F.col("place.id").alias(id_col),
        "place",
        F.col("keep.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    docs = stored_rows(docs)
    stay = find_copies(docs, id_col).filter("kept").select(F.col("place.file").alias("file"), F.col("place.row").alias("row"))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    at = docs.select(whole, docs.metadataColumn("_metadata")["file_path"].alias("file"), docs.metadataColumn("_metadata")["row_index"].alias("row"))
    return at.join(stay, ["file", "row"], "left_semi").select("doc.*")
