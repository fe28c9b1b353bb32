"""Headerless tab-separated feeds with a fixed schema.

Each line is one row; fields are in schema order, separated by one tab, with
no quoting or escaping, and an empty field is null.  Lines are read as raw
text (only "\\n" ends a line) and cut with ``split``, so nothing is trimmed,
unquoted or inferred: spaces, double quotes and case stay byte for byte.  A
line with fewer fields reads the missing trailing fields as null.  The last
field keeps any further tabs.  Timestamps are 'yyyy-MM-dd HH:mm:ss.SSSSSS' in
UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidflow.schemas import ADVERTISERS, KEYWORDS, SEARCH_QUERIES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _typed(raw: Column, dtype: T.DataType) -> Column:
    field = F.when(raw == "", F.lit(None)).otherwise(raw)
    if isinstance(dtype, T.StringType):
        return field.cast("string")
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(F.concat(field, F.lit("Z")), TIMESTAMP_FORMAT + "X")
    return field.cast(dtype)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless TSV file or folder with the given fixed schema."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\t", len(schema.fields))
    return lines.select(
        *[_typed(F.try_element_at(parts, F.lit(i + 1)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def read_advertisers_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, ADVERTISERS)


def read_keywords_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, KEYWORDS)


def read_search_queries_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, SEARCH_QUERIES)


def tsv_lines(df: DataFrame) -> DataFrame:
    """Rows as TSV lines (null as an empty field, UTC timestamps, plain decimals)."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            txt = F.date_format(
                F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")), TIMESTAMP_FORMAT
            )
        else:
            txt = c.cast("string")
        fields.append(F.coalesce(txt, F.lit("")))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Write rows as a headerless TSV folder (the inverse of ``read_tsv``)."""
    tsv_lines(df).write.mode("overwrite").option("lineSep", "\n").text(path)
