"""Writing ledgers, validated feeds, exports and account state.

Every writer targets a folder the caller names; nothing is deleted.  Spark's
file committer publishes a folder only when its job succeeds, and the batch
job writes a ``_PUBLISHED`` marker last, so readers never see an unfinished
ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.functions.money import money_text


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_validated(classified: DataFrame, out_dir: str) -> None:
    """Valid rows and rejected rows (with their reason) in folders of their own.

    One write fills ``valid=true`` and ``valid=false``, so rows are classified once.
    """
    write_parquet(classified.withColumn("valid", F.col("status") == "valid"), out_dir, ["valid"])


def read_validated(classified: DataFrame, out_dir: str) -> DataFrame:
    """The rows that ``write_validated`` wrote of ``classified``, also if there were none."""
    return classified.sparkSession.read.schema(classified.schema).parquet(out_dir).select(*classified.columns)


def exported_columns(ledger: DataFrame, output_no: dict[str, int]) -> DataFrame:
    """What the lines of an export are made of.  It takes less room than the lines, so it is shuffled in their place."""
    mapping = F.create_map(*[x for name, no in output_no.items() for x in (F.lit(name), F.lit(no))])
    return ledger.select("policy", mapping[F.col("policy")].cast("int").alias("output_no"), "qid", "rank", "advertiser_id", "balance", "budget")


def line_text() -> Column:
    """A ledger row as 'qid, rank, advertiser_id, balance, budget ', with money written without trailing zeros."""
    return F.concat(
        F.concat_ws(
            ", ",
            F.col("qid").cast("string"),
            F.col("rank").cast("string"),
            F.col("advertiser_id").cast("string"),
            money_text(F.col("balance")),
            money_text(F.col("budget")),
        ),
        F.lit(" "),
    )


def export_lines(ledger: DataFrame, output_no: dict[str, int]) -> DataFrame:
    """One formatted line per ledger row."""
    return exported_columns(ledger, output_no).select("policy", "output_no", "qid", "rank", line_text().alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Attach line_no = 1, 2, ... in (qid, rank) order within each policy.

    Counts per (policy, qid block) are summed in order, so the numbering is a
    parallel prefix sum rather than one task per policy.
    """
    from bidflow.operators.scan import blocked_running

    d = blocked_running(
        lines,
        ["policy"],
        F.floor(F.col("qid") / (1 << 20)),
        [F.col("qid"), F.col("rank")],
        F.lit(1).cast("long"),
        "sum",
        "line_no",
    )
    return d.withColumn("line_no", F.col("line_no").cast("long"))


def write_policy_files(ledger: DataFrame, output_no: dict[str, int], out_dir: str) -> None:
    """Overwrite one headerless text output per policy (folder ``output_no=<n>``).

    Rows are range-partitioned and sorted by (output_no, qid, rank), so the
    part files of a folder, taken in name order, hold the lines in order and
    no single task writes a whole policy.
    """
    d = exported_columns(ledger, output_no).repartitionByRange("output_no", "qid", "rank").sortWithinPartitions("output_no", "qid", "rank")
    d.select("output_no", line_text().alias("line")).write.mode("overwrite").partitionBy("output_no").text(out_dir)
