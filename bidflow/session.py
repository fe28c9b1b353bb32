"""Session helpers: shared work folders and sensible defaults.

Jobs that cut lineage or publish tables write under the folder named by the
session's ``spark.checkpoint.dir`` (a shared file system on a cluster).  Only
a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only for local sessions."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; cluster jobs never use a machine-local folder"
        )
    root = tempfile.mkdtemp(prefix="bidflow-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a folder (the shared one)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/bidflow/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "bidflow", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, small runs)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make the package importable in Python workers (once per application).

    Operators that run Python inside tasks (the auction pass, streaming state
    updates) need ``bidflow`` on the executors; the archive is built on the
    driver and distributed by Spark itself.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="bidflow-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "bidflow"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="bidflow"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
