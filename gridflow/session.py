"""Session settings and job workspaces."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Hour labels, days and landing paths are UTC; pin the session to it.
    JSON documents that repeat a key are valid: the last one counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def use_short_tasks(spark: SparkSession) -> SparkSession:
    """Bound what one task of a load takes in, whatever the input's size.

    Landed records take few bytes in Parquet but many in memory, so Spark's
    usual file splits give tasks more groups than their memory holds.  Enough
    shuffle partitions do the same after an exchange; adaptive execution joins
    only those that turn out small: ids and positions shrink to a few bytes a row
    when they move, so its usual size would give a task millions of rows."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.conf.set("spark.sql.files.openCostInBytes", "128k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "200")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and working tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own;
    on a cluster a missing setting is an error, never a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="gridflow-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/gridflow/{name}-{uuid.uuid4().hex[:12]}"
