"""Working tables in the cluster's shared folder, and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.session import new_workspace

# Texts that a Python worker is handed at once.
TEXTS_AT_ONCE = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python workers fewer texts at once than Spark's 10,000.

    Workers keep the memory of their largest batch for later stages, so this
    bounds what a chain of jobs takes beside the JVM."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs only its unfinished tasks.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
