"""Responses whose records arrive in several batches of a stream.

A response loads wholly or not at all, so each batch judges the responses it
touches over all their records so far.  A response that turns invalid after
part of it was loaded is withdrawn: its hours go back to the newest row that
remains, or away.  The quarantine holds the last verdict of each response.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import parse_hour_label, utc_date
from gridflow.operators.records import rejected_ids, rows_from_groups
from gridflow.schemas import HOURLY_KEY, RECORD_SCHEMA
from gridflow.sources.tables import (
    STORED_HOURLY,
    exists,
    newest_stored,
    publish_staged,
    read_hourly,
    write_by_date,
)


def _records_in(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    names = [unquote(r[0]) for r in files.select("file").distinct().collect()]  # one row per file
    return spark.read.schema(RECORD_SCHEMA).parquet(*names) if names else None


def whole_responses(batch: DataFrame, batch_id: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The records of all responses in ``batch``, with those of earlier
    batches, and the ids of the responses that earlier batches had part of.

    ``batch`` has the ``payload_id``, ``landed_at`` and ``file`` of its records.
    ``folder`` keeps which response was in which file, by landing day, which all
    records of a response share, so only the batch's own days are looked
    through.  A retried batch replaces what it wrote.
    """
    spark = batch.sparkSession
    (
        batch.select("payload_id", "file", F.to_date("landed_at").alias("day"))
        .distinct()
        .repartition("day")
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(folder)
    )
    arrived = spark.read.schema("payload_id bigint, file string, day date, batch bigint").parquet(folder)
    own = arrived.filter(F.col("batch") == batch_id)
    days = [r[0] for r in own.select("day").distinct().collect()]
    earlier = arrived.filter((F.col("batch") < batch_id) & F.col("day").isin(days))
    split = own.select("payload_id").distinct().join(earlier, "payload_id", "left_semi")
    records = _records_in(spark, own)
    before = _records_in(spark, earlier.join(split, "payload_id", "left_semi"))
    if before is not None:
        records = records.unionByName(before.join(split, "payload_id", "left_semi"))
    return records, split


def keep_first_state(hourly_path: str, records: DataFrame, folder: str) -> list:
    """Copy each date of the hourly table to ``folder`` before the stream
    first writes to it; returns the dates that ``records`` describe."""
    spark = records.sparkSession
    hours = records.select("period").distinct()
    dates = hours.select(utc_date(parse_hour_label("period")).alias("date")).distinct().collect()
    dates = sorted(r["date"] for r in dates if r["date"] is not None)
    new = [d for d in dates if not exists(spark, f"{folder}/date={d}")]
    if new:
        write_by_date(read_hourly(spark, hourly_path, with_provenance=True).filter(F.col("date").isin(new)), folder)
    return dates


def renew_verdicts(spark: SparkSession, folder: str, verdicts: DataFrame, staged: str) -> None:
    """Replace what the quarantine at ``folder`` says of responses that
    ``verdicts`` judge otherwise; those that load now leave it.

    The whole quarantine is staged before it is replaced, so that a batch that
    stopped in between ends its work when it is tried again.
    """
    if not exists(spark, f"{staged}/_SUCCESS"):
        known = spark.read.parquet(folder)
        said = [c for c in verdicts.columns if c != "payload_id"]
        now = verdicts.select("payload_id", F.struct(*said).alias("now"))
        changed = known.join(now, "payload_id").filter(~F.struct(*said).eqNullSafe(F.col("now"))).select("payload_id", "now.*")
        if changed.isEmpty():
            return
        rest = known.join(changed, "payload_id", "left_anti")
        rest.unionByName(changed.filter(F.col("reason").isNotNull())).write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(folder)


def withdraw(
    spark: SparkSession,
    hourly_path: str,
    rejected: DataFrame,
    dates: list,
    groups: str,
    first_state: str,
    run_dir: str,
    ingested_at: dt.datetime,
) -> DataFrame:
    """Take the rows of ``rejected`` responses out of the hourly table.

    Each of their hours gets the newest row among the accepted responses of
    all batches (``groups`` is the pattern of their pivot groups) and the
    table's first state.  Returns the keys that changed.
    """
    hourly = read_hourly(spark, hourly_path, with_provenance=True).filter(F.col("date").isin(dates))
    lost = f"{run_dir}/withdrawn"
    hourly.join(rejected, "payload_id", "left_semi").select(*HOURLY_KEY, "date").write.mode("overwrite").parquet(lost)
    lost = spark.read.parquet(lost)
    changed = [r[0] for r in lost.select("date").distinct().collect()]
    if not changed:
        return lost

    # The last batch that had a part of a response judged all of it.
    every = spark.read.parquet(groups).withColumn("batch", F.regexp_extract("_metadata.file_path", "batch-([0-9]+)/groups", 1).cast("bigint"))
    every = every.join(every.groupBy("payload_id").agg(F.max("batch").alias("batch")), ["payload_id", "batch"])
    versions = rows_from_groups(every.join(lost, HOURLY_KEY, "left_semi"), rejected_ids(every)).withColumns(
        {"ingested_at": F.lit(ingested_at).cast("timestamp"), "date": utc_date("timestamp")}
    )
    first = read_hourly(spark, first_state, with_provenance=True).filter(F.col("date").isin(changed))
    first = first.join(lost, HOURLY_KEY, "left_semi").join(rejected_ids(every), "payload_id", "left_anti")
    rows = newest_stored(first, versions)
    others = hourly.filter(F.col("date").isin(changed)).join(lost, HOURLY_KEY, "left_anti")
    staged = f"{run_dir}/staged_withdrawal"
    write_by_date(others.select(*STORED_HOURLY, "date").unionByName(rows.select(*STORED_HOURLY, "date")), staged)
    left = {r[0] for r in read_hourly(spark, staged).select("date").distinct().collect()}
    publish_staged(spark, staged, hourly_path)
    for date in set(changed) - left:  # a date without rows has no staged files to replace the old ones
        hourly.select(*STORED_HOURLY).limit(0).write.mode("overwrite").parquet(f"{hourly_path}/date={date}")
    return lost
