"""The hourly ingest job and one full incremental pass.

Ingest: compute each in-scope region's window from its cursor and the
clock, fetch the window from the API (cut into slices), keep the fetched
documents under the run folder so they are fetched once, land the
non-empty ones under ``landing_root/<region>/<slice start>/YYYY/MM/DD/HH/mmss.json``
without overwriting, and only then move the cursor of every region whose
non-empty slices all landed to its requested end.  A failure before the cursor write
leaves the cursors where they were; the next run fetches the same hours,
lands the same files again (identical content counts as landed) and the
hourly load's newest-response rule absorbs the repeat.

The incremental pass adds the hourly load of every landed file that isn't
loaded yet and the insert-only daily job.  A pass that stops after landing
leaves its files to the next one, which loads them.  Run again with the same
clock, it requests nothing (every window is empty) and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import hour_label
from gridflow.operators.ingest import ingest_windows
from gridflow.plans import gold as gold_plans
from gridflow.schemas import PAYLOAD_SCHEMA
from gridflow.sources import api, landing, tables
from gridflow.streaming.loads import stream_files_to_hourly

CURSOR_DDL = "region_code string, last_ingested_utc timestamp"


def fetched_payloads(docs: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """Fetched documents as response rows stamped with the landing clock; the
    id is a hash of the region, slice start and clock."""
    now = F.lit(landed_at).cast("timestamp")
    return docs.select(
        F.xxhash64("region_code", "window_start", now).alias("payload_id"),
        "region_code",
        "window_start",
        "window_end",
        now.alias("landed_at"),
        "body",
    )


def read_cursors(spark: SparkSession, path: str) -> DataFrame:
    """The cursor of each region.  A cursor only moves forward, and a move is
    appended, so the greatest one counts and a failed write loses nothing."""
    rows = spark.read.schema(CURSOR_DDL).parquet(path)
    return rows.groupBy("region_code").agg(F.max("last_ingested_utc").alias("last_ingested_utc"))


def moved_cursors(windows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New cursors of the regions that landed something and had nothing
    refused: the requested end of their window."""
    full = outcomes.groupBy("region_code").agg(
        F.bool_or(F.col("status") == "landed").alias("landed"), F.bool_or(F.col("status") == "refused").alias("refused")
    )
    moved = windows.join(full.filter("landed and not refused"), "region_code", "left_semi")
    return moved.select("region_code", F.col("window_end").alias("last_ingested_utc"))


def ingest_cycle(
    spark: SparkSession,
    regions: DataFrame,
    cursor_path: str,
    now: dt.datetime,
    url_template: str,
    landing_root: str,
    run_dir: str,
    api_key: str | None = None,
    hours_per_request: int = 24 * 31,
) -> DataFrame:
    """One ingest run; returns one row per fetched slice with its landing
    status and path (written under ``run_dir`` and read back)."""
    cursors = read_cursors(spark, cursor_path)
    windows = ingest_windows(regions, cursors, now).select(
        "region_code", "window_start", "window_end"
    )
    windows.write.mode("overwrite").parquet(f"{run_dir}/windows")
    windows = spark.read.parquet(f"{run_dir}/windows")

    docs = api.fetch_documents(
        api.request_slices(windows, hours_per_request), url_template, api_key
    )
    fetched_payloads(docs, now).write.mode("overwrite").parquet(f"{run_dir}/responses")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{run_dir}/responses")

    slices = payloads.withColumn("slice", F.concat_ws("/", "region_code", hour_label("window_start")))
    report = landing.land(slices, landing_root, f"{run_dir}/landing", folder="slice")
    outcomes = payloads.select("payload_id", "region_code").join(report.select("payload_id", "status"), "payload_id")
    moved_cursors(windows, outcomes).write.mode("append").parquet(cursor_path)
    return payloads.select("payload_id", "region_code", "window_start", "window_end").join(
        report.select("payload_id", "status", "path"), "payload_id"
    )


def incremental_cycle(
    spark: SparkSession,
    regions: DataFrame,
    cursor_path: str,
    hourly_path: str,
    gold_path: str,
    now: dt.datetime,
    url_template: str,
    landing_root: str,
    run_dir: str,
    load_dir: str,
    load_time: dt.datetime,
    daily_time: dt.datetime,
    api_key: str | None = None,
    hours_per_request: int = 24 * 31,
) -> DataFrame:
    """Fetch and land, load all landed responses that aren't loaded yet into
    the hourly table, then append new days to the daily table; returns the
    daily table.

    ``run_dir`` is this run's own folder.  ``load_dir`` stays from run to run:
    it records which landed files the hourly table has had."""
    ingest_cycle(
        spark,
        regions,
        cursor_path,
        now,
        url_template,
        landing_root,
        f"{run_dir}/ingest",
        api_key,
        hours_per_request,
    )
    stream_files_to_hourly(spark, landing_root, hourly_path, f"{load_dir}/loads", f"{load_dir}/checkpoint", load_time)
    hourly = tables.read_hourly(spark, hourly_path).drop("date")
    gold_plans.gold_insert_only(spark, hourly, gold_path, daily_time)
    return tables.read_daily(spark, gold_path)
