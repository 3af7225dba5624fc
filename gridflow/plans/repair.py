"""Repair of hours that the hourly table lacks.

Cursors only move forward, so an hour that was late at the API is never asked
for again.  This job asks for exactly the missing hours, loads them, and
refreshes the daily totals of the days that gained some.  It doesn't read or
move the cursors, and rows that exist never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import hour_label, utc_date
from gridflow.plans.gold import refresh_keys
from gridflow.plans.silver import load_records
from gridflow.schemas import HOURLY_KEY, RECORD_COLUMNS
from gridflow.sources import api
from gridflow.sources.payloads import explode_records, malformed_ids
from gridflow.sources.tables import read_hourly


def missing_hours(hourly: DataFrame, regions: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime) -> DataFrame:
    """Hours without a row, per in-scope region and UTC day, as one request:
    ``window_start`` and ``window_end`` span ``hours``, the missing labels."""
    hours = F.sequence(F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
    wanted = regions.where("in_scope").select("region_code").distinct().select("region_code", F.explode(hours).alias("timestamp"))
    missing = wanted.join(hourly.select(*HOURLY_KEY), HOURLY_KEY, "left_anti")
    return missing.groupBy("region_code", utc_date("timestamp").alias("date")).agg(
        F.min("timestamp").alias("window_start"),
        F.max("timestamp").alias("window_end"),
        F.collect_set(hour_label("timestamp")).alias("hours"),  # 24 at most
    )


def backfill_gaps(
    spark: SparkSession,
    regions: DataFrame,
    hourly_path: str,
    gold_path: str,
    first_hour: dt.datetime,
    last_hour: dt.datetime,
    now: dt.datetime,
    url_template: str,
    run_dir: str,
    quarantine_dir: str,
    load_time: dt.datetime,
    daily_time: dt.datetime,
    api_key: str | None = None,
) -> None:
    """Fetch and load the missing hours of an inclusive range.

    The records of a region's missing hours of one day load wholly or not at
    all, as one response; what the API also sends of other hours plays no part.
    Hours that the API lacks stay missing and are asked for again next time."""
    wanted = missing_hours(read_hourly(spark, hourly_path), regions, first_hour, last_hour)
    wanted = wanted.withColumn("payload_id", F.xxhash64("region_code", "date"))
    wanted.write.mode("overwrite").parquet(f"{run_dir}/wanted")
    wanted = spark.read.parquet(f"{run_dir}/wanted")

    requests = api.request_slices(wanted.select("region_code", "window_start", "window_end"), 24)
    docs = api.fetch_documents(requests, url_template, api_key)
    docs.select(
        F.xxhash64("region_code", utc_date("window_start")).alias("payload_id"), "region_code",
        F.lit(now).cast("timestamp").alias("landed_at"), "body",
    ).write.mode("overwrite").parquet(f"{run_dir}/responses")
    responses = spark.read.parquet(f"{run_dir}/responses")

    records = explode_records(responses, keep=["region_code", "landed_at"]).join(wanted.select("payload_id", "hours"), "payload_id")
    records = records.where((F.col("respondent") == F.col("region_code")) & F.array_contains("hours", F.col("period")))
    load_records(
        spark, records.select(*RECORD_COLUMNS), hourly_path, run_dir, quarantine_dir, load_time, malformed_ids(responses)
    )
    gained = spark.read.parquet(f"{run_dir}/incoming").select("date", "region_code")
    refresh_keys(spark, read_hourly(spark, hourly_path), gained, gold_path, f"{run_dir}/gold", daily_time)
