"""The daily jobs: daily totals from the hourly table into the daily table.

``insert_only`` appends only days the daily table lacks, so a day keeps the
totals of its first run even when later hours arrive.  ``refresh``
recomputes the given days and replaces their rows; it is the mode to use
when hours can arrive late.  Both rewrite nothing outside the days they add
or refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import utc_date
from gridflow.operators.daily import daily_summary, daily_totals
from gridflow.schemas import DAILY_KEY, DAILY_TOTALS_COLUMNS
from gridflow.sources.tables import append_daily, touched_dates, upsert_daily, write_by_date


def stamped_totals(hourly: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Daily totals of ``hourly`` stamped ``ingested_at``."""
    return daily_totals(hourly).withColumn(
        "ingested_at", F.lit(ingested_at).cast("timestamp")
    ).select(*DAILY_TOTALS_COLUMNS)


def gold_insert_only(spark: SparkSession, hourly: DataFrame, gold_path: str, ingested_at: dt.datetime) -> None:
    """Append the daily totals of keys the daily table lacks."""
    append_daily(spark, gold_path, stamped_totals(hourly, ingested_at))


def gold_refresh(
    spark: SparkSession, hourly: DataFrame, gold_path: str, run_dir: str, ingested_at: dt.datetime
) -> None:
    """Recompute every day of ``hourly`` and replace those rows."""
    upsert_daily(spark, gold_path, stamped_totals(hourly, ingested_at), run_dir)


def refresh_keys(
    spark: SparkSession,
    hourly: DataFrame,
    keys: DataFrame,
    gold_path: str,
    run_dir: str,
    ingested_at: dt.datetime,
) -> None:
    """Recompute the totals of the given (date, region_code) keys from the
    hourly table and replace those daily rows.  Where ``hourly`` has the
    partition column ``date``, only the touched partitions are read."""
    if "date" not in hourly.columns:
        hourly = hourly.withColumn("date", utc_date("timestamp"))
    rows = hourly.filter(F.col("date").isin(touched_dates(keys))).join(
        keys.select(*DAILY_KEY).distinct(), DAILY_KEY, "left_semi"
    )
    gold_refresh(spark, rows.drop("date"), gold_path, run_dir, ingested_at)


def write_summary(hourly: DataFrame, path: str, ingested_at: dt.datetime) -> None:
    """Write the daily summary of ``hourly``, keyed by date and region and
    partitioned by date."""
    write_by_date(daily_summary(hourly, ingested_at), path, "overwrite")
