"""Daily aggregates of the hourly table, per UTC day and region.

Every output here is one ``groupBy(date, region_code)`` over the hourly
table.  Sums skip NULL and are NULL when every input is NULL, never zero.
All aggregate buffers are fixed-width, so Spark aggregates each partition
before the shuffle and ships at most one partial row per day and region
from each task; a region holding a third of the rows still ends in
(days x regions) small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions import utc_date
from gridflow.schemas import DAILY_KEY



def _d() -> Column:
    return F.col("demand_mwh")


def _err() -> Column:
    # Forecast error of one hour, only when both demand and forecast exist.
    d, f = F.col("demand_mwh"), F.col("demand_forecast_mwh")
    return F.when(d.isNotNull() & f.isNotNull(), d.cast("bigint") - f.cast("bigint"))


def _with_date(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("date", utc_date("timestamp"))


def _sum(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


def peak_hour_expr() -> Column:
    """UTC hour of the greatest demand, earliest on a tie.

    One packed BIGINT orders by demand and then by earlier hour, so the
    aggregate stays a fixed-width hash aggregate (no struct ordering).
    """
    packed = _d().cast("bigint") * F.lit(32) + (F.lit(23) - F.hour("timestamp"))
    return (F.lit(23) - (F.max(packed) - F.max(_d()).cast("bigint") * F.lit(32))).cast("int")


def totals_aggs() -> list[Column]:
    return [
        _sum("demand_mwh").alias("total_demand_mwh"),
        _sum("net_generation_mwh").alias("total_net_generation_mwh"),
    ]


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Total demand and net generation per UTC day and region."""
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(*totals_aggs())


def daily_demand_stats(hourly: DataFrame) -> DataFrame:
    """Mean and peak demand over the hours that have one, and their count."""
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(
        F.avg(_d()).alias("average_demand_mwh"),
        F.max(_d()).alias("peak_demand_mwh"),
        F.count(_d()).alias("n_demand_hours"),
    )


def daily_peak_hour(hourly: DataFrame) -> DataFrame:
    """UTC hour of the day's peak demand (earliest on a tie) and that demand."""
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(
        peak_hour_expr().alias("peak_hour"),
        F.max(_d()).alias("peak_demand_mwh"),
    )


def daily_forecast_error(hourly: DataFrame) -> DataFrame:
    """Total forecast, and signed sum and mean of demand minus forecast over
    the hours that have both."""
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(
        _sum("demand_forecast_mwh").alias("total_forecast_mwh"),
        F.sum(_err()).alias("forecast_error_mwh"),
        F.avg(_err()).alias("average_forecast_error_mwh"),
    )


def daily_interchange(hourly: DataFrame) -> DataFrame:
    """Signed net interchange (negative is net import)."""
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(
        _sum("total_interchange_mwh").alias("total_interchange_mwh")
    )


SUMMARY_COLUMNS = [
    "date",
    "region_code",
    "region_name",
    "total_demand_mwh",
    "average_demand_mwh",
    "peak_demand_mwh",
    "peak_hour",
    "total_forecast_mwh",
    "forecast_error_mwh",
    "average_forecast_error_mwh",
    "total_net_generation_mwh",
    "total_interchange_mwh",
    "value_units",
    "ingested_at",
]


def daily_summary(hourly: DataFrame, ingested_at) -> DataFrame:
    """The full daily summary row, stamped ``ingested_at``.

    Labels are the greatest non-NULL name and units of the day.
    """
    g = _with_date(hourly).groupBy(*DAILY_KEY).agg(
        F.max("region_name").alias("region_name"),
        _sum("demand_mwh").alias("total_demand_mwh"),
        F.avg(_d()).alias("average_demand_mwh"),
        F.max(_d()).alias("peak_demand_mwh"),
        peak_hour_expr().alias("peak_hour"),
        _sum("demand_forecast_mwh").alias("total_forecast_mwh"),
        F.sum(_err()).alias("forecast_error_mwh"),
        F.avg(_err()).alias("average_forecast_error_mwh"),
        _sum("net_generation_mwh").alias("total_net_generation_mwh"),
        _sum("total_interchange_mwh").alias("total_interchange_mwh"),
        F.max("value_units").alias("value_units"),
    )
    return g.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp")).select(
        *SUMMARY_COLUMNS
    )


def daily_metric_completeness(hourly: DataFrame) -> DataFrame:
    """Hours per day and region carrying each measure, all four, or none."""
    m = [F.col(c) for c in ("demand_mwh", "demand_forecast_mwh", "net_generation_mwh", "total_interchange_mwh")]
    all_set = m[0].isNotNull() & m[1].isNotNull() & m[2].isNotNull() & m[3].isNotNull()
    none_set = m[0].isNull() & m[1].isNull() & m[2].isNull() & m[3].isNull()
    return _with_date(hourly).groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count(m[0]).alias("n_demand"),
        F.count(m[1]).alias("n_forecast"),
        F.count(m[2]).alias("n_generation"),
        F.count(m[3]).alias("n_interchange"),
        F.count(F.when(all_set, 1)).alias("n_complete"),
        F.count(F.when(none_set, 1)).alias("n_empty"),
    )


def new_days(hourly: DataFrame, gold: DataFrame) -> DataFrame:
    """Daily groups of the hourly table whose key the daily table lacks, with
    their hour count and totals.  Catalyst pushes the anti join below the
    aggregate when it pays."""
    daily = _with_date(hourly).groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("n_hours"), *totals_aggs()
    )
    return daily.join(gold.select(*DAILY_KEY), DAILY_KEY, "left_anti")


def stale_days(hourly: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored daily rows whose totals differ from the hourly table's current
    totals (NULL equals NULL, NULL differs from a number)."""
    current = _with_date(hourly).groupBy(*DAILY_KEY).agg(
        _sum("demand_mwh").alias("current_demand_mwh"),
        _sum("net_generation_mwh").alias("current_net_generation_mwh"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    stored = gold.select(
        *DAILY_KEY,
        F.col("total_demand_mwh").alias("stored_demand_mwh"),
        F.col("total_net_generation_mwh").alias("stored_net_generation_mwh"),
    ).distinct()
    j = stored.join(current, DAILY_KEY, "inner")
    differs = ~F.col("stored_demand_mwh").eqNullSafe(F.col("current_demand_mwh")) | ~F.col(
        "stored_net_generation_mwh"
    ).eqNullSafe(F.col("current_net_generation_mwh"))
    return j.filter(differs).select(
        *DAILY_KEY,
        "stored_demand_mwh",
        "current_demand_mwh",
        "stored_net_generation_mwh",
        "current_net_generation_mwh",
        "n_hours",
    )
