"""The system peak of each month and every region's part in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _earliest_greatest(value: str) -> Column:
    """(value, timestamp) of the greatest value, the earliest on a tie."""
    return F.max_by(F.struct(value, "timestamp"), F.struct(value, -F.unix_micros("timestamp")))


def system_peaks(hourly: DataFrame) -> DataFrame:
    """Per month (first day, UTC) and region with demand: the hour of greatest
    demand over all regions together, the region's demand and share in it, and
    the region's own peak.

    Only one row per hour and one per month leave the first aggregates, so
    finding the peak costs little whatever the number of regions."""
    used = hourly.where("demand_mwh is not null").select(
        F.trunc("timestamp", "month").alias("month"), "timestamp", "region_code", "demand_mwh"
    )
    system = used.groupBy("month", "timestamp").agg(F.sum(F.col("demand_mwh").cast("bigint")).alias("total"))
    peaks = system.groupBy("month").agg(_earliest_greatest("total").alias("peak")).select(
        "month", F.col("peak.timestamp").alias("system_peak_hour"), F.col("peak.total").alias("system_peak_mwh")
    )
    joined = used.join(peaks, "month")
    regions = joined.groupBy("month", "region_code", "system_peak_hour", "system_peak_mwh").agg(
        F.max(F.when(F.col("timestamp") == F.col("system_peak_hour"), F.col("demand_mwh"))).alias("region_demand_mwh"),
        _earliest_greatest("demand_mwh").alias("own"),
    )
    share = F.when(F.col("system_peak_mwh") != 0, F.col("region_demand_mwh") / F.col("system_peak_mwh"))
    return regions.select(
        "month",
        "region_code",
        "system_peak_hour",
        "system_peak_mwh",
        "region_demand_mwh",
        share.alias("share"),
        F.col("own.demand_mwh").alias("own_peak_mwh"),
        F.col("own.timestamp").alias("own_peak_hour"),
    )
