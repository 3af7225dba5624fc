"""Demand forecasts from past hours.

The model says that a region's demand is its own level times a shape that all
regions share: one factor per hour of the day, for working days and weekends.
Sharing the shape lets regions with few readings be forecast too.  Both parts
are plain averages, so training is a few aggregates at any size, and the model
is two small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Readings this many times above or below their region's median teach nothing.
OUTLIER = 5


def _moment() -> list[Column]:
    return [F.hour("timestamp").alias("hour"), (F.dayofweek("timestamp").isin(1, 7)).alias("weekend")]


def train_demand_model(hourly: DataFrame, until: dt.datetime, path: str) -> None:
    """Learn from the readings before ``until`` and save the model in ``path``.

    ``levels`` has the level of each region, and that of all under a NULL
    region; ``shape`` has the factor of each hour."""
    spark = hourly.sparkSession
    past = hourly.where((F.col("timestamp") < F.lit(until).cast("timestamp")) & F.col("demand_mwh").isNotNull())
    past = past.select("region_code", F.col("demand_mwh").cast("double").alias("demand"), *_moment())
    middle = past.where("demand > 0").groupBy("region_code").agg(F.percentile_approx("demand", 0.5).alias("middle"))
    usual = past.join(middle, "region_code").where(F.col("demand").between(F.col("middle") / OUTLIER, F.col("middle") * OUTLIER))
    means = usual.groupBy("region_code").agg(F.avg("demand").alias("mean"))
    shape = usual.join(means, "region_code").groupBy("hour", "weekend").agg(F.avg(F.col("demand") / F.col("mean")).alias("factor"))
    shape.coalesce(1).write.mode("overwrite").parquet(f"{path}/shape")  # 48 rows at most
    shape = spark.read.parquet(f"{path}/shape")
    levels = usual.join(shape, ["hour", "weekend"]).groupBy("region_code").agg(F.avg(F.col("demand") / F.col("factor")).alias("level"))
    overall = past.agg(F.lit(None).cast("string").alias("region_code"), F.avg("demand").alias("level"))
    levels.unionByName(overall).write.mode("overwrite").parquet(f"{path}/levels")


def forecast_demand(spark: SparkSession, hours: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_mwh`` to rows with ``timestamp`` and ``region_code``, by
    the model saved in ``path``.

    A region without a level gets that of all regions, an hour without a factor
    counts as an average one, and a model without readings forecasts zero."""
    levels = spark.read.parquet(f"{path}/levels")
    shape = spark.read.parquet(f"{path}/shape")
    overall = levels.where("region_code is null").agg(F.max("level").alias("overall"))
    shape = F.broadcast(shape.withColumnsRenamed({"hour": "_hour", "weekend": "_weekend"}))
    hour, weekend = _moment()
    known = hours.join(levels.where("region_code is not null"), "region_code", "left")
    known = known.join(shape, (F.col("_hour") == hour) & (F.col("_weekend") == weekend), "left").join(F.broadcast(overall))
    level = F.coalesce("level", "overall", F.lit(0.0))
    predicted = F.greatest(level * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return known.select(*[F.col(c) for c in hours.columns], predicted.alias("predicted_mwh"))
