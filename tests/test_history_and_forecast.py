"""Version history, demand forecasts, catalog tables and the repair of gaps."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridflow import jobs
from gridflow.plans import forecast, repair
from gridflow.schemas import DAILY_TOTALS_SCHEMA, HOURLY_SCHEMA
from gridflow.sources import catalog, tables

LOAD, DAILY = dt.datetime(2025, 4, 1, 0, 10), dt.datetime(2025, 4, 1, 0, 15)


def test_forecast_beats_a_flat_one_and_ignores_later_values(spark, data_dir, tmp_path):
    hourly = spark.read.parquet(f"{data_dir}/sf0.01/hourly_readings.parquet")
    limit = F.lit(jobs.FORECAST_FROM).cast("timestamp")
    later = hourly.where((F.col("timestamp") >= limit) & F.col("demand_mwh").isNotNull())
    forecast.train_demand_model(hourly, jobs.FORECAST_FROM, str(tmp_path / "model"))
    found = forecast.forecast_demand(spark, later, str(tmp_path / "model"))
    flat = hourly.where(F.col("timestamp") < limit).groupBy("region_code").agg(F.avg("demand_mwh").alias("flat"))
    errors = found.join(flat, "region_code").agg(
        F.sum(F.abs(F.col("demand_mwh") - F.col("predicted_mwh"))), F.sum(F.abs(F.col("demand_mwh") - F.col("flat")))
    ).first()
    assert errors[0] < errors[1] / 2 and found.count() == later.count()

    changed = hourly.withColumn("demand_mwh", F.when(F.col("timestamp") < limit, F.col("demand_mwh")).otherwise(F.lit(1)))
    forecast.train_demand_model(changed, jobs.FORECAST_FROM, str(tmp_path / "other"))
    keys = later.select("timestamp", "region_code")
    first, second = ({tuple(r[:2]): round(r[2], 6) for r in forecast.forecast_demand(spark, keys, str(tmp_path / m)).collect()} for m in ("model", "other"))
    assert first == second


def test_forecast_for_unknown_regions_and_from_nothing(spark, tmp_path):
    hour = dt.datetime(2025, 1, 6, 5)
    rows = [(hour, "A", None, 100, None, None, None, None, LOAD), (hour, "Z", None, 0, None, None, None, None, LOAD)]
    wanted = spark.createDataFrame([(hour + dt.timedelta(90), r) for r in "AZN"], "timestamp timestamp, region_code string")
    forecast.train_demand_model(spark.createDataFrame(rows, HOURLY_SCHEMA), hour + dt.timedelta(1), str(tmp_path / "m"))
    assert {r.region_code: r.predicted_mwh for r in forecast.forecast_demand(spark, wanted, str(tmp_path / "m")).collect()} == {"A": 100, "Z": 50, "N": 50}
    forecast.train_demand_model(spark.createDataFrame([], HOURLY_SCHEMA), hour, str(tmp_path / "n"))
    assert {r.predicted_mwh for r in forecast.forecast_demand(spark, wanted, str(tmp_path / "n")).collect()} == {0}


def test_catalog_tables_load_twice(spark, data_dir):
    folder = str(data_dir / "odd")
    try:
        first = {tuple(r) for r in jobs.catalog_tables(spark, folder).collect()}
        assert first == {tuple(r) for r in jobs.catalog_tables(spark, folder).collect()}
        hourly = spark.read.parquet(f"{folder}/hourly_readings.parquet")
        counts = hourly.agg(*[F.count(c) for c in hourly.columns]).first()
        wanted = {("silver.hourly_data", c, i + 1, hourly.count(), counts[i]) for i, c in enumerate(hourly.columns)}
        assert wanted == {r for r in first if r[0] == "silver.hourly_data"}
        summary = jobs.daily_summary(spark, folder)
        assert {(r[1], r[2], r[3]) for r in first if r[0] != "silver.hourly_data"} == {(c, i + 1, summary.count()) for i, c in enumerate(summary.columns)}
        assert catalog.STORAGE_DAY not in {r[1] for r in first}
    finally:
        for name in ("silver.hourly_data", "gold.daily_summary"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_gaps_are_requested_and_loaded_once(spark, tmp_path):
    first, last = dt.datetime(2025, 1, 1, 0), dt.datetime(2025, 1, 2, 1)
    hours = [first + dt.timedelta(hours=h) for h in range(26)]
    old = [(h, "AAA", "old", 1, None, None, None, None, LOAD) for h in hours if h.hour not in (3, 5)]
    hourly, gold, api = str(tmp_path / "hourly"), str(tmp_path / "gold"), tmp_path / "api"
    tables.seed_hourly(spark.createDataFrame([*old, *[(h, "BBB", None, 1, *[None] * 4, LOAD) for h in hours[1:]]], HOURLY_SCHEMA), hourly)
    totals = [(dt.date(2025, 1, d), "AAA", 9, 9, DAILY - dt.timedelta(9)) for d in (1, 2)]
    tables.seed_daily(spark.createDataFrame(totals, DAILY_TOTALS_SCHEMA), gold)
    regions = spark.createDataFrame([("AAA", True), ("BBB", True), ("CCC", False)], "region_code string, in_scope boolean")

    # Made-up answers: region AAA has one of its two missing hours, beside one that is there; region BBB has a bad record.
    def answer(region, start, end, *found):
        (api / region).mkdir(parents=True)
        data = [{"period": p, "respondent": region, "type": "D", "value": v} for p, v in found]
        (api / region / f"{start}_{end}.json").write_text(json.dumps({"response": {"data": data}}))

    answer("AAA", "2025-01-01T03", "2025-01-01T05", ("2025-01-01T03", 50), ("2025-01-01T04", "bad"), ("2025-01-01T03", 60))
    answer("BBB", "2025-01-01T00", "2025-01-01T00", ("2025-01-01T00", "bad"))
    (api / "AAA" / "2025-01-01T05_2025-01-01T05.json").write_text("{}")
    before = {tuple(r) for r in tables.read_hourly(spark, hourly).collect()}
    for run in ("r1", "r2"):
        repair.backfill_gaps(
            spark, regions, hourly, gold, first, last, LOAD, f"file://{api}/{{region}}/{{start}}_{{end}}.json",
            str(tmp_path / run), str(tmp_path / "quarantine"), LOAD, DAILY,
        )
        new = {tuple(r) for r in tables.read_hourly(spark, hourly).collect()} - before
        assert [(r[0], r[1], r[3]) for r in new] == [(dt.datetime(2025, 1, 1, 3), "AAA", 60)]
        assert before < {tuple(r) for r in tables.read_hourly(spark, hourly).collect()}
        days = {r.date.day: (r.total_demand_mwh, r.ingested_at) for r in tables.read_daily(spark, gold).collect()}
        assert days == {1: (82, DAILY), 2: (9, DAILY - dt.timedelta(9))}
        assert [r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["bad_value"]
