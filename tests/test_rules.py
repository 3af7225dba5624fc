"""Rules that hold at every size: strict documents, exact numbers, touched dates only."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from gridflow.functions import value_to_int
from gridflow.operators import records
from gridflow.plans import gold, silver
from gridflow.schemas import HOURLY_SCHEMA
from gridflow.session import use_utc
from gridflow.sources import tables
from tests.conftest import record_rows

NOW = dt.datetime(2025, 1, 5)


def test_exponents_are_exact(spark):
    values = {"9007199254740993e0": 9007199254740993, "1.25e1": 12, "-12.9e0": -12, "1e3": 1000, "1e30": None}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r["value"]: r["n"] for r in df.select("value", value_to_int("value").alias("n")).collect()} == values


def test_plain_pivot_keeps_long_region_codes(spark):
    recs = record_rows(spark, [(1, 0, "2025-01-01T00", "A" * 12, None, "D", "5", None), (1, 1, "2025-01-01T00", "B", None, "D", "x", None)])
    assert [(r["region_code"], r["demand_mwh"]) for r in records.hourly_pivot(recs).collect()] == [("A" * 12, 5)]


def test_records_are_exchanged_once(spark):
    recs = record_rows(spark, [(1, 0, "2025-01-01T00", "A", None, "D", "5", None)])
    plan = records.hourly_pivot(recs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def _load(spark, root, day, run):
    recs = record_rows(spark, [(day, 0, f"2025-01-0{day}T03", "A", None, "D", str(day), None), (90 + day, 0, "bad", "A", None, "D", "1", None)])
    silver.load_records(spark, recs, f"{root}/silver/hourly_readings", f"{root}/{run}", f"{root}/quarantine", NOW)


def test_loads_touch_their_dates_only_and_show_in_the_catalog(spark, tmp_path):
    use_utc(spark)
    root = str(tmp_path)
    hourly = f"{root}/silver/hourly_readings"
    tables.seed_hourly(spark.createDataFrame([], HOURLY_SCHEMA), hourly)
    try:
        tables.create_tables(spark, root)
        _load(spark, root, 1, "a")
        assert spark.table("silver.hourly_readings").count() == 1
        before = sorted(Path(hourly, "date=2025-01-01").iterdir())
        _load(spark, root, 2, "b")
        _load(spark, root, 2, "c")
        tables.create_tables(spark, root)
        assert spark.table("silver.hourly_readings").count() == 2
        assert sorted(Path(hourly, "date=2025-01-01").iterdir()) == before
        assert spark.read.parquet(f"{root}/quarantine").count() == 2
    finally:
        for name in ("silver.hourly_readings", "gold.daily_totals", "gold.daily_summary"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_refresh_reads_touched_partitions(spark, tmp_path, monkeypatch):
    hourly = str(tmp_path / "hourly")
    tables.seed_hourly(spark.createDataFrame([(dt.datetime(2025, 1, d, 4), "A", None, d, None, None, None, None, NOW) for d in (1, 2, 3)], HOURLY_SCHEMA), hourly)
    seen = []
    monkeypatch.setattr(gold, "gold_refresh", lambda spark, rows, *args: seen.append(rows))
    keys = spark.createDataFrame([(dt.date(2025, 1, 2), "A")], "date date, region_code string")
    gold.refresh_keys(spark, tables.read_hourly(spark, hourly), keys, "", "", NOW)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert seen[0].agg(F.sum("demand_mwh")).first()[0] == 2
    assert "PartitionFilters: [isnotnull(date" in plan or "PartitionFilters: [(date" in plan
