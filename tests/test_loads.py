"""The hourly load and the two daily modes, written to a fresh folder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.plans import gold, silver
from gridflow.schemas import DAILY_TOTALS_SCHEMA, HOURLY_SCHEMA
from gridflow.session import use_short_tasks
from gridflow.sources import tables
from tests.conftest import record_rows

LOAD = dt.datetime(2025, 4, 1, 0, 10)
DAILY = dt.datetime(2025, 4, 1, 0, 15)
OLD = dt.datetime(2025, 3, 1)


@pytest.fixture()
def hourly_path(spark, tmp_path):
    seed = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 1, 0), "AAA", "A", 1, 1, 1, 1, "MWh", OLD),
            (dt.datetime(2025, 1, 1, 1), "AAA", "A", 2, None, 7, None, "MWh", OLD),
            (dt.datetime(2025, 1, 5, 0), "AAA", "A", 9, 9, 9, 9, "MWh", OLD),
        ],
        HOURLY_SCHEMA,
    )
    path = str(tmp_path / "hourly")
    tables.seed_hourly(seed, path)
    return path


def _hourly(spark, path):
    return {(r.timestamp, r.region_code): r for r in tables.read_hourly(spark, path).collect()}


def _load(spark, recs, path, tmp_path, name):
    return silver.load_records(
        spark, recs, path, str(tmp_path / name), str(tmp_path / "quarantine"), LOAD
    )


def test_load_upserts_whole_rows_and_quarantines(spark, tmp_path, hourly_path):
    recs = record_rows(
        spark,
        [
            # replaces 01:00 wholly: measures it lacks become NULL
            (1, 0, "2025-01-01T01", "AAA", "A", "D", "5", "MWh"),
            (1, 1, "2025-01-02T00", "AAA", "A", "D", "6", "MWh"),
            (2, 0, "2025-01-01T00", "AAA", "A", "D", "oops", "MWh"),
        ],
    )
    dates = _load(spark, recs, hourly_path, tmp_path, "run1")
    assert dates == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    rows = _hourly(spark, hourly_path)
    r01 = rows[(dt.datetime(2025, 1, 1, 1), "AAA")]
    assert (r01.demand_mwh, r01.net_generation_mwh, r01.ingested_at) == (5, None, LOAD)
    assert rows[(dt.datetime(2025, 1, 1, 0), "AAA")].ingested_at == OLD
    assert rows[(dt.datetime(2025, 1, 5, 0), "AAA")].demand_mwh == 9
    assert len(rows) == 4
    q = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.payload_id, r.reason) for r in q] == [(2, "bad_value")]

    # a rerun of the same input changes nothing
    before = sorted(map(tuple, tables.read_hourly(spark, hourly_path).collect()))
    _load(spark, recs, hourly_path, tmp_path, "run2")
    assert sorted(map(tuple, tables.read_hourly(spark, hourly_path).collect())) == before


def test_older_response_loaded_later_does_not_win(spark, tmp_path, hourly_path):
    new = dt.datetime(2025, 1, 3)
    older = dt.datetime(2025, 1, 2)
    _load(
        spark,
        record_rows(spark, [(5, 0, "2025-01-02T00", "AAA", "A", "D", "50", "MWh", new)]),
        hourly_path,
        tmp_path,
        "a",
    )
    _load(
        spark,
        record_rows(spark, [(4, 0, "2025-01-02T00", "AAA", "A", "D", "40", "MWh", older)]),
        hourly_path,
        tmp_path,
        "b",
    )
    assert _hourly(spark, hourly_path)[(dt.datetime(2025, 1, 2, 0), "AAA")].demand_mwh == 50


def test_insert_only_freezes_a_day_and_refresh_recomputes(spark, tmp_path):
    gold_seed = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "AAA", 100, 100, OLD)], DAILY_TOTALS_SCHEMA
    )
    hourly = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 1, 0), "AAA", "A", 1, None, None, None, "MWh", LOAD),
            (dt.datetime(2025, 1, 1, 23), "AAA", "A", 2, None, None, None, "MWh", LOAD),
            (dt.datetime(2025, 1, 2, 0), "AAA", "A", 4, None, None, None, "MWh", LOAD),
        ],
        HOURLY_SCHEMA,
    )
    ins = str(tmp_path / "insert")
    tables.seed_daily(gold_seed, ins)
    gold.gold_insert_only(spark, hourly, ins, DAILY)
    gold.gold_insert_only(spark, hourly, ins, DAILY)
    got = {(r.date, r.region_code): r for r in tables.read_daily(spark, ins).collect()}
    assert got[(dt.date(2025, 1, 1), "AAA")].total_demand_mwh == 100
    day2 = got[(dt.date(2025, 1, 2), "AAA")]
    assert (day2.total_demand_mwh, day2.total_net_generation_mwh) == (4, None)
    assert len(got) == 2

    ref = str(tmp_path / "refresh")
    tables.seed_daily(gold_seed, ref)
    gold.gold_refresh(spark, hourly, ref, str(tmp_path / "run"), DAILY)
    got = {(r.date, r.region_code): r for r in tables.read_daily(spark, ref).collect()}
    day1 = got[(dt.date(2025, 1, 1), "AAA")]
    assert (day1.total_demand_mwh, day1.ingested_at) == (3, DAILY)


def test_hourly_table_is_partitioned_by_utc_date(spark, hourly_path):
    dates = spark.read.parquet(hourly_path).select("date").distinct().collect()
    assert sorted(r.date for r in dates) == [dt.date(2025, 1, 1), dt.date(2025, 1, 5)]
    assert spark.read.parquet(hourly_path).filter(F.col("date") == "2025-01-05").count() == 1


def test_tasks_stay_short_where_rows_shrink_as_they_move(spark):
    use_short_tasks(spark)
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    spark.conf.set(setting, "1")
    try:
        # about 30 MB between tasks
        ids = spark.range(4_000_000).distinct()
        assert ids.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(setting)
