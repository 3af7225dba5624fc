"""The ingest job and the incremental pass, fetching from API documents the
test writes as files and reads through ``file://`` URLs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gridflow.plans import ingest
from gridflow.schemas import DAILY_TOTALS_SCHEMA, HOURLY_SCHEMA
from gridflow.sources import api, tables

NOW = dt.datetime(2025, 3, 31, 23, 10)
LOAD = dt.datetime(2025, 4, 1, 0, 10)
DAILY = dt.datetime(2025, 4, 1, 0, 15)


def _doc(records):
    return json.dumps({"response": {"data": records}})


def _rec(period, type_, value):
    return {
        "period": period,
        "respondent": "AAA",
        "respondent-name": "Region A",
        "type": type_,
        "value": value,
        "value-units": "megawatthours",
    }


@pytest.fixture()
def setup(spark, tmp_path):
    mirror = tmp_path / "api"
    (mirror / "AAA").mkdir(parents=True)
    (mirror / "AAA" / "2025-03-31T21_2025-03-31T22.json").write_text(
        _doc([_rec("2025-03-31T21", "D", 10), _rec("2025-03-31T22", "D", "12"), _rec("2025-03-31T22", "NG", 3)])
    )
    (mirror / "AAA" / "2025-03-31T23_2025-03-31T23.json").write_text(_doc([]))
    regions = spark.createDataFrame(
        [("AAA", "Region A", True), ("BBB", "Region B", False), ("CCC", "Region C", True)],
        "region_code string, region_name string, in_scope boolean",
    )
    cursor_path = str(tmp_path / "cursors")
    spark.createDataFrame(
        [("AAA", dt.datetime(2025, 3, 31, 20)), ("CCC", dt.datetime(2025, 3, 31, 23))],
        ingest.CURSOR_DDL,
    ).write.parquet(cursor_path)
    template = f"file://{mirror}/{{region}}/{{start}}_{{end}}.json"
    return regions, cursor_path, template


def _cursors(spark, path):
    return {r.region_code: r.last_ingested_utc for r in ingest.read_cursors(spark, path).collect()}


def test_request_slices_cover_the_window_once(spark):
    w = spark.createDataFrame(
        [("AAA", dt.datetime(2025, 1, 1, 0), dt.datetime(2025, 1, 1, 4))],
        "region_code string, window_start timestamp, window_end timestamp",
    )
    got = [(r.start_label, r.end_label) for r in api.request_slices(w, 2).orderBy("window_start").collect()]
    assert got == [
        ("2025-01-01T00", "2025-01-01T01"),
        ("2025-01-01T02", "2025-01-01T03"),
        ("2025-01-01T04", "2025-01-01T04"),
    ]


def test_ingest_lands_non_empty_and_moves_cursor(spark, tmp_path, setup):
    regions, cursor_path, template = setup
    landing_root = str(tmp_path / "landing")
    report = ingest.ingest_cycle(
        spark, regions, cursor_path, NOW, template, landing_root, str(tmp_path / "run1"),
        hours_per_request=2,
    ).collect()
    assert sorted((r.region_code, r.window_start.hour, r.status) for r in report) == [
        ("AAA", 21, "landed"),
        ("AAA", 23, "empty"),
    ]
    landed = [r for r in report if r.status == "landed"][0]
    assert landed.path == f"{landing_root}/AAA/2025-03-31T21/2025/03/31/23/1000.json"
    assert _cursors(spark, cursor_path) == {
        "AAA": dt.datetime(2025, 3, 31, 23),
        "CCC": dt.datetime(2025, 3, 31, 23),
    }
    # the same clock again requests nothing and changes nothing
    again = ingest.ingest_cycle(
        spark, regions, cursor_path, NOW, template, landing_root, str(tmp_path / "run2"),
        hours_per_request=2,
    )
    assert again.count() == 0
    assert _cursors(spark, cursor_path)["AAA"] == dt.datetime(2025, 3, 31, 23)


def test_failed_fetch_leaves_cursors(spark, tmp_path, setup):
    regions, cursor_path, _ = setup
    missing = f"file://{tmp_path}/nowhere/{{region}}/{{start}}_{{end}}.json"
    with pytest.raises(Exception):
        ingest.ingest_cycle(
            spark, regions, cursor_path, NOW, missing, str(tmp_path / "landing"), str(tmp_path / "run")
        )
    assert _cursors(spark, cursor_path)["AAA"] == dt.datetime(2025, 3, 31, 20)


def test_incremental_pass_loads_hourly_and_daily(spark, tmp_path, setup):
    regions, cursor_path, template = setup
    hourly_path, gold_path = str(tmp_path / "hourly"), str(tmp_path / "gold")
    tables.seed_hourly(spark.createDataFrame([], HOURLY_SCHEMA), hourly_path)
    tables.seed_daily(spark.createDataFrame([], DAILY_TOTALS_SCHEMA), gold_path)
    args = (hourly_path, gold_path, NOW, template, str(tmp_path / "landing"))
    daily = ingest.incremental_cycle(
        spark, regions, cursor_path, *args, str(tmp_path / "r1"), str(tmp_path / "loads"), LOAD, DAILY, hours_per_request=2
    ).collect()
    assert [(r.region_code, r.total_demand_mwh, r.total_net_generation_mwh) for r in daily] == [
        ("AAA", 22, 3)
    ]
    rows = {r.timestamp.hour: r for r in tables.read_hourly(spark, hourly_path).collect()}
    assert (rows[21].demand_mwh, rows[22].demand_mwh, rows[22].net_generation_mwh) == (10, 12, 3)
    before = sorted(map(tuple, tables.read_daily(spark, gold_path).collect()))
    ingest.incremental_cycle(
        spark, regions, cursor_path, *args, str(tmp_path / "r2"), str(tmp_path / "loads"), LOAD, DAILY, hours_per_request=2
    )
    assert sorted(map(tuple, tables.read_daily(spark, gold_path).collect())) == before


def test_hours_landed_by_a_run_that_stopped_are_loaded_by_the_next(spark, tmp_path, setup):
    regions, cursor_path, template = setup
    hourly_path, gold_path, root = (str(tmp_path / n) for n in ("hourly", "gold", "landing"))
    tables.seed_hourly(spark.createDataFrame([], HOURLY_SCHEMA), hourly_path)
    tables.seed_daily(spark.createDataFrame([], DAILY_TOTALS_SCHEMA), gold_path)
    # The first run ends here: its responses have landed and its cursors have moved.
    ingest.ingest_cycle(spark, regions, cursor_path, NOW, template, root, str(tmp_path / "r1"), hours_per_request=2)
    late = "2025-04-01T00_2025-04-01T01.json"
    for region in ("AAA", "CCC"):
        (tmp_path / "api" / region).mkdir(exist_ok=True)
        (tmp_path / "api" / region / late).write_text(_doc([_rec("2025-04-01T00", "D", 7)] if region == "AAA" else []))
    for run in ("r2", "r3"):
        ingest.incremental_cycle(
            spark, regions, cursor_path, hourly_path, gold_path, NOW + dt.timedelta(hours=2), template, root,
            str(tmp_path / run), str(tmp_path / "loads"), LOAD, DAILY, hours_per_request=2,
        )
        rows = {r.timestamp: r.demand_mwh for r in tables.read_hourly(spark, hourly_path).collect()}
        assert rows == {dt.datetime(2025, 3, 31, 21): 10, dt.datetime(2025, 3, 31, 22): 12, dt.datetime(2025, 4, 1): 7}
    assert tables.read_daily(spark, gold_path).count() == 2


def test_another_transport(spark):
    w = spark.createDataFrame([("A B", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 2))], "region_code string, window_start timestamp, window_end timestamp")
    docs = api.fetch_documents(api.request_slices(w, 1), "x:{region}:{start}", get=lambda url, timeout: (203, url.upper()))
    assert sorted((r.status, r.body) for r in docs.collect()) == [(203, f"X:A%20B:2025-01-01T0{i}") for i in range(3)]


def test_scans_of_many_regions_have_a_bounded_number_of_tasks():
    options = {"regions": json.dumps([f"R{i}" for i in range(1_500)]), "start": "2025-01-01T00", "end": "2025-01-02T23", "hours_per_request": "24"}
    parts = api.GridApiReader(options).partitions()
    assert len(parts) == api.MOST_TASKS and {len(p.requests) for p in parts} == {3}
    assert len({r for p in parts for r in p.requests}) == 3_000
