"""Per-response pivot, whole-response rejection and newest-response choice
on small hand-made responses."""

from __future__ import annotations

import datetime as dt
import re

from gridflow.operators import quality, records
from gridflow.plans import silver
from tests.conftest import record_rows

H0 = dt.datetime(2025, 1, 1, 0)
T1 = dt.datetime(2025, 1, 2, 0, 5)
T2 = dt.datetime(2025, 1, 2, 1, 5)


def _by_key(df):
    return {(r.payload_id, r.timestamp, r.region_code): r for r in df.collect()}


def test_last_metric_wins_and_first_labels(spark):
    recs = record_rows(
        spark,
        [
            (1, 0, "2025-01-01T00", "AAA", None, "D", "10", "MWh"),
            (1, 1, "2025-01-01T00", "AAA", "Name A", "D", "11", "GWh"),
            (1, 2, "2025-01-01T00", "AAA", "Name A", "NG", "5.9", "MWh"),
            (1, 3, "2025-01-01T00", "AAA", "Name A", "XX", "1", "MWh"),
            # a copy of position 1, counted once
            (1, 1, "2025-01-01T00", "AAA", "Name A", "D", "11", "GWh"),
        ],
    )
    rows = _by_key(records.hourly_pivot(recs))
    row = rows[(1, H0, "AAA")]
    assert row.demand_mwh == 11
    assert row.net_generation_mwh == 5
    assert row.demand_forecast_mwh is None and row.total_interchange_mwh is None
    # labels of the smallest position, even when NULL
    assert row.region_name is None and row.value_units == "MWh"


def test_one_bad_record_rejects_the_whole_response(spark):
    recs = record_rows(
        spark,
        [
            (1, 0, "2025-01-01T00", "AAA", "A", "D", "10", "MWh"),
            (1, 1, "2025-01-01T01", "AAA", "A", "D", "not a number", "MWh"),
            (2, 0, "2025-01-01T00", "BBB", "B", "D", "3000000000", "MWh"),
            (3, 0, "2025-01-01T00", "CCC", "C" * 51, "D", "1", "MWh"),
            (4, 0, "2025-01-01T00", "DDD", "D", "D", "1", "U" * 21),
            (5, 0, "2025-01-01T0", "EEE", "E", "D", "1", "MWh"),
            (6, 0, "2025-01-01T00", "FFFFFFFFFFF", "F", "D", "1", "MWh"),
            (7, 0, "2025-01-01T00", "GGG", "G", None, "1", "MWh"),
            (8, 0, "2025-01-01T00", "HHH", "H", "D", '"12"', "MWh"),
        ],
    )
    got = {r.payload_id: r.reason for r in records.payload_verdicts(recs).collect()}
    assert got == {
        1: "bad_value",
        2: "out_of_range",
        3: "long_name",
        4: "long_units",
        5: "bad_period",
        6: "bad_region",
        7: "bad_type",
        8: None,
    }
    loaded = {r.payload_id for r in records.accepted_rows(recs).collect()}
    assert loaded == {8}


def test_newest_response_replaces_the_whole_row(spark):
    recs = record_rows(
        spark,
        [
            (1, 0, "2025-01-01T00", "AAA", "A", "D", "10", "MWh", T1),
            (1, 1, "2025-01-01T00", "AAA", "A", "NG", "20", "MWh", T1),
            (2, 0, "2025-01-01T00", "AAA", "A2", "D", "12", "MWh", T2),
            # same landing time: the greater payload_id wins
            (3, 0, "2025-01-01T01", "AAA", "A", "D", "1", "MWh", T1),
            (4, 0, "2025-01-01T01", "AAA", "A", "D", "2", "MWh", T1),
        ],
    )
    rows = {(r.timestamp, r.region_code): r for r in records.incoming_hourly(recs, T2).collect()}
    first = rows[(H0, "AAA")]
    assert (first.payload_id, first.demand_mwh, first.net_generation_mwh) == (2, 12, None)
    assert first.region_name == "A2"
    assert rows[(dt.datetime(2025, 1, 1, 1), "AAA")].payload_id == 4


def test_invalid_records_are_dropped_from_the_plain_pivot(spark):
    recs = record_rows(
        spark,
        [
            (1, 0, "2025-01-01T00", "AAA", "A", "D", "10", "MWh"),
            (1, 1, "bad", "AAA", "A", "D", "10", "MWh"),
            (1, 2, "2025-01-01T01", None, "A", "D", "10", "MWh"),
        ],
    )
    rows = records.hourly_pivot(recs).collect()
    assert [(r.timestamp, r.region_code) for r in rows] == [(H0, "AAA")]


def test_loads_shrink_records_before_any_exchange(spark, tmp_path):
    hours = [(1, 4 * h + i, f"2025-01-01T{h:02}", "AAA", "A" if i else None, code, f'"{h}"', "MWh") for h in range(20) for i, code in enumerate(["D", "DF", "NG", "TI"])]
    # Copies of a record, and a response with a deliberately bad value.
    recs = record_rows(spark, hours + hours[:9] + [(2, 0, "2025-01-01T00", "AAA", "A", "D", "x", "MWh"), (2, 1, "2025-01-01T00", "AAA", "A", "D", "1", "MWh")] * 2)
    groups, rejected = silver.judge_to(recs, str(tmp_path))
    rows = records.rows_from_groups(groups, rejected).orderBy("timestamp").collect()
    assert [(r["demand_mwh"], r["total_interchange_mwh"], r["region_name"]) for r in rows] == [(h, h, None) for h in range(20)]
    assert [(r["reason"], r["n_records"], r["n_bad"]) for r in silver.counted(rejected, recs).collect()] == [("bad_value", 2, 1)]
    plan = records.load_groups(recs, records.distinct_labels(recs))._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan


def test_only_possible_copies_are_compared_by_record(spark):
    def response(i, value, landed):
        return [(i, p, "2025-01-01T00", "AAA", None, "D", value, "MWh", landed) for p in range(3)]

    recs = record_rows(spark, response(5, "1", T1) + response(2, "1", T2) * 2 + response(3, "2", T2))
    found = quality.possible_copies(recs)
    assert [tuple(r) for r in found.collect()] == [(2, 5, 3)]
    assert [tuple(r) for r in quality.duplicate_record_landings(recs, found).collect()] == [(2, 5)]
    # Equal summaries alone make no copy.
    wrong = spark.createDataFrame([(3, 5, 3)], found.schema)
    assert quality.duplicate_record_landings(recs, wrong).count() == 0


def test_load_deals_groups_out_to_many_tasks(spark, tmp_path):
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    recs = record_rows(spark, [(1, 0, "2025-01-01T00", "AAA", "A", "D", "1", "MWh")])
    silver.judge_to(recs, str(tmp_path))
    groups = records.load_groups(recs, records.distinct_labels(recs))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(payload_id[^)]*, ([0-9]+)\)", plan)]
    assert dealt and min(dealt) >= 200  # the session itself has 8


def test_newest_rows_straight_from_records(spark, tmp_path):
    early, late = T1, T2
    rows = []
    for payload, landed, far in ((7, late, 0), (9, late, 0), (8, early, 0), (3, early, 0), (2**62, early, 1), (-(2**62), early, 1)):
        hour = f"2025-01-{30 + far}T05"
        rows += [(payload, 5, hour, "A", f"last {payload}", "D", "1", "MWh", landed), (payload, 9, hour, "A", "x", "D", str(payload % 100), "MWh", landed)]
        rows.append((payload, 2, hour, "A", f"first {payload}", "NG" if payload % 2 else "TI", '"12"', None, landed))
    rows.append((10, 0, "2025-01-30T05", "A", "rejected", "D", "1.5x", "MWh", late))
    for far in (False, True):  # ids close together, and too far apart to be packed into one number
        recs = record_rows(spark, [r for r in rows if far or abs(r[0]) < 100])
        groups, rejected = silver.judge_to(recs, f"{tmp_path}/groups-{far}")
        by_response = records.newest_rows(records.rows_from_groups(groups, rejected))
        newest, own_rejected = silver.newest_to(recs, f"{tmp_path}/newest-{far}")
        found = {r["timestamp"].day: r for r in newest.collect()}
        assert sorted(map(tuple, found.values())) == sorted(map(tuple, by_response.select(newest.columns).collect()))
        assert (found[30]["payload_id"], found[30]["landed_at"], found[30]["region_name"]) == (9, late, "first 9")
        assert (found[30]["demand_mwh"], found[30]["net_generation_mwh"], found[30]["total_interchange_mwh"]) == (9, 12, None)
        assert [r["payload_id"] for r in own_rejected.collect()] == [10]
        # Tasks aggregate without sorting where numbers have a fixed width.
        assert ("SortAggregate" in newest._jdf.queryExecution().toString()) == far


def test_groups_without_labels_are_judged_alike(spark):
    rows = [
        (1, 0, "2025-01-01T00", "AAA", "n" * 51, "D", "1", "MWh"),
        (2, 0, "2025-01-01T00", "AAA", None, "D", "1", "u" * 21),
        (3, 0, "2025-01-01T00", "AAA", "Name A", "D", str(2**31), "MWh"),
        # only the first record gives the labels
        (4, 0, "2025-01-01T00", "AAA", "Name A", "D", "1", "MWh"),
        (4, 1, "2025-01-01T00", "AAA", "n" * 51, "D", "2", "MWh"),
    ]
    recs = record_rows(spark, rows)
    named = records.load_groups(recs, records.distinct_labels(recs))
    judged = [{r.payload_id: r.reason for r in records.rejections(g).collect()} for g in (named, records.load_groups(recs))]
    assert judged[0] == judged[1] == {1: "long_name", 2: "long_units", 3: "out_of_range"}


def test_revision_counts_move_each_row_once(spark, capsys):
    rows = "payload_id long, landed_at timestamp, timestamp timestamp, region_code string, demand_mwh int"
    counts = quality.hour_revision_counts(
        spark.createDataFrame([(1, T1, H0, "AAA", 5), (2, T2, H0, "AAA", None), (3, T2, H0, "AAA", 5)], rows)
    )
    assert [tuple(r) for r in counts.collect()] == [(H0, "AAA", 3, 1, T1, T2, 5)]
    counts.explain("simple")
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
