"""Column helpers on small hand-made inputs, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridflow.functions import cursor_doc, cursor_from_doc, parse_hour_label, value_to_int


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_value_to_int_rule(spark):
    cases = {
        "871": 871,
        " 42 ": 42,
        "-7": -7,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "2.5E1": 25,
        "true": 1,
        "false": 0,
        '"887"': 887,
        '" +5 "': 5,
        '"-3"': -3,
        '"1.5"': None,
        '""': None,
        "null": None,
        "abc": None,
        "{}": None,
        None: None,
    }
    got = _one_col(spark, list(cases), value_to_int)
    assert got == list(cases.values())


def test_parse_hour_label(spark):
    cases = {
        "2025-01-01T00": dt.datetime(2025, 1, 1, 0),
        "2024-02-29T23": dt.datetime(2024, 2, 29, 23),
        "2025-02-29T01": None,
        "2025-01-01T24": None,
        "2025-01-01T7": None,
        "2025-01-01 07": None,
        "2025-01-01T07:00": None,
        " 2025-01-01T07": None,
        None: None,
    }
    assert _one_col(spark, list(cases), parse_hour_label) == list(cases.values())


def test_cursor_document_round_trip(spark):
    stamps = [dt.datetime(2025, 3, 31, 22), dt.datetime(2025, 3, 31, 22, 0, 1, 250000)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    out = df.select(cursor_doc("t").alias("doc")).select(
        "doc", cursor_from_doc("doc").alias("back")
    )
    rows = out.collect()
    assert rows[0].doc == '{"last_ingested_utc":"2025-03-31T22:00:00+00:00"}'
    assert rows[1].doc == '{"last_ingested_utc":"2025-03-31T22:00:01.250000+00:00"}'
    assert [r.back for r in rows] == stamps


def test_hour_label_boundaries_are_utc(spark):
    df = spark.createDataFrame([("2025-03-09T02",), ("2025-11-02T01",)], "p string")
    got = df.select(F.date_format(parse_hour_label("p"), "yyyy-MM-dd HH")).collect()
    assert [r[0] for r in got] == ["2025-03-09 02", "2025-11-02 01"]
