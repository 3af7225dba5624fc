"""Jobs that start from landed response files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gridflow.plans import silver
from gridflow.sources import  tables

LOAD = dt.datetime(2025, 4, 1, 0, 10)


def _body(*records):
    keys = ("period", "respondent", "type", "value")
    return json.dumps({"response": {"data": [dict(zip(keys, r)) for r in records]}})


# Made-up responses: (landing time, body); the last two can't load.
RESPONSES = [
    (dt.datetime(2025, 1, 2, 0, 10, 5), _body(("2025-01-01T00", "AAA", "D", 5), ("2025-01-01T01", "AAA", "D", "6"))),
    (dt.datetime(2025, 1, 2, 3, 11, 0), _body(("2025-01-01T00", "AAA", "NG", 7))),
    (dt.datetime(2025, 1, 3, 0, 12, 9), _body(("2025-01-02T00", "BBB", "D", 1.9))),
    (dt.datetime(2025, 1, 3, 5, 0, 0), _body(("2025-01-01T00", "AAA", "D", "bad"))),
    (dt.datetime(2025, 1, 3, 6, 0, 0), '{"response": {"data": ['),
]
WANTED = {("AAA", 1, 0): (None, 7), ("AAA", 1, 1): (6, None), ("BBB", 2, 0): (1, None)}


@pytest.fixture()
def put(tmp_path):
    """Write the given responses under a landing folder, as the ingest job does."""

    def write(responses):
        for time, body in responses:
            path = tmp_path / "landing" / f"{time:%Y/%m/%d/%H/%M%S}.json"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(body)
        return str(tmp_path / "landing")

    return write


def _hours(spark, path):
    rows = tables.read_hourly(spark, path).collect()
    return {(r.region_code, r.timestamp.day, r.timestamp.hour): (r.demand_mwh, r.net_generation_mwh) for r in rows}


def _rejects(spark, folder):
    return sorted((r.path[-18:], r.reason) for r in spark.read.parquet(folder).collect())


REJECTS = [("2025/01/03/05/0000.json"[-18:], "bad_value"), ("2025/01/03/06/0000.json"[-18:], "malformed")]


def test_rebuild_from_files_and_replay(spark, tmp_path, put):
    root, hourly, quarantine = put(RESPONSES), str(tmp_path / "hourly"), str(tmp_path / "quarantine")
    for run in ("r1", "r2"):
        silver.rebuild_hourly(spark, root, hourly, str(tmp_path / run), quarantine, LOAD)
        assert _hours(spark, hourly) == WANTED
        assert _rejects(spark, quarantine) == REJECTS
    newest = tables.read_hourly(spark, hourly, with_provenance=True).where("region_code = 'AAA' and hour(timestamp) = 0").first()
    assert newest.landed_at == RESPONSES[1][0]
