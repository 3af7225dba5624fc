"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import datetime as dt
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("gridflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


LANDED = dt.datetime(2025, 1, 2, 3, 4, 5)


def record_rows(spark, rows):
    """Landed records from tuples (payload_id, pos, period, respondent,
    respondent_name, type, value, value_units[, landed_at])."""
    from gridflow.schemas import RECORD_SCHEMA

    full = [r if len(r) == 9 else (*r, LANDED) for r in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)
