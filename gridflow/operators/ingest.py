"""Ingest bookkeeping: fetch windows, cursor advance, lag and cursor documents.

The cursor table holds one row per region.  A fetch window starts one hour
after the cursor (or 30 days back for a region never fetched) and ends at the
current hour, both inclusive; a window whose start is not before its end is
skipped and fetched on a later run.  All of it is joins and column
arithmetic over the region and cursor tables, keyed by region code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions import cursor_doc, cursor_from_doc, hour_label
from gridflow.sources.payloads import non_empty

BOOTSTRAP_DAYS = 30


def _now(now: dt.datetime):
    return F.lit(now).cast("timestamp")


def ingest_windows(regions: DataFrame, cursors: DataFrame, now: dt.datetime) -> DataFrame:
    """The hour window the next fetch requests, per in-scope region."""
    cur = cursors.select("region_code", "last_ingested_utc", F.lit(True).alias("_has"))
    j = regions.filter(F.col("in_scope")).select("region_code").join(cur, "region_code", "left")
    end = F.date_trunc("hour", _now(now))
    start = F.when(
        F.col("_has"), F.col("last_ingested_utc") + F.expr("INTERVAL 1 HOUR")
    ).otherwise(_now(now) - F.expr(f"INTERVAL {BOOTSTRAP_DAYS} DAYS"))
    w = j.select("region_code", start.alias("start"), end.alias("end"), F.col("_has").isNull().alias("bootstrap"))
    w = w.filter(F.col("start") < F.col("end"))
    return w.select(
        "region_code",
        F.date_trunc("hour", "start").alias("window_start"),
        F.col("end").alias("window_end"),
        hour_label(F.date_trunc("hour", "start")).alias("start_label"),
        hour_label("end").alias("end_label"),
        "bootstrap",
    )


def ingest_lag(regions: DataFrame, cursors: DataFrame, now: dt.datetime) -> DataFrame:
    """Whole hours each in-scope region's cursor trails the current hour
    (negative when ahead, NULL when never fetched)."""
    cur = cursors.select("region_code", "last_ingested_utc", F.lit(True).alias("_has"))
    j = regions.filter(F.col("in_scope")).select("region_code", "region_name").join(
        cur, "region_code", "left"
    )
    hour = F.date_trunc("hour", _now(now))
    diff = F.unix_micros(hour) - F.unix_micros("last_ingested_utc")
    return j.select(
        "region_code",
        "region_name",
        "last_ingested_utc",
        (diff / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours"),
        F.col("_has").isNull().alias("never_ingested"),
    )


def cursor_advance(cursors: DataFrame, payloads: DataFrame) -> DataFrame:
    """Cursor table after applying landings in (landed_at, payload_id) order:
    each region with a non-empty response moves to the requested end of its
    last one; other cursors stay."""
    moved = (
        non_empty(payloads.select("payload_id", "region_code", "window_end", "landed_at", "body"))
        .groupBy("region_code")
        .agg(F.max_by("window_end", F.struct("landed_at", "payload_id")).alias("new"))
    )
    old = cursors.select("region_code", F.col("last_ingested_utc").alias("old"))
    j = old.join(moved, "region_code", "full")
    value = F.coalesce("new", "old")
    changed = F.col("old").isNull() | (F.col("new").isNotNull() & (F.col("new") != F.col("old")))
    return j.select("region_code", value.alias("last_ingested_utc"), changed.alias("changed"))


def cursor_documents(cursors: DataFrame) -> DataFrame:
    """Each cursor as the JSON document the ingest job stores, and the
    timestamp decoded back from it."""
    d = cursors.select("region_code", cursor_doc("last_ingested_utc").alias("doc"))
    return d.select("region_code", "doc", cursor_from_doc("doc").alias("decoded"))
