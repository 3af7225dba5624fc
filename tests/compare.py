"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "grid_regions",
    "region_cursors",
    "bronze_payloads",
    "bronze_records",
    "hourly_readings",
    "gold_daily_totals",
    "api_readings",
    "events",
]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return df.columns, rows(pdf, df.columns)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences, empty when the results match."""
    cols, mine = spark_rows(spark_df)
    ref = duckdb_frame(folder, sql)
    missing_cols = [c for c in cols if c not in ref.columns]
    if missing_cols:
        return [f"columns missing from SQL result: {missing_cols}"]
    theirs = rows(ref, cols)
    if mine == theirs:
        return []
    a, b = set(mine), set(theirs)
    out = [f"spark {len(mine)} rows, sql {len(theirs)} rows"]
    out += [f"only spark: {r}" for r in sorted(a - b, key=str)[:limit]]
    out += [f"only sql:   {r}" for r in sorted(b - a, key=str)[:limit]]
    return out
