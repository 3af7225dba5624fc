"""Stored tables: reading the inputs and keeping the hourly and daily tables.

The hourly and daily tables are Parquet folders partitioned by UTC ``date``.
A load rewrites only the date partitions it touches (dynamic partition
overwrite), so its cost follows the size of its input, not the size of the
table.  Plain Parquet has no transactions: a load first stages the merged
partitions under its own run folder and then publishes them, so a failed
publish can be repeated from the staged copy.

Besides its declared columns the stored hourly table keeps, per row, the
response that wrote it (``payload_id``, ``landed_at``; NULL for rows that
came from elsewhere).  A merge keeps the newest of the stored and the
incoming row, so loading responses in any order or batch cut gives the same
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from gridflow.functions import utc_date
from gridflow.schemas import (
    DAILY_KEY,
    DAILY_TOTALS_COLUMNS,
    DAILY_TOTALS_SCHEMA,
    HOURLY_COLUMNS,
    HOURLY_KEY,
    HOURLY_SCHEMA,
)

# Provenance columns kept beside the declared hourly columns.
PROVENANCE = ["payload_id", "landed_at"]
STORED_HOURLY = HOURLY_COLUMNS + PROVENANCE
_DATE = StructField("date", DateType())
STORED_HOURLY_SCHEMA = StructType(
    [
        *HOURLY_SCHEMA.fields,
        StructField("payload_id", LongType()),
        StructField("landed_at", TimestampType()),
        _DATE,
    ]
)
STORED_DAILY_SCHEMA = StructType([f for f in DAILY_TOTALS_SCHEMA.fields if f.name != "date"] + [_DATE])

CATALOG_TABLES = ["silver.hourly_readings", "gold.daily_totals"]

_OLDEST = dt.datetime(1, 1, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return it read back, so that later steps
    neither repeat its work nor guess its size."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_tables(spark: SparkSession, location: str) -> None:
    """Create the schemas and the hourly and daily tables when absent; safe to
    run again.

    Their partitions are found in the folders, so the tables show whatever a
    load wrote there by path."""
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        _create_tables(spark, location.rstrip("/"))
    finally:
        spark.conf.set(setting, before)


def _create_tables(spark: SparkSession, root: str) -> None:
    for schema in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS silver.hourly_readings (
            timestamp TIMESTAMP, region_code VARCHAR(10), region_name VARCHAR(50),
            demand_mwh INT, demand_forecast_mwh INT, net_generation_mwh INT,
            total_interchange_mwh INT, value_units VARCHAR(20), ingested_at TIMESTAMP,
            payload_id BIGINT, landed_at TIMESTAMP, date DATE)
        USING parquet PARTITIONED BY (date) LOCATION '{root}/silver/hourly_readings'"""
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS gold.daily_totals (
            region_code VARCHAR(10), total_demand_mwh BIGINT,
            total_net_generation_mwh BIGINT, ingested_at TIMESTAMP, date DATE)
        USING parquet PARTITIONED BY (date) LOCATION '{root}/gold/daily_totals'"""
    )


def _show_written(spark: SparkSession) -> None:
    """Let the catalog's tables list their folders anew."""
    for name in CATALOG_TABLES:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite", in_ranges: bool = False) -> None:
    """Write rows partitioned by their ``date`` column.

    Rows are range-partitioned by date and region first, so each task writes
    a contiguous slice of dates: few files per date, and even tasks however
    the rows spread over days.  With ``mode='overwrite'`` only the dates
    present in ``df`` are replaced.  ``in_ranges`` says that each task has a
    stretch of hours already.
    """
    cols = [c for c in df.columns if c != "date"] + ["date"]
    rows = df.select(*cols)
    (
        (rows if in_ranges else rows.repartitionByRange("date", "region_code"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    _show_written(df.sparkSession)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder matches ``path``, which may be a pattern."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(conf).globStatus(p)
    return found is not None and len(found) > 0


def seed_hourly(hourly_readings: DataFrame, path: str) -> None:
    """Create the stored hourly table at ``path`` from an existing hourly table.

    Copies of a key count once; the rows get no provenance.
    """
    rows = hourly_readings.select(*HOURLY_COLUMNS).distinct()
    rows = rows.select(
        *HOURLY_COLUMNS,
        F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    ).withColumn("date", utc_date("timestamp"))
    write_by_date(rows, path, "overwrite")


def read_hourly(spark: SparkSession, path: str, with_provenance: bool = False) -> DataFrame:
    """The stored hourly table in its declared columns (plus ``date``)."""
    df = spark.read.schema(STORED_HOURLY_SCHEMA).parquet(path)
    cols = STORED_HOURLY if with_provenance else HOURLY_COLUMNS
    return df.select(*cols, "date")


def touched_dates(incoming: DataFrame) -> list:
    """Distinct UTC dates of ``incoming`` (one value per calendar day, so the
    list stays small however many rows a load has)."""
    return sorted(r[0] for r in incoming.select("date").distinct().collect())


def newest_stored(old: DataFrame, incoming: DataFrame) -> DataFrame:
    """The newest row per key of two sets of stored hourly rows, by
    (``landed_at``, ``payload_id``); a row without provenance is oldest, and
    an incoming row beats an old one of the same response."""
    columns = [*STORED_HOURLY, "date"]
    cand = old.select(*columns).withColumn("_src", F.lit(0)).unionByName(
        incoming.select(*columns).withColumn("_src", F.lit(1))
    )
    order = F.struct(
        F.coalesce("landed_at", F.lit(_OLDEST).cast("timestamp")),
        F.coalesce("payload_id", F.lit(-(2**63)).cast("bigint")),
        "_src",
    )
    values = [c for c in columns if c not in HOURLY_KEY]
    merged = cand.groupBy(*HOURLY_KEY).agg(F.max_by(F.struct(*values), order).alias("w"))
    return merged.select(*HOURLY_KEY, *[F.col(f"w.{c}").alias(c) for c in values])


def merge_hourly(spark: SparkSession, path: str, incoming: DataFrame, run_dir: str) -> list:
    """Upsert ``incoming`` (stored hourly columns plus ``date``) into the
    hourly table at ``path``; returns the touched dates.

    Per key the newest row wins (:func:`newest_stored`).  Untouched rows of the touched dates are rewritten
    unchanged; other dates are not read or written.
    """
    dates = touched_dates(incoming)
    if not dates:
        return dates
    old = read_hourly(spark, path, with_provenance=True).filter(F.col("date").isin(dates))
    merged = newest_stored(old, incoming)
    staged = f"{run_dir}/staged_hourly"
    write_by_date(merged, staged, "overwrite")
    publish_staged(spark, staged, path)
    return dates


def publish_staged(spark: SparkSession, staged: str, target: str) -> None:
    """Copy staged date partitions over the target's partitions of those dates.

    Each staged file already holds one date, so the copy writes file for
    file without another shuffle."""
    staged_rows = spark.read.parquet(staged)
    cols = [c for c in staged_rows.columns if c != "date"] + ["date"]
    (
        staged_rows.select(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )
    _show_written(spark)


def seed_daily(gold: DataFrame, path: str) -> None:
    """Create the stored daily totals table from an existing one; copies of a
    key count once."""
    rows = gold.select(*DAILY_TOTALS_COLUMNS).distinct()
    write_by_date(rows, path, "overwrite")


def read_daily(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """A daily table in its declared column order."""
    reader = spark.read if columns else spark.read.schema(STORED_DAILY_SCHEMA)
    return reader.parquet(path).select(*(columns or DAILY_TOTALS_COLUMNS))


def append_daily(spark: SparkSession, path: str, daily: DataFrame) -> None:
    """Append daily rows whose key the table at ``path`` lacks; existing rows
    never change, so a rerun appends nothing."""
    existing = read_daily(spark, path).select(*DAILY_KEY)
    new = daily.join(existing, DAILY_KEY, "left_anti")
    write_by_date(new.select(*DAILY_TOTALS_COLUMNS), path, "append")


def upsert_daily(spark: SparkSession, path: str, daily: DataFrame, run_dir: str) -> None:
    """Replace the rows of ``daily``'s keys and insert new ones, rewriting only
    the dates ``daily`` touches; other rows of those dates are kept."""
    daily = daily.select(*DAILY_TOTALS_COLUMNS)
    dates = touched_dates(daily)
    if not dates:
        return
    old = read_daily(spark, path).filter(F.col("date").isin(dates))
    kept = old.join(daily.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    staged = f"{run_dir}/staged_daily"
    write_by_date(kept.unionByName(daily), staged, "overwrite")
    publish_staged(spark, staged, path)
