"""Tables that reporting tools find by name in the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import utc_date

# Each table is stored by this column, which isn't part of its contents.
STORAGE_DAY = "storage_day"
SCHEMAS = ["bronze", "silver", "gold"]


def create_schemas(spark: SparkSession, location: str) -> None:
    """Create the schemas that are absent, each in its own folder."""
    for schema in SCHEMAS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location.rstrip('/')}/{schema}'")


def load_table(spark: SparkSession, name: str, rows: DataFrame, day: str, location: str) -> None:
    """Replace the contents of table ``name`` by ``rows``, stored by the UTC
    day of column ``day``; the table is created if absent.

    Running it again leaves the same rows."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
        folder = f"{location.rstrip('/')}/{name.replace('.', '/')}"
        spark.sql(
            f"CREATE TABLE {name} ({columns}, {STORAGE_DAY} date) "
            f"USING parquet PARTITIONED BY ({STORAGE_DAY}) LOCATION '{folder}'"
        )
    stored = rows.withColumn(STORAGE_DAY, utc_date(day)).repartitionByRange(STORAGE_DAY)
    stored.write.insertInto(name, overwrite=True)


def profile_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and non-NULL values of each column of the named tables, one pass
    over each."""

    def profile(name: str) -> DataFrame:
        columns = [c for c in spark.table(name).columns if c != STORAGE_DAY]
        counts = spark.table(name).agg(F.count("*").alias("n_rows"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(columns)])
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("n_rows"), F.col(f"n{i}").alias("n_values"))
            for i, c in enumerate(columns)
        ]
        return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, map(profile, names))
