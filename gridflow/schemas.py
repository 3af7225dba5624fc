"""Schemas and column lists of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOURLY_KEY = ["timestamp", "region_code"]
DAILY_KEY = ["date", "region_code"]

# Metric codes of the grid API and the hourly column each one fills.
METRIC_COLUMNS = {
    "D": "demand_mwh",
    "DF": "demand_forecast_mwh",
    "NG": "net_generation_mwh",
    "TI": "total_interchange_mwh",
}
MEASURES = list(METRIC_COLUMNS.values())

# Declared label lengths of the hourly table.
MAX_REGION_CODE = 10
MAX_REGION_NAME = 50
MAX_VALUE_UNITS = 20

HOURLY_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType(), False),
        StructField("region_code", StringType(), False),
        StructField("region_name", StringType()),
        StructField("demand_mwh", IntegerType()),
        StructField("demand_forecast_mwh", IntegerType()),
        StructField("net_generation_mwh", IntegerType()),
        StructField("total_interchange_mwh", IntegerType()),
        StructField("value_units", StringType()),
        StructField("ingested_at", TimestampType(), False),
    ]
)
HOURLY_COLUMNS = HOURLY_SCHEMA.fieldNames()

DAILY_TOTALS_SCHEMA = StructType(
    [
        StructField("date", DateType(), False),
        StructField("region_code", StringType(), False),
        StructField("total_demand_mwh", LongType()),
        StructField("total_net_generation_mwh", LongType()),
        StructField("ingested_at", TimestampType(), False),
    ]
)
DAILY_TOTALS_COLUMNS = DAILY_TOTALS_SCHEMA.fieldNames()

RECORD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType(), False),
        StructField("pos", IntegerType(), False),
        StructField("period", StringType()),
        StructField("respondent", StringType()),
        StructField("respondent_name", StringType()),
        StructField("type", StringType()),
        StructField("value", StringType()),
        StructField("value_units", StringType()),
        StructField("landed_at", TimestampType(), False),
    ]
)
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()

PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType(), False),
        StructField("region_code", StringType(), False),
        StructField("window_start", TimestampType(), False),
        StructField("window_end", TimestampType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("body", StringType(), False),
    ]
)

REGION_SCHEMA = StructType(
    [
        StructField("region_code", StringType(), False),
        StructField("region_name", StringType()),
        StructField("in_scope", BooleanType(), False),
        StructField("added_at", TimestampType(), False),
    ]
)

CURSOR_SCHEMA = StructType(
    [
        StructField("region_code", StringType(), False),
        StructField("last_ingested_utc", TimestampType(), False),
    ]
)
