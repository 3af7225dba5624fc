"""Ready-to-run jobs and reports over a folder of input tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that write (loads, daily
jobs, landing, publishing) work on copies of the stored tables inside a
fresh run folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.  The fixed clocks are the job parameters of one
run: the hourly load at 00:10 and the daily job at 00:15 on 2025-04-01 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.operators import daily, history, ingest, peaks, quality, records
from gridflow.plans import forecast
from gridflow.plans import gold as gold_plans
from gridflow.plans import silver as silver_plans
from gridflow.schemas import HOURLY_COLUMNS
from gridflow.session import new_workspace, use_utc
from gridflow.sources import catalog, compaction, landing, payloads, tables
from gridflow.sources.tables import read_table

# Clock of the hourly load and of the daily job for one run.
LOAD_TIME = dt.datetime(2025, 4, 1, 0, 10)
DAILY_TIME = dt.datetime(2025, 4, 1, 0, 15)
# Clock of the ingest job (the cursor window and lag reports).
INGEST_NOW = dt.datetime(2025, 4, 1, 0, 10)
# Hours reloaded by the backfill job, both inclusive.
BACKFILL_FIRST = dt.datetime(2025, 2, 1, 0)
BACKFILL_LAST = dt.datetime(2025, 2, 14, 23)
# Hours kept by the region and range filter, both inclusive.
FILTER_FIRST = dt.datetime(2025, 3, 1, 0)
FILTER_LAST = dt.datetime(2025, 3, 7, 23)
# Hours checked for coverage gaps, both inclusive.
COVERAGE_FIRST = dt.datetime(2025, 1, 1, 0)
COVERAGE_LAST = dt.datetime(2025, 2, 28, 23)

# The forecast model learns from the hours before this one.
FORECAST_FROM = dt.datetime(2025, 2, 22, 0)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _records(spark, folder):
    return _t(spark, folder, "bronze_records")


def _hourly(spark, folder):
    return _t(spark, folder, "hourly_readings")


def _gold(spark, folder):
    return _t(spark, folder, "gold_daily_totals")


def _in_scope(spark, folder):
    return quality.in_scope(_t(spark, folder, "grid_regions"))


# ---- hourly pivot and per-response reports ---------------------------------


def hourly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per response, one row per hour and region of its valid records."""
    return records.hourly_pivot(_records(spark, folder))


def last_value_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Last record per response, hour, region and metric type."""
    return records.last_value_wins(_records(spark, folder))


def first_seen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """First record's labels per response, hour and region."""
    return records.first_seen_labels(_records(spark, folder))


def reject_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses that cannot load, with the first broken rule."""
    return quality.reject_list(records.payload_verdicts(_records(spark, folder)))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected responses per landing day and reason."""
    return quality.reject_summary(records.payload_verdicts(_records(spark, folder)))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records in, rows out and acceptance per landed response."""
    return quality.load_counts(_records(spark, folder))


def record_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with each loading rule it breaks."""
    return quality.record_rule_violations(_records(spark, folder))


def value_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct value literal and the integer the load stores."""
    return quality.value_cast_report(_records(spark, folder))


def period_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct hour label and its UTC hour."""
    return quality.period_parse_report(_records(spark, folder))


def region_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Regions whose records disagree about name or units."""
    return quality.region_label_conflicts(_records(spark, folder))


def region_scope_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Respondent codes that are not configured regions."""
    return quality.region_scope_audit(_records(spark, folder), _t(spark, folder, "grid_regions"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lateness per region and day."""
    return quality.late_arrival_report(_records(spark, folder))


def duplicate_record_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses whose record list repeats an earlier landing."""
    landed = _records(spark, folder)
    candidates = tables.stored(quality.possible_copies(landed), f"{new_workspace(spark, 'copies')}/candidates")
    return quality.duplicate_record_landings(landed, candidates)


def hour_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often accepted responses revised each hour."""
    return quality.hour_revision_counts(_accepted_rows(spark, folder, "revisions", ["demand_mwh"]))


def region_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records of in-scope regions in the first week of March 2025."""
    return quality.region_range_filter(
        _records(spark, folder), _in_scope(spark, folder), FILTER_FIRST, FILTER_LAST
    )


# ---- raw responses ----------------------------------------------------------


def _payloads(spark, folder):
    return _t(spark, folder, "bronze_payloads")


def drop_empty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses classified as records, empty or malformed."""
    return payloads.classify(_payloads(spark, folder))


def payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each raw response decodes, with its landing partition."""
    return payloads.parse_report(_payloads(spark, folder))


def records_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every decodable raw response, in array order."""
    return payloads.explode_records(_payloads(spark, folder).select("payload_id", "body"))


def payload_window_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses with records outside their window or region."""
    return payloads.window_mismatch(_payloads(spark, folder))


def window_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Requested hours a response did not return."""
    return payloads.window_missing_hours(_payloads(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses landed more than once."""
    return quality.duplicate_landings(_payloads(spark, folder))


def payload_rejects_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses that cannot load, with the first broken rule."""
    p = _payloads(spark, folder).select("payload_id", "landed_at", "body")
    verdicts = records.payload_verdicts(payloads.landed_records(p))
    bad = verdicts.filter(F.col("reason").isNotNull()).select("payload_id", "reason")
    malformed = payloads.malformed_ids(p).select("payload_id", F.lit("malformed").alias("reason"))
    return bad.unionByName(malformed)


# ---- daily aggregates of the hourly table ----------------------------------


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total demand and net generation per UTC day and region."""
    return daily.daily_totals(_hourly(spark, folder))


def daily_demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Average and peak demand per day and region."""
    return daily.daily_demand_stats(_hourly(spark, folder))


def daily_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of peak demand per day and region."""
    return daily.daily_peak_hour(_hourly(spark, folder))


def daily_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast totals and errors per day and region."""
    return daily.daily_forecast_error(_hourly(spark, folder))


def daily_interchange(spark: SparkSession, folder: str) -> DataFrame:
    """Net interchange per day and region."""
    return daily.daily_interchange(_hourly(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The full daily summary row per day and region."""
    return daily.daily_summary(_hourly(spark, folder), DAILY_TIME)


def daily_metric_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Hours carrying each measure per day and region."""
    return daily.daily_metric_completeness(_hourly(spark, folder))


def new_days_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Daily groups the daily table lacks."""
    return daily.new_days(_hourly(spark, folder), _gold(spark, folder))


def stale_gold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows whose frozen totals no longer match the hourly table."""
    return daily.stale_days(_hourly(spark, folder), _gold(spark, folder))


def constraint_check_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows that break the declared constraints."""
    return quality.constraint_check_hourly(_hourly(spark, folder))


def constraint_check_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows that break the declared constraints."""
    return quality.constraint_check_gold(_gold(spark, folder))


def hourly_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing hours per in-scope region in Jan-Feb 2025."""
    return quality.hourly_coverage_gaps(
        _hourly(spark, folder), _in_scope(spark, folder), COVERAGE_FIRST, COVERAGE_LAST
    )


# ---- upsert previews --------------------------------------------------------


def _accepted_rows(spark, folder, name, values=None):
    # As the load does: the pivot runs once and its groups are stored.
    return records.rows_from_groups(*silver_plans.judge_to(_records(spark, folder), new_workspace(spark, name), values))


def _incoming(spark, folder):
    rows, _ = silver_plans.newest_to(_records(spark, folder), new_workspace(spark, "preview"))
    return rows.withColumn("ingested_at", F.lit(LOAD_TIME).cast("timestamp"))


def merge_match(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row of the load updates or inserts."""
    return quality.merge_actions(_incoming(spark, folder), _hourly(spark, folder))


def upsert_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new values of every key the load changes."""
    return quality.upsert_change_log(_incoming(spark, folder), _hourly(spark, folder))


def upsert_null_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Measures that the whole-row upsert erases."""
    return quality.upsert_null_overwrites(_incoming(spark, folder), _hourly(spark, folder))


# ---- ingest bookkeeping -----------------------------------------------------


def ingest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Next fetch window per in-scope region."""
    return ingest.ingest_windows(
        _t(spark, folder, "grid_regions"), _t(spark, folder, "region_cursors"), INGEST_NOW
    )


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each in-scope region's cursor trails the clock."""
    return ingest.ingest_lag(
        _t(spark, folder, "grid_regions"), _t(spark, folder, "region_cursors"), INGEST_NOW
    )


def cursor_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each cursor as its stored JSON document and back."""
    return ingest.cursor_documents(_t(spark, folder, "region_cursors"))


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Cursor table after the landed responses; written, then read back."""
    new = ingest.cursor_advance(_t(spark, folder, "region_cursors"), _payloads(spark, folder))
    path = f"{new_workspace(spark, 'cursors')}/region_cursors"
    new.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bronze_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land non-empty raw responses under their landing paths."""
    ws = new_workspace(spark, "bronze")
    return landing.land(_payloads(spark, folder), f"{ws}/landing", f"{ws}/report")


# ---- loads and daily jobs ---------------------------------------------------


def _seeded_hourly(spark, folder, ws):
    path = f"{ws}/hourly_readings"
    tables.seed_hourly(_hourly(spark, folder), path)
    return path


def _seeded_gold(spark, folder, ws):
    path = f"{ws}/gold_daily_totals"
    tables.seed_daily(_gold(spark, folder), path)
    return path


def _hourly_result(spark, path):
    return tables.read_hourly(spark, path).select(*HOURLY_COLUMNS)


def silver_load_records(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly load of all landed records; returns the hourly table."""
    ws = new_workspace(spark, "silver-load")
    path = _seeded_hourly(spark, folder, ws)
    silver_plans.load_records(
        spark, _records(spark, folder), path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME
    )
    return _hourly_result(spark, path)


def silver_load_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly load of all raw responses; returns the hourly table."""
    ws = new_workspace(spark, "silver-load-json")
    path = _seeded_hourly(spark, folder, ws)
    silver_plans.load_payloads(
        spark, _payloads(spark, folder), path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME
    )
    return _hourly_result(spark, path)


def silver_backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Reload 2025-02-01T00..2025-02-14T23 for in-scope regions."""
    ws = new_workspace(spark, "silver-backfill")
    path = _seeded_hourly(spark, folder, ws)
    recs = silver_plans.backfill_records(
        _records(spark, folder), _in_scope(spark, folder), BACKFILL_FIRST, BACKFILL_LAST
    )
    silver_plans.load_records(spark, recs, path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME)
    return _hourly_result(spark, path)


def gold_totals_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job, insert-only mode; returns the daily table."""
    ws = new_workspace(spark, "gold-insert")
    gpath = _seeded_gold(spark, folder, ws)
    gold_plans.gold_insert_only(spark, _hourly(spark, folder), gpath, DAILY_TIME)
    return tables.read_daily(spark, gpath)


def gold_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job, refresh mode; returns the daily table."""
    ws = new_workspace(spark, "gold-refresh")
    gpath = _seeded_gold(spark, folder, ws)
    gold_plans.gold_refresh(spark, _hourly(spark, folder), gpath, f"{ws}/run", DAILY_TIME)
    return tables.read_daily(spark, gpath)


def bronze_to_gold_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load of landed records, then insert-only daily totals."""
    ws = new_workspace(spark, "cycle")
    path = _seeded_hourly(spark, folder, ws)
    gpath = _seeded_gold(spark, folder, ws)
    silver_plans.load_records(
        spark, _records(spark, folder), path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME
    )
    gold_plans.gold_insert_only(spark, _hourly_result(spark, path), gpath, DAILY_TIME)
    return tables.read_daily(spark, gpath)


def bronze_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load of landed records, then the daily summary table."""
    ws = new_workspace(spark, "summary")
    path = _seeded_hourly(spark, folder, ws)
    silver_plans.load_records(
        spark, _records(spark, folder), path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME
    )
    spath = f"{ws}/daily_summary"
    gold_plans.write_summary(_hourly_result(spark, path), spath, DAILY_TIME)
    return spark.read.parquet(spath).select(*daily.SUMMARY_COLUMNS)


# ---- landed files -----------------------------------------------------------


def _landed(spark, folder, ws):
    root = f"{ws}/landing"
    landing.land(_payloads(spark, folder), root, f"{ws}/report")
    return root


def landing_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Land all raw responses, gather their files into the compact store, and
    read them from there."""
    ws = new_workspace(spark, "compaction")
    compaction.compact_landed(spark, _landed(spark, folder, ws), f"{ws}/store", f"{ws}/checkpoint")
    return compaction.read_compacted(spark, f"{ws}/store")


def landing_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Land all raw responses and rebuild the hourly table from their files."""
    ws = new_workspace(spark, "rebuild")
    path = f"{ws}/hourly_readings"
    silver_plans.rebuild_hourly(spark, _landed(spark, folder, ws), path, f"{ws}/run", f"{ws}/quarantine", LOAD_TIME)
    return tables.read_hourly(spark, path, with_provenance=True).select(*HOURLY_COLUMNS, "landed_at")


# ---- history, peaks, forecasts and the catalog ------------------------------


def hourly_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each hourly row; written, then read back."""
    ws = new_workspace(spark, "history")
    versions = history.version_history(_accepted_rows(spark, folder, "history"))
    tables.write_by_date(versions.withColumn("date", F.to_date("timestamp")), f"{ws}/history", in_ranges=True)
    return spark.read.parquet(f"{ws}/history").select(*history.HISTORY_COLUMNS)


def system_peak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's system peak and every region's part in it."""
    return peaks.system_peaks(_hourly(spark, folder))


def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the hours before 2025-02-22, save the model, and forecast the
    hours after with the saved one."""
    path = f"{new_workspace(spark, 'forecast')}/model"
    hourly = _hourly(spark, folder)
    forecast.train_demand_model(hourly, FORECAST_FROM, path)
    later = hourly.where((F.col("timestamp") >= F.lit(FORECAST_FROM).cast("timestamp")) & F.col("demand_mwh").isNotNull())
    return forecast.forecast_demand(spark, later.select("timestamp", "region_code", "demand_mwh"), path)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly table and the daily summary into catalog tables, and
    profile these by name."""
    location = f"{new_workspace(spark, 'catalog')}"
    catalog.create_schemas(spark, location)
    catalog.load_table(spark, "silver.hourly_data", _hourly(spark, folder), "timestamp", location)
    catalog.load_table(spark, "gold.daily_summary", daily_summary(spark, folder), "date", location)
    return catalog.profile_tables(spark, ["silver.hourly_data", "gold.daily_summary"])
