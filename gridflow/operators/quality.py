"""Data-quality checks and monitoring reports over landed records and the
stored tables.

Each function is one DataFrame plan.  Per-response and per-region reports
aggregate partially before they shuffle, so a response or a region with a
large share of the records never lands whole in one task, and no report
collects a group's rows into one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions import (
    hour_in_range,
    int_range_ok,
    parse_hour_label,
    utc_date,
    value_to_int,
)
from gridflow.operators.records import (
    ranked_groups,
    reason_of,
)
from gridflow.schemas import (
    DAILY_KEY,
    HOURLY_KEY,
    MAX_REGION_CODE,
    MAX_REGION_NAME,
    MAX_VALUE_UNITS,
    MEASURES,
    METRIC_COLUMNS,
)

HOUR = dt.timedelta(hours=1)


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )


def _key_rules(df: DataFrame, key: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    per_row = df.select(*key, F.explode(_rules(checks)).alias("rule"))
    dupes = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(*key, F.lit("duplicate_key").alias("rule"))
    )
    return per_row.unionByName(dupes).dropDuplicates()


def constraint_check_hourly(hourly: DataFrame) -> DataFrame:
    """Rows of the hourly table that break its declared constraints, one row
    per (timestamp, region_code, rule)."""
    ts, code = F.col("timestamp"), F.col("region_code")
    checks = [
        ("null_key", ts.isNull() | code.isNull()),
        ("null_ingested_at", F.col("ingested_at").isNull()),
        ("long_region_code", F.length(code) > MAX_REGION_CODE),
        ("long_region_name", F.length("region_name") > MAX_REGION_NAME),
        ("long_value_units", F.length("value_units") > MAX_VALUE_UNITS),
        ("not_on_hour", ts != F.date_trunc("hour", ts)),
    ]
    return _key_rules(hourly, HOURLY_KEY, checks)


def constraint_check_gold(gold: DataFrame) -> DataFrame:
    """Daily total rows that break the daily table's declared constraints."""
    checks = [
        ("null_key", F.col("date").isNull() | F.col("region_code").isNull()),
        ("null_ingested_at", F.col("ingested_at").isNull()),
        ("long_region_code", F.length("region_code") > MAX_REGION_CODE),
        (
            "int_overflow",
            ~F.coalesce(int_range_ok("total_demand_mwh"), F.lit(True))
            | ~F.coalesce(int_range_ok("total_net_generation_mwh"), F.lit(True)),
        ),
    ]
    return _key_rules(gold, DAILY_KEY, checks)


def record_rule_violations(records: DataFrame) -> DataFrame:
    """Every record with each loading rule it breaks; ``unknown_type`` is a
    warning that does not reject."""
    typ = F.col("type")
    checks = [
        ("bad_period", parse_hour_label("period").isNull()),
        (
            "bad_region",
            F.col("respondent").isNull() | (F.length("respondent") > MAX_REGION_CODE),
        ),
        ("bad_type", typ.isNull()),
        ("bad_value", value_to_int("value").isNull()),
        ("long_name", F.length("respondent_name") > MAX_REGION_NAME),
        ("long_units", F.length("value_units") > MAX_VALUE_UNITS),
        ("unknown_type", typ.isNotNull() & ~typ.isin(*METRIC_COLUMNS)),
    ]
    out = records.select("payload_id", "pos", F.explode(_rules(checks)).alias("rule"))
    return out.dropDuplicates()


def _top_label(records: DataFrame, label: str, out: str) -> DataFrame:
    # Two-level count: (respondent, label) first, so a hot region is
    # pre-aggregated on every task before the shuffle.
    counts = (
        records.filter(F.col(label).isNotNull())
        .groupBy("respondent", label)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("respondent").agg(
        F.count(F.lit(1)).alias(f"n_{out}s"),
        F.min_by(label, F.struct(-F.col("n"), F.col(label))).alias(f"top_{out}"),
    )


def region_label_conflicts(records: DataFrame) -> DataFrame:
    """Regions whose records disagree about the name or the units."""
    recs = records.filter(F.col("respondent").isNotNull())
    names = _top_label(recs, "respondent_name", "name")
    units = _top_label(recs, "value_units", "unit")
    j = names.join(units, "respondent", "full")
    j = j.select(
        "respondent",
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
        F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
        "top_name",
        F.col("top_unit").alias("top_units"),
    )
    return j.filter((F.col("n_names") > 1) | (F.col("n_units") > 1))


def region_scope_audit(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Respondent codes that are not configured regions, with the configured
    code they match after trimming blanks and upper-casing, if any."""
    codes = regions.select("region_code").distinct()
    seen = (
        records.filter(F.col("respondent").isNotNull())
        .groupBy("respondent")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("payload_id").alias("n_payloads"),
        )
    )
    unknown = seen.join(codes, seen.respondent == codes.region_code, "left_anti")
    near = codes.groupBy(F.upper(F.trim("region_code")).alias("norm")).agg(
        F.min("region_code").alias("near_code")
    )
    return unknown.join(
        near, F.upper(F.trim(unknown.respondent)) == near.norm, "left"
    ).select("respondent", "n_records", "n_payloads", "near_code")


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Per region and UTC day of the hour described, how late records land
    after the end of their hour."""
    hour = parse_hour_label("period")
    late_s = F.unix_micros("landed_at") - F.unix_micros(hour + F.expr("INTERVAL 1 HOUR"))
    r = records.select(
        "respondent", "landed_at", hour.alias("hour_ts"), (late_s / 1e6).alias("late_s")
    ).filter(F.col("hour_ts").isNotNull() & F.col("respondent").isNotNull())
    return r.groupBy("respondent", utc_date("hour_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("late_s") > 7200, 1)).alias("n_late"),
        (F.max("late_s") / 3600.0).alias("max_lateness_hours"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def load_counts(records: DataFrame) -> DataFrame:
    """Per response: records in, hourly rows they make, distinct hours, and
    whether the hourly load accepts it."""
    g = ranked_groups(records)
    return g.groupBy("payload_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("n_records").alias("n_records"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("period").alias("n_hours"),
        F.min("group_rank").isNull().alias("accepted"),
    )


def reject_summary(verdicts: DataFrame) -> DataFrame:
    """Rejected responses and their records per landing day and reason."""
    return (
        verdicts.filter(F.col("reason").isNotNull())
        .groupBy(utc_date("landed_at").alias("landed_date"), "reason")
        .agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.sum("n_records").alias("n_records"),
        )
    )


def reject_list(verdicts: DataFrame) -> DataFrame:
    """Rejected responses with their first broken rule and record counts."""
    return verdicts.filter(F.col("reason").isNotNull()).select(
        "payload_id", "reason", "n_records", "n_bad"
    )


_RECORD_FIELDS = ["pos", "period", "respondent", "respondent_name", "type", "value", "value_units"]


def _first_by_landing(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key: group size and the id landed first (earliest ``landed_at``,
    then smallest ``payload_id``), joined back to every row of the key."""
    first = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min_by("payload_id", F.struct("landed_at", "payload_id")).alias(
            "original_payload_id"
        ),
    )
    return df.join(first.filter(F.col("n_copies") >= 2), key, "inner")


def possible_copies(records: DataFrame) -> DataFrame:
    """Responses whose summary equals that of an earlier landing
    (``original_payload_id``, the earliest), with their record count ``n``.

    A summary is the record count and the XOR of a 64-bit hash of every record,
    position included.  Only hashes move between tasks, and those of a long
    response in stretches of positions."""
    hashes = records.select(
        "payload_id",
        F.floor(F.col("pos") / 4096).alias("stretch"),
        "pos",
        "landed_at",
        F.xxhash64(*_RECORD_FIELDS).alias("hash"),
    )
    summary = hashes.repartition("payload_id", "stretch").distinct().groupBy("payload_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n"),
        F.bit_xor("hash").alias("fp"),
    )
    return _first_by_landing(summary, ["n", "fp"]).filter(
        F.col("payload_id") != F.col("original_payload_id")
    ).select("payload_id", "original_payload_id", "n")


def duplicate_record_landings(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Responses whose whole record list repeats an earlier landing.

    ``candidates`` are the :func:`possible_copies`.  Each is checked record by
    record against its original, so a hash collision can never report a false
    copy; records of other responses stay where they are.
    """
    fields = _RECORD_FIELDS[1:]
    mine = records.join(candidates, "payload_id").select(
        "payload_id", "original_payload_id", "n", "pos", F.struct(*fields).alias("mine")
    )
    originals = candidates.select(F.col("original_payload_id").alias("payload_id")).distinct()
    theirs = records.join(originals, "payload_id", "left_semi").select(
        F.col("payload_id").alias("original_payload_id"), "pos", F.struct(*fields).alias("theirs")
    )
    j = mine.distinct().join(theirs.distinct(), ["original_payload_id", "pos"])
    matched = j.groupBy("payload_id", "original_payload_id", "n").agg(
        F.count(F.when(F.col("mine").eqNullSafe(F.col("theirs")), 1)).alias("n_equal")
    )
    return matched.filter(F.col("n_equal") == F.col("n")).select(
        "payload_id", "original_payload_id"
    )


def duplicate_landings(payloads: DataFrame) -> DataFrame:
    """Raw responses landed more than once with the same request and body.

    Bodies are reduced to a SHA-256 digest and their length before the
    shuffle, so only ids, the request and 32-byte digests move between
    tasks.
    """
    keyed = payloads.select(
        "payload_id",
        "landed_at",
        "region_code",
        "window_start",
        "window_end",
        F.sha2("body", 256).alias("fp"),
        F.length("body").alias("len"),
    )
    out = _first_by_landing(keyed, ["region_code", "window_start", "window_end", "fp", "len"])
    return out.select(
        "payload_id",
        "original_payload_id",
        (F.col("payload_id") == F.col("original_payload_id")).alias("is_original"),
        "n_copies",
    )


def hour_revision_counts(rows: DataFrame) -> DataFrame:
    """Per hour and region, how many accepted responses carried it, how many
    distinct demands they gave, and the demand of the newest one; ``rows``
    are the pivoted rows of accepted responses
    (:func:`gridflow.operators.records.rows_from_groups`).

    Dealt out by hour and region, the rows move once, also for the distinct
    demands."""
    return rows.repartition(*HOURLY_KEY).groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_distinct("demand_mwh").alias("n_demand_values"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("demand_mwh", F.struct("landed_at", "payload_id")).alias("final_demand_mwh"),
    )


def value_cast_report(records: DataFrame) -> DataFrame:
    """Each distinct value literal with the integer the load stores."""
    g = records.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n")
    )
    as_int = value_to_int("value")
    return g.select(
        "value",
        as_int.alias("as_int"),
        as_int.isNotNull().alias("valid"),
        F.coalesce(int_range_ok(as_int), F.lit(False)).alias("fits_int"),
        "n",
    )


def period_parse_report(records: DataFrame) -> DataFrame:
    """Each distinct hour label with its UTC hour and day (NULL if invalid)."""
    g = records.filter(F.col("period").isNotNull()).groupBy("period").agg(
        F.count(F.lit(1)).alias("n")
    )
    hour = parse_hour_label("period")
    return g.select("period", hour.alias("hour_ts"), utc_date(hour).alias("day"), "n")


def region_range_filter(
    records: DataFrame, regions: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime
) -> DataFrame:
    """Records of the chosen regions whose hour lies in the inclusive range,
    with the parsed hour added; repeated records stay repeated."""
    r = records.filter(hour_in_range("period", first_hour, last_hour)).withColumn(
        "hour_ts", parse_hour_label("period")
    )
    codes = regions.select(F.col("region_code").alias("respondent")).distinct()
    return r.join(codes, "respondent", "left_semi").select(*records.columns, "hour_ts")


def in_scope(regions: DataFrame) -> DataFrame:
    """Configured regions the ingest job fetches."""
    return regions.filter(F.col("in_scope"))


def hourly_coverage_gaps(
    hourly: DataFrame, regions: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime
) -> DataFrame:
    """Maximal runs of consecutive hours in the inclusive range that the
    hourly table lacks for each region of ``regions``.

    Only distinct present hours (at most one per hour of the range) and two
    sentinel hours per region enter the window, so a region's partition is
    bounded by the length of the range, not by its share of the data.
    """
    ts = F.col("timestamp")
    codes = regions.select("region_code").distinct()
    present = (
        hourly.filter(ts.between(F.lit(first_hour), F.lit(last_hour)) & (ts == F.date_trunc("hour", ts)))
        .select("region_code", "timestamp")
        .join(codes, "region_code", "left_semi")
        .distinct()
    )
    edges = codes.select(
        "region_code",
        F.explode(F.array(F.lit(first_hour - HOUR), F.lit(last_hour + HOUR))).alias("timestamp"),
    )
    hours = present.unionByName(edges)
    w = Window.partitionBy("region_code").orderBy("timestamp")
    prev = F.lag("timestamp").over(w)
    steps = hours.select(
        "region_code", prev.alias("prev"), F.col("timestamp").alias("next")
    ).filter(F.col("prev").isNotNull())
    span_h = ((F.unix_seconds("next") - F.unix_seconds("prev")) / 3600).cast("bigint")
    return steps.filter(span_h > 1).select(
        "region_code",
        (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (span_h - 1).alias("n_hours"),
    )


def merge_actions(incoming: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each incoming hourly row, 'update' when the hourly table has its
    key, else 'insert', with the winning response."""
    keys = hourly.select(*HOURLY_KEY).distinct().withColumn("_hit", F.lit(True))
    j = incoming.select(*HOURLY_KEY, "payload_id").join(keys, HOURLY_KEY, "left")
    return j.select(
        *HOURLY_KEY,
        "payload_id",
        F.when(F.col("_hit"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
    )


_DATA_COLS = ["region_name", *MEASURES, "value_units"]


def _old(hourly: DataFrame) -> DataFrame:
    return hourly.select(*HOURLY_KEY, *_DATA_COLS).distinct()


def upsert_change_log(incoming: DataFrame, hourly: DataFrame) -> DataFrame:
    """Keys a load writes whose old row is absent or differs in a data
    column (NULL equals NULL), with old and new values."""
    old = _old(hourly).select(
        *HOURLY_KEY, F.lit(True).alias("_old"), *[F.col(c).alias(f"old_{c}") for c in _DATA_COLS]
    )
    new = incoming.select(*HOURLY_KEY, *[F.col(c).alias(f"new_{c}") for c in _DATA_COLS])
    j = new.join(old, HOURLY_KEY, "left")
    same = F.lit(True)
    for c in _DATA_COLS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    is_new = F.col("_old").isNull()
    cols = []
    for c in [*MEASURES, "region_name", "value_units"]:
        cols += [F.col(f"old_{c}"), F.col(f"new_{c}")]
    return j.filter(is_new | ~same).select(*HOURLY_KEY, is_new.alias("is_new"), *cols)


def upsert_null_overwrites(incoming: DataFrame, hourly: DataFrame) -> DataFrame:
    """Measures that a whole-row upsert erases: set in the stored row, NULL in
    the incoming row that replaces it."""
    old = _old(hourly).select(*HOURLY_KEY, *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    j = incoming.select(*HOURLY_KEY, "payload_id", *MEASURES).join(old, HOURLY_KEY, "inner")
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"old_{m}").alias("old_value"),
                F.col(m).isNull().alias("erased"),
            )
            for m in MEASURES
        ]
    )
    e = j.select(*HOURLY_KEY, "payload_id", F.explode(pairs).alias("p"))
    return e.filter(F.col("p.erased") & F.col("p.old_value").isNotNull()).select(
        *HOURLY_KEY, "p.measure", "p.old_value", "payload_id"
    )


__all__ = [
    "constraint_check_gold",
    "constraint_check_hourly",
    "duplicate_landings",
    "duplicate_record_landings",
    "hour_revision_counts",
    "hourly_coverage_gaps",
    "in_scope",
    "late_arrival_report",
    "load_counts",
    "merge_actions",
    "period_parse_report",
    "possible_copies",
    "reason_of",
    "record_rule_violations",
    "region_label_conflicts",
    "region_range_filter",
    "region_scope_audit",
    "reject_list",
    "reject_summary",
    "upsert_change_log",
    "upsert_null_overwrites",
    "value_cast_report",
]
