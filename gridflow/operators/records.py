"""Landed records: validation, per-response pivot and newest-response choice.

A landed response (one ``payload_id``) loads wholly or not at all.  Within a
response the last record of a metric wins and the first record of an hour
gives the labels; across responses the newest landing (greatest
``landed_at``, then ``payload_id``) wins the whole hourly row.

All grouping carries the record position ``pos`` explicitly and uses
``max_by``/``min_by`` on it, never ``first``/``last``, whose result depends
on the order rows happen to arrive in after a shuffle.

No step repartitions by ``payload_id``: copies are removed by grouping on
(``payload_id``, ``pos``), the pivot groups by response, hour and region
with partial aggregation before the shuffle, and a response's verdict is one
more small aggregate over its pivot groups.  A single response holding a
large share of all records therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions import int_range_ok, parse_hour_label, value_to_int
from gridflow.schemas import (
    MAX_REGION_CODE,
    MAX_REGION_NAME,
    MAX_VALUE_UNITS,
    MEASURES,
    METRIC_COLUMNS,
)

# Loading rules in the order a rejected response reports them: the first four
# are checked on every record, the last three on the per-response pivot.
RECORD_RULES = ["bad_period", "bad_region", "bad_type", "bad_value"]
PIVOT_RULES = ["out_of_range", "long_name", "long_units"]
REJECT_RULES = RECORD_RULES + PIVOT_RULES

# Hours that every month has, and integers of up to nine digits.
_PLAIN_HOUR = r"^[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])T(?:[01][0-9]|2[0-3])$"
_PLAIN_VALUE = r'^(?:-?[0-9]{1,9}|"-?[0-9]{1,9}")$'


def _rank(rule: str) -> int:
    return REJECT_RULES.index(rule) + 1


def reason_of(rank) -> Column:
    """Rule name of a 1-based rule rank (NULL stays NULL)."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    # Guarded: generated code can read a NULL index of element_at over a
    # literal array as -1 and return the last rule instead of NULL.
    return F.when(rank.isNotNull(), F.element_at(F.array(*[F.lit(r) for r in REJECT_RULES]), rank))


def distinct_records(records: DataFrame) -> DataFrame:
    """Records with repeated copies of a record (same ``payload_id`` and
    ``pos``, which are equal in every column) kept once.

    Because copies are equal in every column, a whole-row ``distinct`` keeps
    the same rows as deduplicating on the key.  The records are dealt out by
    the keys that all pivots group by, so these need no second exchange."""
    return records.repartition("payload_id", "period", "respondent").distinct()


def check_records(records: DataFrame) -> DataFrame:
    """Add ``hour_ts``, ``as_int``, one boolean per record rule and
    ``record_rank``, the rank of the first rule the record breaks (NULL for a
    valid record)."""
    df = records.withColumn("hour_ts", parse_hour_label("period")).withColumn(
        "as_int", value_to_int("value")
    )
    flags = {
        "bad_period": F.col("hour_ts").isNull(),
        "bad_region": F.col("respondent").isNull()
        | (F.length("respondent") > MAX_REGION_CODE),
        "bad_type": F.col("type").isNull(),
        "bad_value": F.col("as_int").isNull(),
    }
    for name, cond in flags.items():
        df = df.withColumn(name, cond)
    rank = F.coalesce(*[F.when(F.col(n), F.lit(_rank(n))) for n in RECORD_RULES])
    return df.withColumn("record_rank", rank)


def _metric_value(code: str, kept: Column) -> Column:
    # Last record (greatest pos) of this metric among kept records; max_by
    # skips rows whose ordering is NULL.
    return F.max_by("as_int", F.when(kept & (F.col("type") == code), F.col("pos")))


def pivot_groups(checked: DataFrame) -> DataFrame:
    """One row per (payload_id, period, respondent) as written.

    Measures and labels come from the group's valid records only; the group
    also carries the first record-rule rank among all its records, its
    record counts and its landing time.
    """
    kept = F.col("record_rank").isNull()
    labels = F.min_by(
        F.struct(
            F.col("respondent_name").alias("region_name"),
            F.col("value_units").alias("value_units"),
        ),
        F.when(kept, F.col("pos")),
    )
    aggs = [
        F.max("landed_at").alias("landed_at"),
        F.min("record_rank").alias("record_rank"),
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~kept, 1)).alias("n_bad"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        labels.alias("labels"),
    ] + [_metric_value(code, kept).alias(col) for code, col in METRIC_COLUMNS.items()]
    g = checked.groupBy("payload_id", "period", "respondent").agg(*aggs)
    return (
        g.withColumn("timestamp", parse_hour_label("period"))
        .withColumn("region_code", F.col("respondent"))
        .withColumn("region_name", F.col("labels.region_name"))
        .withColumn("value_units", F.col("labels.value_units"))
        .drop("labels")
    )


def _broken_label_rule(name: str = "region_name") -> Column:
    return F.coalesce(
        F.when(F.length(name) > MAX_REGION_NAME, F.lit(_rank("long_name"))),
        F.when(F.length("value_units") > MAX_VALUE_UNITS, F.lit(_rank("long_units"))),
    )


def _broken_pivot_rule(label_rule: Column | None = None) -> Column:
    out_of_range = F.exists(
        F.array(*[F.col(m) for m in MEASURES]), lambda v: ~int_range_ok(v)
    )
    return F.coalesce(
        F.when(out_of_range, F.lit(_rank("out_of_range"))),
        _broken_label_rule() if label_rule is None else label_rule,
    )


def ranked_groups(records: DataFrame) -> DataFrame:
    """Pivot groups of every response with ``group_rank``, the first rule the
    group breaks (NULL when it is clean).  A response loads when none of its
    groups has a rank."""
    groups = pivot_groups(check_records(distinct_records(records)))
    return groups.withColumn("group_rank", F.least(F.col("record_rank"), F.when(F.col("n_kept") > 0, _broken_pivot_rule())))


def _label_keys() -> list[Column]:
    # 128 bits that stand for a name and units, NULL told from every text.
    labels = [F.col("respondent_name").isNull(), "respondent_name", F.col("value_units").isNull(), "value_units"]
    return [F.xxhash64(F.lit(n), *labels).alias(f"label_{n}") for n in range(2)]


def distinct_labels(records: DataFrame) -> DataFrame:
    """Each pair of region name and units among ``records``, with the keys by
    which :func:`load_groups` finds it."""
    pairs = records.select("respondent_name", "value_units").distinct()
    return pairs.select(*_label_keys(), F.col("respondent_name").alias("region_name"), "value_units")


def load_groups(records: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Pivot groups with ``group_rank`` as :func:`ranked_groups` gives them,
    but without record counts; ``labels`` are the :func:`distinct_labels`.
    Without these the groups are judged alike but have no name and units.

    Only the groups of responses that load are complete: one bad record rejects
    its response, so what else its groups hold doesn't matter.  All aggregates
    have a fixed width and give the same with copies of a record, so tasks
    shrink records to groups before any exchange and nothing is sorted.
    """
    first_rank = F.coalesce(
        F.when(F.col("type").isNull(), F.lit(_rank("bad_type"))),
        F.when(F.col("as_int").isNull(), F.lit(_rank("bad_value"))),
    )
    # Of the first record: the keys of its labels, or else only the rule that they break.
    firsts = _label_keys() if labels is not None else [_broken_label_rule("respondent_name").alias("label_rank")]
    names = [f"label_{n}" for n in range(len(firsts))] if labels is not None else ["label_rank"]
    groups = (
        records.select("payload_id", "period", "respondent", "pos", "type", "landed_at", value_to_int("value").alias("as_int"), *firsts)
        .groupBy("payload_id", "period", "respondent")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.min(first_rank).alias("record_rank"),
            *[F.min_by(name, "pos").alias(name) for name in names],
            *[_metric_value(code, F.lit(True)).alias(name) for code, name in METRIC_COLUMNS.items()],
        )
        .withColumn("timestamp", parse_hour_label("period"))
    )
    bad_region = F.col("respondent").isNull() | (F.length("respondent") > MAX_REGION_CODE)
    rank = F.coalesce(
        F.when(F.col("timestamp").isNull(), F.lit(_rank("bad_period"))),
        F.when(bad_region, F.lit(_rank("bad_region"))),
        "record_rank",
        _broken_pivot_rule(None if labels is not None else F.col("label_rank")),
    )
    named = groups.join(labels, names, "left") if labels is not None else groups
    return named.withColumns({"region_code": F.col("respondent"), "group_rank": rank})


def hourly_pivot(records: DataFrame) -> DataFrame:
    """Per response, one row per hour and region among its valid records,
    with BIGINT measures, before any choice between responses.  Invalid
    records are dropped here without rejecting their response.  A region code
    may be longer than the stored table allows."""
    checked = check_records(distinct_records(records))
    invalid = F.greatest("bad_period", F.col("respondent").isNull(), "bad_type", "bad_value")
    checked = checked.withColumn("record_rank", F.when(invalid, F.lit(1)))
    groups = pivot_groups(checked).filter(F.col("n_kept") > 0)
    return groups.select(
        "payload_id",
        "timestamp",
        "region_code",
        "region_name",
        *MEASURES,
        "value_units",
    )


def pivot_unjudged(records: DataFrame) -> DataFrame:
    """Per response, one row per hour and region among all records, in the
    layout of :func:`rows_from_groups`.  Nothing is rejected: a measure is NULL
    when its last record has no integer value.  Among records that share a
    ``pos`` the greatest value counts."""
    v = value_to_int("value")
    measures = [
        F.max_by(F.struct(v.alias("v")), F.when(F.col("type") == code, F.struct("pos", v.alias("v"))))["v"].cast("int").alias(name)
        for code, name in METRIC_COLUMNS.items()
    ]
    labels = F.min_by(F.struct("respondent_name", "value_units"), "pos").alias("labels")
    groups = records.groupBy("payload_id", "period", "respondent").agg(F.max("landed_at").alias("landed_at"), labels, *measures)
    return groups.select(
        "payload_id",
        "landed_at",
        parse_hour_label("period").alias("timestamp"),
        F.col("respondent").alias("region_code"),
        F.col("labels.respondent_name").alias("region_name"),
        *MEASURES,
        F.col("labels.value_units").alias("value_units"),
    )


def verdicts_from_groups(groups: DataFrame) -> DataFrame:
    """One row per response of ranked pivot groups: ``reason`` (NULL when it
    loads), its record count, its count of records that break a record rule,
    and ``landed_at``."""
    v = groups.groupBy("payload_id").agg(
        F.min("group_rank").alias("rank"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_bad").alias("n_bad"),
        F.max("landed_at").alias("landed_at"),
    )
    return v.select(
        "payload_id",
        reason_of("rank").alias("reason"),
        "n_records",
        "n_bad",
        "landed_at",
    )


def payload_verdicts(records: DataFrame) -> DataFrame:
    """Verdict of every response of ``records`` (see :func:`verdicts_from_groups`)."""
    return verdicts_from_groups(ranked_groups(records))


def rejections(groups: DataFrame) -> DataFrame:
    """The responses of ranked pivot groups that don't load, with the ``reason``
    and ``landed_at``."""
    broken = groups.filter(F.col("group_rank").isNotNull()).groupBy("payload_id")
    found = broken.agg(F.min("group_rank").alias("rank"), F.max("landed_at").alias("landed_at"))
    return found.select("payload_id", reason_of("rank").alias("reason"), "landed_at")


def count_records(records: DataFrame) -> DataFrame:
    """Per response, its records (``n_records``) and those that break a record
    rule (``n_bad``); copies count once."""
    each = check_records(records).select("payload_id", "pos", "record_rank").distinct()
    return each.groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("record_rank").alias("n_bad")
    )


def rejected_ids(groups: DataFrame) -> DataFrame:
    """Distinct responses with a ranked (broken) pivot group."""
    return groups.filter(F.col("group_rank").isNotNull()).select("payload_id").distinct()


def rows_from_groups(groups: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Pivoted rows of the responses that load, INT measures, with
    ``payload_id`` and ``landed_at`` kept for choosing between responses.
    Of measures and labels, the rows have those that ``groups`` have.

    Rejected responses (by default those with a broken group) are removed by an
    anti join on their ids; a short list that is stored is broadcast."""
    kept = groups.join(rejected_ids(groups) if rejected is None else rejected, "payload_id", "left_anti")
    values = ["region_name", *MEASURES, "value_units"]
    return kept.select(
        "payload_id",
        "landed_at",
        "timestamp",
        "region_code",
        *[F.col(c).cast("int").alias(c) if c in MEASURES else c for c in values if c in groups.columns],
    )


def accepted_rows(records: DataFrame) -> DataFrame:
    """Pivoted rows of every response of ``records`` that loads."""
    return rows_from_groups(ranked_groups(records))


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per (timestamp, region_code): the whole row of the newest
    response (greatest ``landed_at``, then ``payload_id``).

    ``max_by`` aggregates partially before the shuffle, so a key that many
    responses revise never gathers all its versions in one task.
    """
    payload_cols = ["payload_id", "landed_at", "region_name", *MEASURES, "value_units"]
    best = F.max_by(
        F.struct(*payload_cols), F.struct("landed_at", "payload_id")
    ).alias("best")
    return rows.groupBy("timestamp", "region_code").agg(best).select(
        "timestamp", "region_code", *[F.col(f"best.{c}").alias(c) for c in payload_cols]
    )


def incoming_hourly(records: DataFrame, ingested_at) -> DataFrame:
    """The hourly rows a load of ``records`` writes, stamped ``ingested_at``,
    with the winning ``payload_id`` and ``landed_at`` alongside.

    The ranked groups feed two branches (accepted rows and rejected ids) that
    prune different columns, so Spark evaluates the pivot twice; jobs write
    the groups once first (:func:`gridflow.plans.silver.judge_to`) and build
    the rows from that table."""
    return newest_rows(accepted_rows(records)).withColumn(
        "ingested_at", F.lit(ingested_at).cast("timestamp")
    )


def suspect_ids(records: DataFrame) -> DataFrame:
    """Responses with a record that may break a loading rule.  A replaced value
    or a later label breaks none, so :func:`load_groups` has to judge them."""
    # Most records are plain; only the others are parsed.
    fine = [
        F.col("period").rlike(_PLAIN_HOUR) | parse_hour_label("period").isNotNull(),
        F.length("respondent") <= MAX_REGION_CODE,
        F.col("type").isNotNull(),
        F.col("value").rlike(_PLAIN_VALUE) | int_range_ok(value_to_int("value")),
        F.coalesce(F.length("respondent_name"), F.lit(0)) <= MAX_REGION_NAME,
        F.coalesce(F.length("value_units"), F.lit(0)) <= MAX_VALUE_UNITS,
    ]
    good = F.lit(True)
    for rule in fine:
        good = good & F.coalesce(rule, F.lit(False))
    return records.filter(~good).select("payload_id").distinct()


def _record_orders(records: DataFrame):
    # Two orders of records: responses by landing, and in a response the last or
    # the first record on top; and a function from the former to a response's
    # landing time and id.  Numbers of fixed width let Spark aggregate without
    # sorting; ids too far apart for that are compared field by field.
    landed = F.unix_micros("landed_at")
    ends = [F.min(landed), *(f(c) for c in ("payload_id", "pos") for f in (F.min, F.max))]
    start, low_id, high_id, low, high = records.agg(*ends).first()
    if start is None or (high_id - low_id + 1) * (high - low + 1) >= 2**63:
        last, first = (F.struct("landed_at", "payload_id", (F.col("pos").cast("bigint") * sign).alias("pos")) for sign in (1, -1))
        return last, first, lambda order: (order["landed_at"], order["payload_id"])
    width, size = high - low + 1, (high_id - low_id + 1) * (high - low + 1)
    landing = (landed - F.lit(start)).cast("decimal(19,0)") * F.lit(size).cast("decimal(19,0)")
    response = (F.col("payload_id") - F.lit(low_id)) * F.lit(width).cast("bigint")
    places = [F.col("pos").cast("bigint") - F.lit(low), F.lit(high) - F.col("pos").cast("bigint")]
    last, first = ((landing + (response + place).cast("decimal(19,0)")).cast("decimal(38,0)") for place in places)

    def landed_response(order: Column) -> tuple[Column, Column]:
        rest = (order % F.lit(size).cast("decimal(19,0)")).cast("bigint")
        since = F.call_function("div", order, F.lit(size).cast("decimal(19,0)"))
        return F.timestamp_micros(F.lit(start) + since), F.lit(low_id) + F.call_function("div", rest, F.lit(width).cast("bigint"))

    return last, first, landed_response


def newest_from_records(records: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that :func:`newest_rows` gives for responses that all load,
    straight from their records.

    Tasks keep one row per hour and region before the only exchange, however
    many responses revise it; ``labels`` are the :func:`distinct_labels`."""
    last, first, landed_response = _record_orders(records)
    keys = _label_keys()
    each = records.select("period", "respondent", "type", value_to_int("value").alias("v"), last.alias("last"), first.alias("first"), *keys)
    aggs = [F.max("last").alias("last")]
    aggs += [F.max_by(f"label_{n}", "first").alias(f"label_{n}") for n in range(len(keys))]
    for code, name in METRIC_COLUMNS.items():
        own = F.when(F.col("type") == code, F.col("last"))
        aggs += [F.max_by("v", own).alias(name), F.max(own).alias(f"{name}_last")]
    hours = each.groupBy("period", "respondent").agg(*aggs).join(labels, [f"label_{n}" for n in range(len(keys))], "left")
    landed_at, payload_id = landed_response(F.col("last"))
    return hours.select(
        parse_hour_label("period").alias("timestamp"),
        F.col("respondent").alias("region_code"),
        payload_id.alias("payload_id"),
        landed_at.alias("landed_at"),
        "region_name",
        # A measure that only older responses have is NULL: the whole row is replaced.
        *[F.when(landed_response(F.col(f"{m}_last"))[1] == payload_id, F.col(m)).cast("int").alias(m) for m in MEASURES],
        "value_units",
    )


def last_value_wins(records: DataFrame) -> DataFrame:
    """Per (payload_id, period, respondent, type) as written, the raw value
    of the record with the greatest ``pos``, that ``pos`` and the group size.
    NULL keys form groups of their own; nothing is validated."""
    g = distinct_records(records).groupBy("payload_id", "period", "respondent", "type").agg(
        F.max_by(F.struct("value", "pos"), "pos").alias("last"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return g.select(
        "payload_id",
        "period",
        "respondent",
        "type",
        F.col("last.value").alias("value"),
        F.col("last.pos").alias("last_pos"),
        "n_records",
    )


def first_seen_labels(records: DataFrame) -> DataFrame:
    """Per (payload_id, period, respondent) as written, the name and units of
    the record with the smallest ``pos`` (NULL labels included), that pos and
    the number of distinct non-NULL names of the group."""
    g = distinct_records(records).groupBy("payload_id", "period", "respondent").agg(
        F.min_by(
            F.struct(
                F.col("respondent_name").alias("region_name"),
                "value_units",
                F.col("pos").alias("first_pos"),
            ),
            "pos",
        ).alias("first"),
        F.count_distinct("respondent_name").alias("n_names"),
    )
    return g.select(
        "payload_id",
        "period",
        "respondent",
        "first.region_name",
        "first.value_units",
        "first.first_pos",
        "n_names",
    )
