"""The hourly load job: landed records (or raw responses) into the hourly table.

One run:

1. pivots the responses that have a doubtful record, ranks each pivot group by
   the first loading rule it breaks, and writes the rejected responses under
   the run folder, which cuts the lineage the later steps share;
2. writes the verdicts of rejected responses to the quarantine folder;
3. picks, per hour and region, the row of the newest accepted response;
4. merges those rows into the hourly table, rewriting only the dates they
   touch (:func:`gridflow.sources.tables.merge_hourly`).

Loading the same input again writes the same rows, so a rerun or a retried
batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import hour_in_range, utc_date
from gridflow.operators.records import (
    count_records,
    distinct_labels,
    load_groups,
    newest_from_records,
    newest_rows,
    rejections,
    rows_from_groups,
    suspect_ids,
)
from gridflow.schemas import HOURLY_KEY, HOURLY_SCHEMA, MEASURES
from gridflow.session import use_short_tasks
from gridflow.sources.landing import read_landed
from gridflow.sources.payloads import landed_records, malformed_ids
from gridflow.sources.tables import exists, merge_hourly, seed_hourly, stored

_LABELS = ["region_name", "value_units"]


def judge_to(records: DataFrame, folder: str, values: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the ranked pivot groups of ``records`` to ``folder/groups`` and the
    rejected responses to ``folder/rejected``; returns both, read back.  The
    groups keep the measures and labels named in ``values``, by default all.

    Short stored tables, as those of labels and of rejected responses mostly
    are, join without an exchange of the groups."""
    use_short_tasks(records.sparkSession)
    values = [*MEASURES, *_LABELS] if values is None else values
    named = any(c in _LABELS for c in values)
    labels = stored(distinct_labels(records), f"{folder}/labels") if named else None
    columns = ["payload_id", "landed_at", *HOURLY_KEY, *values, "group_rank"]
    groups = stored(load_groups(records, labels).select(*columns), f"{folder}/groups")
    return groups, stored(rejections(groups), f"{folder}/rejected")


def newest_to(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The newest row of each hour and region among the responses of ``records``
    that load, and the rejected responses, which are written to
    ``folder/rejected``.

    Only responses with a doubtful record are pivoted one by one."""
    use_short_tasks(records.sparkSession)
    labels = stored(distinct_labels(records), f"{folder}/labels")
    suspects = stored(suspect_ids(records), f"{folder}/suspects")
    groups = load_groups(records.join(suspects, "payload_id", "left_semi"), labels)
    rejected = stored(rejections(groups), f"{folder}/rejected")
    return newest_from_records(records.join(rejected.select("payload_id"), "payload_id", "left_anti"), labels), rejected


def counted(rejected: DataFrame, records: DataFrame) -> DataFrame:
    """Rejected responses with the counts of their records and bad records."""
    own = records.join(rejected.select("payload_id"), "payload_id", "left_semi")
    return rejected.join(count_records(own), "payload_id", "left")


def quarantine(rejected: DataFrame, folder: str, extra: DataFrame | None = None, paths: DataFrame | None = None) -> None:
    """Append rejected responses, with their reason, to the quarantine folder;
    those that are there already stay as they are.  ``paths`` (``payload_id``,
    ``path``) names the files that responses came in."""
    rejected = rejected.select("payload_id", "reason", "n_records", "n_bad", "landed_at")
    if extra is not None:
        rejected = rejected.unionByName(extra)
    if paths is not None:
        rejected = rejected.join(paths.select("payload_id", "path"), "payload_id", "left")
    spark = rejected.sparkSession
    if exists(spark, folder):
        known = spark.read.schema(rejected.schema).parquet(folder).select("payload_id")
        rejected = rejected.join(known, "payload_id", "left_anti")
    rejected.write.mode("append").parquet(folder)


def incoming_rows(newest: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """The stored-hourly rows a load writes: the newest response's row per
    key, stamped ``ingested_at``, with provenance and ``date``."""
    return newest.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp")).withColumn(
        "date", utc_date("timestamp")
    )


def load_records(
    spark: SparkSession,
    records: DataFrame,
    hourly_path: str,
    run_dir: str,
    quarantine_dir: str,
    ingested_at: dt.datetime,
    malformed: DataFrame | None = None,
    paths: DataFrame | None = None,
    keep_groups: bool = False,
) -> list:
    """Load landed records into the hourly table at ``hourly_path``; returns
    the touched dates.  ``malformed`` lists responses rejected before they
    had records (``payload_id``, ``landed_at``), ``paths`` the files of
    responses (see :func:`quarantine`).  With ``keep_groups`` the pivot groups
    of all responses stay in ``run_dir/groups``."""
    if keep_groups:
        groups, rejected = judge_to(records, run_dir)
        newest = newest_rows(rows_from_groups(groups, rejected))
    else:
        newest, rejected = newest_to(records, run_dir)
    extra = None
    if malformed is not None:
        extra = malformed.select(
            "payload_id",
            F.lit("malformed").alias("reason"),
            F.lit(None).cast("bigint").alias("n_records"),
            F.lit(None).cast("bigint").alias("n_bad"),
            "landed_at",
        )
    quarantine(counted(rejected, records), quarantine_dir, extra, paths)
    return load_newest(spark, newest, hourly_path, run_dir, ingested_at)


def load_rows(
    spark: SparkSession, rows: DataFrame, hourly_path: str, run_dir: str, ingested_at: dt.datetime
) -> list:
    """Merge pivoted rows of responses into the hourly table; returns the
    touched dates."""
    return load_newest(spark, newest_rows(rows), hourly_path, run_dir, ingested_at)


def load_newest(
    spark: SparkSession, newest: DataFrame, hourly_path: str, run_dir: str, ingested_at: dt.datetime
) -> list:
    """Merge the newest response's row of each key into the hourly table;
    returns the touched dates."""
    incoming_rows(newest, ingested_at).write.mode("overwrite").parquet(f"{run_dir}/incoming")
    incoming = spark.read.parquet(f"{run_dir}/incoming")
    return merge_hourly(spark, hourly_path, incoming, run_dir)


def load_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    hourly_path: str,
    run_dir: str,
    quarantine_dir: str,
    ingested_at: dt.datetime,
) -> list:
    """Load raw responses: undecodable bodies go to quarantine as
    'malformed', bodies without records add nothing, the rest load as
    landed records do."""
    p = payloads.select("payload_id", "landed_at", "body")
    return load_records(
        spark,
        stored(landed_records(p), f"{run_dir}/records"),
        hourly_path,
        run_dir,
        quarantine_dir,
        ingested_at,
        malformed=malformed_ids(p),
    )


def load_files(
    spark: SparkSession,
    files: DataFrame,
    hourly_path: str,
    run_dir: str,
    quarantine_dir: str,
    ingested_at: dt.datetime,
) -> list:
    """Load landed response files (see :func:`gridflow.sources.landing.read_landed`)
    as raw responses; the quarantine names rejected ones by path.

    The small files are read once, into the run folder."""
    files.write.mode("overwrite").parquet(f"{run_dir}/responses")
    files = spark.read.schema(files.schema).parquet(f"{run_dir}/responses")
    records = stored(landed_records(files), f"{run_dir}/records")
    return load_records(spark, records, hourly_path, run_dir, quarantine_dir, ingested_at, malformed_ids(files), files)


def rebuild_hourly(
    spark: SparkSession, landing_root: str, hourly_path: str, run_dir: str, quarantine_dir: str, ingested_at: dt.datetime
) -> None:
    """Write the hourly table anew from the landed response files alone.

    Each hour and region gets the row of its latest landed response that
    loads, whatever order the files are read in.  A replay gives the same
    table and adds nothing to the quarantine."""
    seed_hourly(spark.createDataFrame([], HOURLY_SCHEMA), hourly_path)
    load_files(spark, read_landed(spark, landing_root), hourly_path, run_dir, quarantine_dir, ingested_at)


def backfill_records(
    records: DataFrame, regions: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime
) -> DataFrame:
    """Records of the chosen regions and inclusive hour range; records with a
    malformed period or respondent count as outside.  The load then judges
    responses on these records only."""
    codes = regions.select(F.col("region_code").alias("respondent")).distinct()
    kept = records.filter(hour_in_range("period", first_hour, last_hour))
    return kept.join(codes, "respondent", "left_semi").select(*records.columns)
