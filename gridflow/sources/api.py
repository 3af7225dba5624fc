"""Hourly grid values from a REST API, fetched as a Spark job.

A request is one row: a region and an inclusive window of hours.  Long
windows are cut into slices of at most ``hours_per_request`` hours, the
requests are spread over a fixed number of tasks (so adaptive execution
never folds them into one), and each task fetches its requests with
``urllib`` inside ``mapInPandas``.  The URL comes from a template with the
placeholders ``{region}``, ``{start}``, ``{end}`` (hour labels
``yyyy-MM-ddTHH``) and ``{api_key}``; ``file://`` URLs work too, which is
how a mirrored copy of the API is read.

A failed request raises, failing its task; Spark retries the task and then
fails the job, so a run never lands part of its responses and never moves a
cursor past hours it did not fetch.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridflow.functions import hour_label

# Most tasks of one scan: enough for any cluster, and few beside their own cost.
MOST_TASKS = 1_000

# Hour labels as Python writes them.
_LABEL = "%Y-%m-%dT%H"

DOCUMENT_DDL = (
    "region_code string, window_start timestamp, window_end timestamp, "
    "status int, body string"
)


def request_slices(windows: DataFrame, hours_per_request: int = 24 * 31) -> DataFrame:
    """Cut each (``region_code``, ``window_start``, ``window_end``) window,
    both ends inclusive hours, into requests of at most
    ``hours_per_request`` hours, with their hour labels."""
    step = F.expr(f"INTERVAL {int(hours_per_request)} HOURS")
    last_offset = F.expr(f"INTERVAL {int(hours_per_request) - 1} HOURS")
    s = windows.select(
        "region_code",
        "window_end",
        F.explode(F.sequence("window_start", "window_end", step)).alias("slice_start"),
    )
    end = F.least(F.col("slice_start") + last_offset, F.col("window_end"))
    return s.select(
        "region_code",
        F.col("slice_start").alias("window_start"),
        end.alias("window_end"),
        hour_label("slice_start").alias("start_label"),
        hour_label(end).alias("end_label"),
    )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Status and text of one GET request."""
    import urllib.request

    with urllib.request.urlopen(url, timeout=timeout) as response:
        return getattr(response, "status", None) or 200, response.read().decode("utf-8")


def _fetcher(url_template: str, api_key: str, timeout: float, get):
    def fetch(batches):
        import urllib.parse

        key = urllib.parse.quote(api_key or "", safe="")
        for pdf in batches:
            for i in range(len(pdf)):  # a task holds one response at a time
                row = pdf.iloc[i : i + 1]
                region = urllib.parse.quote(row["region_code"].iat[0], safe="")
                status, body = get(
                    url_template.format(region=region, start=row["start_label"].iat[0], end=row["end_label"].iat[0], api_key=key), timeout
                )
                yield row[["region_code", "window_start", "window_end"]].assign(status=status, body=body).astype({"status": "int32"})

    return fetch


def fetch_documents(
    requests: DataFrame,
    url_template: str,
    api_key: str | None = None,
    timeout: float = 30.0,
    tasks: int | None = None,
    get=http_get,
) -> DataFrame:
    """One response document per request row of :func:`request_slices`.

    ``get`` takes a URL and a timeout and returns status and text; another
    transport can take its place."""
    n = tasks or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.repartition(n, "region_code", "window_start")
    return spread.mapInPandas(_fetcher(url_template, api_key or "", timeout, get), DOCUMENT_DDL)


class GridApi(DataSource):
    """The API as a Spark data source: ``spark.read.format("grid_api")``.

    Options: ``url`` (a template as above), ``regions`` (a JSON list of codes),
    ``start`` and ``end`` (hour labels, both inclusive), and optionally
    ``hours_per_request``, ``api_key`` and ``timeout``.  Each region and slice
    of hours is a request.  Up to ``MOST_TASKS`` requests are a partition each;
    more are dealt out evenly to as many.
    """

    @classmethod
    def name(cls) -> str:
        return "grid_api"

    def schema(self) -> str:
        return DOCUMENT_DDL

    def reader(self, schema) -> GridApiReader:
        return GridApiReader(self.options)


class Requests(InputPartition):
    """Some requests: each a region with the first and last hour of a slice."""

    def __init__(self, requests: list[tuple[str, dt.datetime, dt.datetime]]):
        self.requests = requests


class GridApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[Requests]:
        first, last = (dt.datetime.strptime(self.options[k], _LABEL) for k in ("start", "end"))
        step = dt.timedelta(hours=int(self.options.get("hours_per_request", 24 * 31)))
        hour = dt.timedelta(hours=1)
        count = max(-((first - last - hour) // step), 0)
        starts = [first + i * step for i in range(count)]
        requests = [(r, s, min(s + step - hour, last)) for r in json.loads(self.options["regions"]) for s in starts]
        return [Requests(requests[i::MOST_TASKS]) for i in range(min(MOST_TASKS, len(requests)))]

    def read(self, partition: Requests) -> Iterator[tuple]:
        key, utc = quote(self.options.get("api_key", ""), safe=""), dt.timezone.utc
        for region, start, end in partition.requests:
            url = self.options["url"].format(
                region=quote(region, safe=""), start=start.strftime(_LABEL), end=end.strftime(_LABEL), api_key=key
            )
            status, body = http_get(url, float(self.options.get("timeout", 30)))
            yield region, start.replace(tzinfo=utc), end.replace(tzinfo=utc), status, body


def range_scan(
    spark: SparkSession,
    url_template: str,
    regions: list[str],
    first_hour: dt.datetime,
    last_hour: dt.datetime,
    api_key: str | None = None,
    hours_per_request: int = 24 * 31,
) -> DataFrame:
    """Documents for the given regions over an inclusive hour range."""
    spark.dataSource.register(GridApi)
    hours = {"start": first_hour.strftime(_LABEL), "end": last_hour.strftime(_LABEL)}
    options = {"url": url_template, "regions": json.dumps(regions), "hours_per_request": hours_per_request, **hours}
    return spark.read.format("grid_api").options(**options, api_key=api_key or "").load()
