"""Fetching feed pages over HTTP on executors and landing the responses.

The endpoints are a DataFrame of URLs, spread over tasks so requests run in
parallel on executors, never on the driver.  Each response is landed once as
a dated Parquet folder with url, status, body, fetch time and any transport
error, and read back from there: the requests are not repeated when the batch
is used again, and a retried task only re-fetches its own URLs.

The fetch function can be replaced (for archives, authentication or tests);
it takes a URL and returns ``(status, body)``.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fetch = Callable[[str], tuple[int, str]]

LANDED_SCHEMA = "url string, status int, body string, fetched_at timestamp, error string"


def http_get(url: str, timeout: float = 10.0) -> tuple[int, str]:
    """GET ``url``; an HTTP error status is a response like any other, a body that is not UTF-8 a failed fetch."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8")


def _fetch_partition(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                try:
                    status, body = fetch(url)
                    error = None
                except Exception as exc:
                    status, body, error = None, "", f"{type(exc).__name__}: {exc}"
                fetched_at = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
                rows.append((url, status, body, fetched_at, error))
            yield pd.DataFrame(rows, columns=["url", "status", "body", "fetched_at", "error"]).astype(
                {"status": "Int32"}
            )

    return run


def fetch_responses(
    endpoints: DataFrame, fetch: Fetch = http_get, tasks: int | None = None, base_url: str = ""
) -> DataFrame:
    """One response row per endpoint, fetched on executors (lazy; land it before reuse).

    ``url`` of ``endpoints`` is put after ``base_url``, so either whole URLs or endpoints of one feed will do.
    """
    spark = endpoints.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    urls = endpoints.select(F.concat(F.lit(base_url), F.col("url")).alias("url"))
    return urls.repartition(n).mapInPandas(_fetch_partition(fetch), LANDED_SCHEMA)


def land_responses(
    spark: SparkSession, endpoints: DataFrame, folder: str, snapshot_date: dt.date, fetch: Fetch = http_get, base_url: str = ""
) -> DataFrame:
    """Fetch every endpoint once and land the responses under ``folder`` for ``snapshot_date``."""
    responses = fetch_responses(endpoints, fetch, base_url=base_url).withColumn("snapshot_date", F.lit(snapshot_date))
    path = f"{folder}/snapshot_date={snapshot_date.isoformat()}"
    responses.drop("snapshot_date").write.mode("overwrite").parquet(path)
    landed = spark.read.parquet(path)
    return landed.select("url", "status", "body", "fetched_at", F.lit(snapshot_date).alias("snapshot_date"), "error")


def read_body_files(spark: SparkSession, path: str, snapshot_date: dt.date) -> DataFrame:
    """Responses archived as files, one body per file, as rows of the response table.

    Each file is read whole (never split into lines); its path stands for the
    URL and its modification time for the fetch time.  Archived bodies are
    successful responses, so the status is 200.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(snapshot_date).alias("snapshot_date"),
    )
