"""Downloading listing pages and new releases into the archive store.

The archive store keeps every release archive that was downloaded and could be read, once per name, with its URL
and the time of the download. Downloads run inside Spark tasks that write straight to the store; Spark
keeps the files of one attempt of every task, so a task that runs twice leaves one copy. What failed is noted
beside the archives, without bytes, and is tried anew by the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerange.operators.joins import broadcast_if_small
from homerange.sinks.tables import read_table_or_empty
from homerange.sources.archives import check_archive
from homerange.sources.fetch import fetch_resources, may_pass

STORE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("run", T.StringType()),
    ]
)
# Archives downloaded at the same time, over all tasks.
DOWNLOADS = 16


def archive_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored archives: file_name (unique), url, fetched_at and content."""
    return read_table_or_empty(spark, store, STORE_SCHEMA).filter(F.col("error").isNull()).drop("error", "run")


def download_releases(
    spark: SparkSession,
    releases: DataFrame,
    store: str,
    opener: Callable[[str, float], bytes] | None = None,
    retries: int = 3,
    delay_seconds: float = 30.0,
    parallelism: int = DOWNLOADS,
) -> DataFrame:
    """Fetch every release that the store lacks and add it there; one row per release.

    ``releases`` has ``file_name`` (unique) and ``file_url``. The result has these with the archive's ``content``, or
    the ``error`` that kept it out of the store: no such file, or bytes that aren't a ZIP archive whose members can all be
    read. Failures that may pass are retried up to ``retries`` times. One failure stops no other download. One run at a time may write a store.
    """
    run = uuid.uuid4().hex
    wanted = releases.select("file_name", "file_url")
    known = broadcast_if_small(archive_store(spark, store).select("file_name"))
    missing = wanted.join(known, "file_name", "left_anti")
    if not missing.isEmpty():
        urls = missing.select(F.col("file_url").alias("url"))
        fetched = fetch_resources(urls, retries, delay_seconds, parallelism=parallelism, opener=opener, check=check_archive, again=may_pass)
        # The list of releases is far smaller than their bytes, which thus stay in the tasks that fetched them.
        named = fetched.join(broadcast_if_small(missing), F.col("url") == F.col("file_url"))
        stamped = named.withColumns({"fetched_at": F.current_timestamp(), "run": F.lit(run)})
        stamped.select(*STORE_SCHEMA.fieldNames()).write.mode("append").parquet(store)

    outcome = read_table_or_empty(spark, store, STORE_SCHEMA).filter(F.col("error").isNull() | (F.col("run") == run))
    return wanted.join(outcome.select("file_name", "content", "error"), "file_name", "left")


def download_pages(
    spark: SparkSession, urls: list[str], opener: Callable[[str, float], bytes] | None = None, delay_seconds: float = 30.0
) -> DataFrame:
    """Fetch listing pages: page_id (their place in ``urls``), url and html. A page that can't be fetched is an error.

    Pages are fetched whenever the result is used: store it first.
    """
    listed = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    fetched = fetch_resources(listed.select("url").distinct(), delay_seconds=delay_seconds, opener=opener, again=may_pass)
    failed = F.when(F.col("error").isNotNull(), F.raise_error(F.concat_ws(": ", "url", "error")).cast("string"))
    return listed.join(fetched, "url").select("page_id", "url", F.coalesce(failed, F.col("content").cast("string")).alias("html"))
