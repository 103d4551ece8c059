"""Continuous jobs over lake files as they land.

Every job reads new files with the Structured Streaming file source and a
fixed schema; the checkpoint records which files were processed, so a
stop and restart neither loses nor repeats a file. Each micro-batch is
handled by ``foreachBatch`` with idempotent writes (dynamic partition
overwrite keyed by day, by batch, or by archive and member), so a batch replayed
after a failure leaves the same tables. ``trigger(availableNow=True)``
processes everything that has landed and stops, which suits a scheduled
run; pass ``available_now=False`` to keep the query running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerange.functions.columns import strict_date
from homerange.operators import reports, transform
from homerange.plans import ingest
from homerange.plans.reporting import touched_days
from homerange.sinks.tables import read_table_or_empty, replace_partitions
from homerange.sources.lake import LAKE_SCHEMA
from homerange.sources.tables import schema_of

FACT_TYPES = {
    "gadm_id": "string", "gadm_name": "string", "country": "string", "polygon_level": "integer",
    transform.BAND: "string", transform.FRACTION: "double", "ds": "date",
}

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _lake_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _days_of(spark: SparkSession, landing: str, batch: DataFrame) -> tuple[list, DataFrame]:
    """Days a batch touches, and the whole landed lake restricted to those days."""
    days = touched_days(batch)
    lake = spark.read.schema(LAKE_SCHEMA).parquet(landing)
    return days, lake.filter(F.col("ds").isin([d.isoformat() for d in days]))


def refresh_long_distance(
    spark: SparkSession,
    landing: str,
    codes: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the flagship table current as lake files land.

    For every batch of new files, each valid day they touch is rebuilt from
    all landed files (a day can span several releases, and late rows arrive
    in later files), and only those day partitions are overwritten. With
    no new files nothing runs and nothing changes.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        days, rows = _days_of(spark, landing, batch)
        if days:
            replace_partitions(transform.long_distance(rows, codes), target, ("ds",), ("country",))

    new_days = _lake_stream(spark, landing, max_files_per_trigger).select("ds")
    return _run(new_days.writeStream.foreachBatch(rebuild), checkpoint, available_now)


def country_daily_stream(
    spark: SparkSession,
    landing: str,
    codes: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the daily country report current as lake files land, late rows included.

    Distinct region counts cannot be updated from a running state without
    keeping every region, so the days a batch touches are recomputed from
    all landed files and their partitions replaced.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        days, rows = _days_of(spark, landing, batch)
        if days:
            daily = reports.country_daily(transform.long_distance(rows, codes))
            replace_partitions(daily, target, ("ds",))

    new_days = _lake_stream(spark, landing, max_files_per_trigger).select("ds")
    return _run(new_days.writeStream.foreachBatch(rebuild), checkpoint, available_now)


def stream_dedupe_facts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Emit each distinct typed lake row once, however often and however late it repeats.

    Each batch of new files is compared with what earlier batches have written for its days, so no
    row has to stay in memory between batches. The first batch has nothing to be compared with, so its
    files, often a whole lake, are read without looking for their days before. A batch owns the partition
    ``batch=<number>`` of ``target``; replayed after a failure, it writes the same rows there again.
    """
    known_schema = schema_of(**FACT_TYPES, batch="long")

    def emit(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        rows = transform.conform_schema(batch).withColumn("batch", number)
        if batch_id == 0:
            if batch.filter(strict_date("ds").isNotNull()).isEmpty():
                return
        else:
            days = touched_days(batch)
            if not days:
                return
            known = read_table_or_empty(spark, target, known_schema)
            rows = rows.unionByName(known.filter((F.col("batch") < number) & F.col("ds").isin(days)))
        rows = rows.repartition(*transform.FACT_COLUMNS)
        first = rows.groupBy(*transform.FACT_COLUMNS).agg(F.min("batch").alias("batch"))
        # Sorted by day, files let later batches skip the days that they don't touch.
        fresh = first.filter(F.col("batch") == number).drop("batch").sortWithinPartitions("ds")
        fresh.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    facts = _lake_stream(spark, landing, max_files_per_trigger).select(*transform.FACT_COLUMNS)
    return _run(facts.writeStream.foreachBatch(emit), checkpoint, available_now)


def ingest_archives_stream(
    spark: SparkSession,
    landing: str,
    paths: ingest.LakePaths,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Ingest archives as they land in the archive store, keeping lake and ledger consistent.

    An archive whose name is already in the ledger when it lands is
    skipped; of several landings of a new name in one batch the earliest
    fetch wins. Records are parsed, typed and stored as in a batch ingest
    (staging in a new folder under ``paths.staging`` per batch attempt), and names reach the
    ledger only after their rows are written. A replayed batch finds its
    names in the ledger, or rewrites the same (archive, member) parts.
    """
    if paths.ledger is None:
        raise ValueError("a ledger path is required")
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    ledger_schema = T.StructType([T.StructField("file_name", T.StringType())])

    def load(batch: DataFrame, batch_id: int) -> None:
        known = read_table_or_empty(spark, paths.ledger, ledger_schema).select("file_name").distinct()
        first = Window.partitionBy("file_name").orderBy("fetched_at")
        fresh = batch.join(known, "file_name", "left_anti").withColumn("_n", F.row_number().over(first))
        fresh = fresh.filter(F.col("_n") == 1).drop("_n")
        staging = f"{paths.staging}/{batch_id}-{uuid.uuid4().hex}"
        batch_paths = ingest.LakePaths(paths.lake, paths.quarantine, paths.errors, staging, paths.ledger)
        ingest.load_archives(spark, fresh, batch_paths)

    return _run(stream.writeStream.foreachBatch(load), checkpoint, available_now)
