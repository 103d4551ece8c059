"""Keeping the reporting tables current: the flagship table and the country reports.

The flagship table is partitioned by day and clustered by country. A
monthly load appends; a new release replaces only the days it touches,
recomputed from the whole lake (a day can span several release files,
so a day is never rebuilt from one file alone). The keyed fact table
merges releases so the latest release wins per region, day and band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homerange.functions.columns import month_start, release_date, strict_date
from homerange.operators import reports, transform
from homerange.operators.transform import BAND, FACT_COLUMNS, FRACTION
from homerange.sinks.loads import read_current, replace_keys
from homerange.sinks.tables import append_table, read_table_or_empty, replace_partitions
from homerange.sources.tables import schema_of

FLAGSHIP_COLUMNS = (*FACT_COLUMNS, "country_name", "alpha_2_code", "alpha_3_code")
MERGE_KEY = ("gadm_id", "ds", BAND)
#: Parts by region in which a day is merged.
DAY_PARTS = 64
LONG_DISTANCE_SCHEMA = schema_of(
    gadm_id="string", gadm_name="string", country="string", polygon_level="integer", **{BAND: "string", FRACTION: "double"},
    ds="date", country_name="string", alpha_2_code="string", alpha_3_code="string",
)


def load_long_distance(
    movement: DataFrame,
    codes: DataFrame,
    target: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    as_table: bool = False,
) -> None:
    """Monthly transform job: append the flagship result to the reporting table.

    The table is created on first use, partitioned by ``ds`` and ordered by
    ``country`` inside every file. Like any append it does not deduplicate:
    loading the same lake twice stores every row twice. Use
    :func:`replace_days` to refresh days without duplicates.
    """
    result = transform.long_distance(movement, codes)
    append_table(result, target, format, options, partition_by=("ds",), cluster_by=("country",), as_table=as_table)


def touched_days(rows: DataFrame) -> list:
    """The valid days present in a set of lake rows.

    A release covers a bounded span of calendar days, so the list reaching
    the Spark driver is small whatever the number of rows.
    """
    texts = rows.select("ds").distinct()  # few, so that parsing them costs nothing
    days = texts.select(strict_date("ds").alias("d")).filter(F.col("d").isNotNull()).distinct()
    return sorted(r.d for r in days.collect())


def rebuild_days(movement: DataFrame, codes: DataFrame, days: list, target: str, source: int | None = None) -> None:
    """Recompute the flagship result for some days and replace what the table at ``target`` has for them.

    The table is a keyed one, partitioned by day and sorted by country. A day without rows has none afterwards. The day
    texts filter the lake scan directly, so Parquet statistics skip row groups of other days.
    """
    if not days:
        return
    result = transform.long_distance(movement.filter(F.col("ds").isin([day.isoformat() for day in days])), codes)
    keys = movement.sparkSession.createDataFrame([(day,) for day in days], "ds date")
    replace_keys(result, keys, target, ("ds",), ("country",), source)


def replace_days(movement: DataFrame, codes: DataFrame, new_rows: DataFrame, target: str) -> list:
    """Rebuild the days that ``new_rows`` touch from all of ``movement``; returns these days. Read it with :func:`read_days`."""
    days = touched_days(new_rows)
    rebuild_days(movement, codes, days, target)
    return days


def read_days(spark: SparkSession, target: str) -> DataFrame:
    """The long-distance table that :func:`rebuild_days` keeps."""
    return read_current(spark, target, LONG_DISTANCE_SCHEMA, ("ds",))


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest release's row for each region, day and band.

    Rows are shuffled before they are compared: hardly any two share a key, so comparing them earlier would
    only sort the whole input once more. The result is in the order of the days.
    """
    part = F.pmod(F.xxhash64("gadm_id"), F.lit(DAY_PARTS)).alias("_part")
    dealt = rows.select("*", part).repartition("ds", "_part")
    others = [c for c in rows.columns if c not in MERGE_KEY and c != "file_name"]
    ranked = F.struct(release_date("file_name").alias("r"), "file_name", *others)
    merged = dealt.groupBy("ds", "gadm_id", BAND, "_part").agg(F.max(ranked).alias("w"))
    return merged.select(*MERGE_KEY, *[F.col(f"w.{c}").alias(c) for c in ("file_name", *others)])


def upsert_latest_release(spark: SparkSession, incoming: DataFrame, target: str, staging: str) -> None:
    """Merge conformed lake rows into a table keyed by region, day and band.

    Per key the row of the latest release wins (ties broken by file name,
    then by the remaining values, so the choice does not depend on arrival
    order); exact repeats collapse. Only the day partitions present in
    ``incoming`` are read, merged and written; all other days stay
    untouched. Where these days have rows already, the merged ones are
    first staged in ``staging`` (a new folder per run), so that a write
    that stops half-way loses nothing. Merging the same rows again changes
    nothing.
    """
    schema = incoming.select(*FACT_COLUMNS, "file_name").schema
    days = touched_days(incoming.select(F.col("ds").cast("string").alias("ds")))
    if not days:
        return
    existing = read_table_or_empty(spark, target, schema).filter(F.col("ds").isin(days))
    both = existing.select(*schema.fieldNames()).unionByName(incoming.select(*schema.fieldNames()))
    merged = latest_rows(both).select(*schema.fieldNames())
    if not existing.isEmpty():
        # Small files of one day each are read in small tasks.
        merged.write.mode("errorifexists").partitionBy("ds").parquet(staging)
        merged = spark.read.schema(schema).parquet(staging)
    replace_partitions(merged, target, ("ds",))


def month_end_reports(long_distance: DataFrame, daily_target: str, monthly_target: str) -> None:
    """Refresh the daily and monthly country report tables for the months in the input.

    Both tables are partitioned by month; each run replaces exactly the
    months it covers, so running it twice leaves the same tables.
    """
    daily = reports.country_daily(long_distance).withColumn("month", month_start("ds"))
    replace_partitions(daily, daily_target, ("month",))
    replace_partitions(reports.country_monthly(long_distance), monthly_target, ("month",))


def read_by_name(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a partitioned table back with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)
