"""Ingest: listing pages and fetched archives to a typed, keyed Parquet lake.

The lake is partitioned by (archive, member): one stored part per CSV
member of a release archive. It is a keyed table, so loading a member
again replaces its rows, even by none, and no other member is touched.
A run parses each archive once into a
staging table, then writes accepted rows to the lake, rejected records
(with the first failing column) to the quarantine and unreadable
archives or members to the error table; names go to the ledger last,
after their rows are stored, so a stop at any point is repaired by a
rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerange.functions.columns import NUMBER_PATTERN
from homerange.operators.links import RELEASE_HOST, build_manifest, new_files, skip_leading_links
from homerange.operators.transform import BAND, FRACTION, typed_with_reason
from homerange.sinks.loads import read_current, read_loads, replace_keys
from homerange.sinks.tables import append_ledger
from homerange.sources.archives import archive_records
from homerange.sources.listing import DOWNLOAD_CLASS, extract_links

LAKE_KEY = ("archive", "member")
LAKE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("gadm_id", T.StringType()),
        T.StructField("gadm_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("polygon_level", T.IntegerType()),
        T.StructField(BAND, T.StringType()),
        T.StructField(FRACTION, T.DoubleType()),
        T.StructField("ds", T.DateType()),
    ]
)
LAKE_RECORD_COLUMNS = tuple(LAKE_RECORD_SCHEMA.fieldNames())
KEY_SCHEMA = T.StructType([LAKE_RECORD_SCHEMA[name] for name in LAKE_KEY])
REJECT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (*LAKE_RECORD_COLUMNS, "reject_reason")]
)
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class LakePaths:
    """Where an ingest run keeps its tables; ``staging`` must be new for every run."""

    lake: str
    quarantine: str
    errors: str
    staging: str
    ledger: str | None = None


def type_records(records: DataFrame) -> DataFrame:
    """Type parsed text records and name the first failing column of each.

    The fraction is read as a double; polygon level and day follow the lake
    rules. The original texts stay available for the quarantine.
    """
    texts = records.withColumnRenamed("file_name", "archive").withColumn("fraction_text", F.col(FRACTION))
    text = F.trim(FRACTION)
    number = F.when(text.rlike(NUMBER_PATTERN) | (F.lower(text) == "nan"), text.try_cast("double"))
    return typed_with_reason(texts.withColumn(FRACTION, number))


def accepted_records(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reject_reason").isNull()).select(*LAKE_RECORD_COLUMNS)


def rejected_records(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reject_reason").isNotNull()).select(
        "archive",
        "member",
        "gadm_id",
        "gadm_name",
        "country",
        F.col("polygon_level_text").alias("polygon_level"),
        BAND,
        F.col("fraction_text").alias(FRACTION),
        F.col("ds_text").alias("ds"),
        "reject_reason",
    )


def typed_archive_rows(archives: DataFrame) -> DataFrame:
    """Accepted typed rows of every CSV member of the latest fetch of each archive (no writes)."""
    parsed = archive_records(archives).filter(F.col("error").isNull()).drop("error")
    return accepted_records(type_records(parsed))


def write_lake(rows: DataFrame, lake_path: str, members: DataFrame | None = None) -> None:
    """Store typed rows keyed by (archive, member), replacing those of ``members`` and no others.

    ``members`` may name members without rows, which then have none in the lake. By default the members
    are those present in ``rows``.
    """
    members = rows if members is None else members
    replace_keys(rows.select(*LAKE_RECORD_COLUMNS), members.select(*LAKE_KEY), lake_path, LAKE_KEY)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The typed lake with its columns in record order (empty before the first write)."""
    return read_current(spark, lake_path, LAKE_RECORD_SCHEMA, LAKE_KEY)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records of the latest load of each member, with their texts and the first failing column."""
    return read_current(spark, path, REJECT_SCHEMA, LAKE_KEY)


def read_errors(spark: SparkSession, path: str) -> DataFrame:
    """Archives that could not be read when they were last loaded, with the reason."""
    return read_current(spark, path, ERROR_SCHEMA, ("archive",))


def _members_of(spark: SparkSession, path: str, staged: DataFrame) -> DataFrame:
    """Members of the staged archives: those staged now and those that the table at ``path`` has had."""
    archives = staged.select("archive").distinct()
    earlier = read_loads(spark, path, KEY_SCHEMA).select(*LAKE_KEY).join(archives, "archive", "left_semi")
    return staged.filter(F.col("member").isNotNull()).select(*LAKE_KEY).union(earlier).distinct()


def load_archives(spark: SparkSession, archives: DataFrame, paths: LakePaths) -> DataFrame:
    """Parse, type and store archives; return the accepted rows this run stored.

    The parse runs once: its output is written to ``paths.staging`` and the
    three writes read from there. Archives that parsed without any error
    are appended to the ledger (when one is given) only after the lake
    write has committed, so a failed or unreadable archive is retried by
    the next run instead of being skipped for good. Whatever an earlier
    load of these archives left in the lake, the quarantine or the error
    table, and this one does not find again, is gone afterwards; only an
    archive that cannot be read now keeps the rows it had.
    """
    archive_records(archives).write.mode("errorifexists").parquet(paths.staging)
    staged = spark.read.parquet(paths.staging)

    typed = type_records(staged.filter(F.col("error").isNull()).drop("error"))
    named = archives.select(F.col("file_name").alias("archive")).distinct()
    found = staged.groupBy(F.col("file_name").alias("archive"), "member").agg(F.count("error").alias("errors"))
    handled = named.join(found, "archive", "left").filter(F.coalesce("errors", F.lit(0)) == 0)
    write_lake(accepted_records(typed), paths.lake, _members_of(spark, paths.lake, handled))
    replace_keys(rejected_records(typed), _members_of(spark, paths.quarantine, handled), paths.quarantine, LAKE_KEY)
    errors = staged.filter(F.col("error").isNotNull()).select(F.col("file_name").alias("archive"), "member", "error")
    replace_keys(errors.withColumn("seen_at", F.current_timestamp()), named, paths.errors)

    if paths.ledger is not None:
        failed = staged.filter(F.col("error").isNotNull()).select("file_name").distinct()
        done = archives.select("file_name").distinct().join(failed, "file_name", "left_anti")
        append_ledger(done, paths.ledger)

    loaded = staged.select(F.col("file_name").alias("archive")).distinct()
    return read_lake(spark, paths.lake).join(loaded, "archive", "left_semi")


def release_candidates(
    pages: DataFrame,
    ledger: DataFrame,
    css_class: str = DOWNLOAD_CLASS,
    skip: int = 2,
    prefix: str = RELEASE_HOST,
) -> DataFrame:
    """Release files listed on the pages, not yet in the ledger, each once."""
    return new_files(build_manifest(skip_leading_links(extract_links(pages, css_class), skip), prefix), ledger)


def ingest_releases(
    spark: SparkSession,
    pages: DataFrame,
    archives: DataFrame,
    ledger: DataFrame,
    paths: LakePaths,
    css_class: str = DOWNLOAD_CLASS,
    skip: int = 2,
    prefix: str = RELEASE_HOST,
) -> DataFrame:
    """Monthly ingest: new release archives from the listing pages into the lake.

    Candidates are listed names missing from the ledger; their bytes are
    the latest fetch of that name in ``archives`` (a candidate not fetched
    yet gives nothing). Returns the accepted rows stored by this run.
    """
    candidates = release_candidates(pages, ledger, css_class, skip, prefix).select("file_name")
    fetched = archives.join(candidates, "file_name", "left_semi")
    return load_archives(spark, fetched, paths)
