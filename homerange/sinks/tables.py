"""Writers for the lake, the ledger and the reporting tables.

One writer covers the reporting table's needs: create-or-append, one
partition per day, rows ordered by country inside every file, and
replacement of chosen partitions only. Format and options pass through,
so a warehouse connector can be used in place of Parquet files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _save(writer, target: str, as_table: bool) -> None:
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def cluster_layout(df: DataFrame, by: Sequence[str] = ("ds",), cluster_by: Sequence[str] = ("country",)) -> DataFrame:
    """Range-partition rows on (partition columns, clustering columns) and sort each task.

    Range bounds come from a sample, so a large day is split over several
    tasks by country, then by region, then by a per-row id, so that even
    identical rows making up a large share of a day are spread over tasks.
    Every file a task writes is ordered by the clustering columns. The
    writer's own ordering requirement on the partition columns is already
    met, so Spark adds no sort that could undo the order.
    """
    keys = [*by, *cluster_by]
    extra = [c for c in ("gadm_id",) if c in df.columns and c not in keys]
    spread = df.withColumn("_row", F.monotonically_increasing_id())
    laid_out = spread.repartitionByRange(*keys, *extra, "_row").sortWithinPartitions(*keys, *extra, "_row")
    return laid_out.drop("_row")


def append_table(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    as_table: bool = False,
) -> None:
    """Append ``df`` to ``target``, creating it on first use; rows are never deduplicated.

    ``target`` is a path, or a catalog table name with ``as_table=True``.
    With ``partition_by`` the table gets one directory per value; with
    ``cluster_by`` every file is sorted by those columns.
    """
    data = cluster_layout(df, partition_by, cluster_by) if cluster_by else df
    writer = data.write.format(format).options(**(options or {})).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, target, as_table)


def write_partitioned(df: DataFrame, target: str, by: str = "ds", format: str = "parquet", **kwargs) -> None:
    """Append ``df`` as one partition per value of ``by``, so filters on it prune partitions."""
    append_table(df, target, format=format, partition_by=(by,), **kwargs)


def write_clustered(
    df: DataFrame, target: str, by: str = "ds", cluster_by: str = "country", format: str = "parquet", **kwargs
) -> None:
    """Append ``df`` partitioned by ``by`` with each file ordered by ``cluster_by``."""
    append_table(df, target, format=format, partition_by=(by,), cluster_by=(cluster_by,), **kwargs)


def replace_partitions(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Overwrite exactly the partitions present in ``df``; every other partition stays untouched."""
    data = cluster_layout(df, partition_by, cluster_by) if cluster_by else df
    writer = (
        data.write.format(format)
        .options(**(options or {}))
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.save(target)


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_ledger(names: DataFrame, ledger_path: str) -> None:
    """Record archive names as ingested, stamped with the current time."""
    names.select("file_name", F.current_timestamp().alias("ingested_at")).write.mode("append").parquet(ledger_path)
