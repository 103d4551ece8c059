"""Keyed tables: rows are replaced by key, and a key may end up without rows.

Every write is a load. Its rows lie in a partition of their own, and a small table beside the rows names the
load that each key now has. Readers join the two, so a key that was written again without rows has none, rows
of a write that stopped half-way are never seen, and nothing needs to be deleted. Rows of superseded
loads stay on disk until an operator removes their partitions.

One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerange.operators.joins import broadcast_if_small
from homerange.sinks.tables import cluster_layout, read_table_or_empty


def loads_path(path: str) -> str:
    """Where the loads of the table at ``path`` are listed."""
    return f"{path.rstrip('/')}_loads"


def read_loads(spark: SparkSession, path: str, key: T.StructType) -> DataFrame:
    """All loads of each key: the key columns, ``load``, ``number`` (ascending) and ``source``."""
    schema = T.StructType(
        [*key.fields, T.StructField("load", T.StringType()), T.StructField("number", T.LongType()), T.StructField("source", T.LongType())]
    )
    return read_table_or_empty(spark, loads_path(path), schema)


def last_load(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Number of the table's latest load (0 before the first) and the latest source number that it covers."""
    latest = read_loads(spark, path, T.StructType()).agg(F.max("number"), F.max("source")).first()
    return latest[0] or 0, latest[1]


def replace_keys(
    rows: DataFrame,
    keys: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    source: int | None = None,
) -> None:
    """Make ``rows`` the only rows that the table at ``path`` has for ``keys``; other keys keep theirs.

    ``keys`` has the table's key columns, the same ones in every write; ``rows`` must hold no other keys. Rows
    are partitioned by load and by ``partition_by``. The list of loads is written last, as one file, so readers see
    all of a write or nothing. ``source`` notes how far the tables that the rows come from had been read.
    """
    number, load = last_load(rows.sparkSession, path)[0] + 1, uuid.uuid4().hex
    data = cluster_layout(rows, partition_by, cluster_by) if cluster_by else rows
    data.write.partitionBy(*partition_by).parquet(f"{path}/load={load}")
    listed = keys.distinct().withColumns(
        {"load": F.lit(load), "number": F.lit(number).cast("long"), "source": F.lit(source).cast("long")}
    )
    listed.coalesce(1).write.mode("append").parquet(loads_path(path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all loads, superseded ones included, with their ``load``."""
    return read_table_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("load", T.StringType())]))


def read_current(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The rows of each key's latest load, with the columns of ``schema``."""
    loads = read_loads(spark, path, T.StructType([schema[name] for name in key]))
    current = loads.groupBy(*key).agg(F.max_by("load", "number").alias("load"))
    stored = read_stored(spark, path, schema)
    return stored.join(broadcast_if_small(current), [*key, "load"], "left_semi").select(*schema.fieldNames())
