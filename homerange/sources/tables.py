"""Reading the named tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files). Jobs take the folder as an
argument and read only the columns and rows they need; Catalyst pushes
the projections and filters down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def schema_of(**kinds: str) -> T.StructType:
    """A schema from column names and types, such as ``ds="date"``; no session is needed."""
    schema = T.StructType()
    for name, kind in kinds.items():
        schema = schema.add(name, kind)
    return schema
