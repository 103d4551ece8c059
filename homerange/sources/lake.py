"""The movement lake: release CSVs converted to Parquet, one object per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the lake as converted from release CSVs: every value kept as
# text except the fraction, plus the release CSV each row came from.
LAKE_SCHEMA = T.StructType(
    [
        T.StructField("gadm_id", T.StringType()),
        T.StructField("gadm_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("polygon_level", T.StringType()),
        T.StructField("home_to_ping_distance_category", T.StringType()),
        T.StructField("distance_category_ping_fraction", T.DoubleType()),
        T.StructField("ds", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)
LAKE_COLUMNS = tuple(f.name for f in LAKE_SCHEMA.fields)


def scan_lake(spark: SparkSession, path: str | list[str], merge_schema: bool = False) -> DataFrame:
    """Read every lake file as one table, uniting columns by name.

    By default the lake's declared schema is given to the reader: Parquet
    binds columns by name, a column missing from a file reads as null
    there, and no job is needed to discover the schema, however many
    files the lake holds. With ``merge_schema=True`` the file footers are
    read and merged instead (useful to inspect an unfamiliar lake); a type
    conflict between files, such as BIGINT against DOUBLE, fails either way
    rather than being coerced. Columns come back in the lake's order;
    nothing is filtered, typed or deduplicated.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not merge_schema:
        return spark.read.schema(LAKE_SCHEMA).parquet(*paths).select(*LAKE_COLUMNS)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    present = set(df.columns)
    return df.select(
        *[
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in LAKE_SCHEMA.fields
        ]
    )
