"""The country dimension as a CSV file with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTRY_CODE_COLUMNS = ("country_name", "alpha_2_code", "alpha_3_code")
COUNTRY_CODES_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in COUNTRY_CODE_COLUMNS]
)


def scan_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the country dimension from CSV, every value as text.

    The header is read and checked against the expected names
    (``enforceSchema=False`` turns a mismatch into an error instead of a
    silent positional binding). Doubled quotes inside quoted fields are
    unescaped. Only an empty field is null, so the code ``NA`` stays text.
    Columns are returned by name in the dimension's order.
    """
    df = (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .schema(COUNTRY_CODES_SCHEMA)
        .csv(path)
    )
    return df.select(*COUNTRY_CODE_COLUMNS)
