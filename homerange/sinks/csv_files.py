"""CSV files that give every value back unchanged.

Texts are quoted where they need it, so commas, quotes, line breaks and outer spaces survive. An empty field is
null; empty text is written as two quotes. Numbers have all their digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What the reader takes an empty field for before it makes it null: code points that Unicode keeps out of texts.
ABSENT = "\ufffe\uffff"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as UTF-8 CSV files, each with a header line, to the new folder ``path``."""
    rows.write.options(**DIALECT, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_csv`; the header must have the columns of ``schema``."""
    options = {**DIALECT, "nullValue": ABSENT, "emptyValue": "", "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    return spark.read.options(**options).schema(schema).csv(path)
