"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = (
    "movement_lake",
    "country_codes",
    "band_distances",
    "health_indicators",
    "listing_pages",
    "zip_archives",
    "ingest_ledger",
    "region_population",
)


def data_root(scale: str) -> str:
    return f"{DATA_DIR.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("homerange-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')"
        )
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_for(data_root("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_root("odd"))


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple(
        (v is None, str(type(v)), round(v, 5) if isinstance(v, float) else (v if v is not None else 0)) for v in row
    )


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=rel)
    return a == b


def assert_same_rows(got, expected, rel=1e-9):
    """Two row lists are equal as multisets, floats compared with a relative tolerance."""
    assert len(got) == len(expected), (len(got), len(expected))
    got, expected = normalized(got), normalized(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    """The DataFrame holds exactly the rows of the SQL, as a multiset, columns by name."""
    got_cols = df.columns
    expected = con.execute(f"SELECT {', '.join(got_cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, rel)


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain('formatted')`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
