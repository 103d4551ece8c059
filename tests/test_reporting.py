from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from homerange.functions.columns import release_date
from homerange.operators import reports, transform
from homerange.plans import reporting
from homerange.sinks import tables
from homerange.sources.country_codes import scan_country_codes
from homerange.sources.lake import scan_lake
from homerange.sources.tables import read_table, table_path
from conftest import assert_matches_sql, assert_same_rows, data_root, plan_text

COLUMNS = reporting.FLAGSHIP_COLUMNS


def _inputs(spark, scale="sf0.01"):
    root = data_root(scale)
    return scan_lake(spark, table_path(root, "movement_lake")), read_table(spark, root, "country_codes")


def _fresh(scratch_dir, name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir=scratch_dir), name)


def test_clustered_files_are_sorted_and_days_prune(spark, scratch_dir, duck_small):
    lake, codes = _inputs(spark)
    target = _fresh(scratch_dir, "clustered")
    tables.write_clustered(transform.long_distance(lake, codes), target)
    files = glob.glob(f"{target}/ds=*/*.parquet")
    assert files
    for path in files:
        countries = pq.read_table(path, columns=["country"]).column("country").to_pylist()
        assert countries == sorted(countries), path
    back = reporting.read_by_name(spark, target, COLUMNS)
    assert_matches_sql(back, duck_small, transform.LONG_DISTANCE_SQL)
    one_day = back.filter(F.col("ds") == F.lit("2024-02-01").cast("date"))
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(ds" in plan and "2024-02-01" in plan
    assert one_day.count() == back.filter(F.col("ds").cast("string") == "2024-02-01").count() > 0


def test_append_twice_doubles(spark, scratch_dir):
    lake, codes = _inputs(spark, "sf0.001")
    target = _fresh(scratch_dir, "appended")
    reporting.load_long_distance(lake, codes, target)
    reporting.load_long_distance(lake, codes, target)
    once = transform.long_distance(lake, codes).collect()
    twice = reporting.read_by_name(spark, target, COLUMNS).collect()
    assert_same_rows([tuple(r) for r in twice], [tuple(r) for r in once] * 2)


def test_replace_days_equals_full_build(spark, scratch_dir):
    lake, codes = _inputs(spark)
    files = [r.file_name for r in lake.select("file_name").distinct().orderBy(release_date("file_name")).collect()]
    target = _fresh(scratch_dir, "replaced")
    for name in files:
        seen = lake.filter(F.col("file_name").isin(files[: files.index(name) + 1]))
        reporting.replace_days(seen, codes, lake.filter(F.col("file_name") == name), target)
    got = reporting.read_days(spark, target).select(*COLUMNS).collect()
    expected = transform.long_distance(lake, codes).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    # A day whose rows are all gone from the lake leaves the table.
    day = got[0].ds
    reporting.replace_days(lake.filter(F.col("ds") != day.isoformat()), codes, lake.filter(F.col("ds") == day.isoformat()), target)
    left = reporting.read_days(spark, target)
    assert left.filter(F.col("ds") == day).isEmpty() and left.count() == sum(r.ds != day for r in got)


def test_upsert_laws(spark, scratch_dir):
    lake, _ = _inputs(spark, "sf0.001")
    conformed = transform.conform_schema(lake)
    files = [r.file_name for r in lake.select("file_name").distinct().orderBy(release_date("file_name")).collect()]
    one_shot, stepwise = _fresh(scratch_dir, "one"), _fresh(scratch_dir, "steps")
    reporting.upsert_latest_release(spark, conformed, one_shot, one_shot + "-s")
    for i, name in enumerate(files):
        part = conformed.filter(F.col("file_name") == name)
        reporting.upsert_latest_release(spark, part, stepwise, f"{stepwise}-s{i}")
    cols = (*transform.FACT_COLUMNS, "file_name")
    a = [tuple(r) for r in reporting.read_by_name(spark, one_shot, cols).collect()]
    b = [tuple(r) for r in reporting.read_by_name(spark, stepwise, cols).collect()]
    assert_same_rows(a, b)
    reporting.upsert_latest_release(spark, conformed, one_shot, one_shot + "-again")
    assert_same_rows([tuple(r) for r in reporting.read_by_name(spark, one_shot, cols).collect()], a)
    keys = conformed.select("gadm_id", "ds", transform.BAND).distinct().count()
    assert len(a) == keys
    latest = conformed.groupBy("gadm_id", "ds", transform.BAND).agg(F.max(release_date("file_name")).alias("r"))
    chosen = spark.createDataFrame(a, reporting.read_by_name(spark, one_shot, cols).schema)
    wrong = chosen.withColumn("r", release_date("file_name")).join(latest, ["gadm_id", "ds", transform.BAND, "r"], "left_anti")
    assert wrong.count() == 0


def test_month_end_reports_rerun(spark, scratch_dir, duck_small):
    lake, codes = _inputs(spark)
    base = tempfile.mkdtemp(prefix="month-end-", dir=scratch_dir)
    result = transform.long_distance(lake, codes)
    for _ in range(2):
        reporting.month_end_reports(result, f"{base}/daily", f"{base}/monthly")
    monthly = reporting.read_by_name(spark, f"{base}/monthly", ("country", "country_name", "month", "days", "regions", "mean_fraction"))
    assert_matches_sql(monthly, duck_small, reports.COUNTRY_MONTHLY_SQL)
    daily = spark.read.parquet(f"{base}/daily").drop("month")
    assert_matches_sql(daily, duck_small, reports.COUNTRY_DAILY_SQL)


def test_scan_country_codes_hazards(spark, scratch_dir):
    path = _fresh(scratch_dir, "codes.csv")
    # Made-up dimension rows covering quoting, non-ASCII names and the code NA.
    text = (
        "country_name,alpha_2_code,alpha_3_code\n"
        '"Korea, Republic of",KR,KOR\n'
        "Côte d'Ivoire,CI,CIV\n"
        '"Say ""hi"" land",SH,SHL\n'
        "Namibia,NA,NAM"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    got = sorted(tuple(r) for r in scan_country_codes(spark, path).collect())
    assert got == sorted(
        [("Korea, Republic of", "KR", "KOR"), ("Côte d'Ivoire", "CI", "CIV"), ('Say "hi" land', "SH", "SHL"),
         ("Namibia", "NA", "NAM")]
    )


def test_append_to_catalog_table_creates_then_appends(spark):
    lake, codes = _inputs(spark, "sf0.001")
    result = transform.long_distance(lake, codes)
    name = f"long_distance_{os.getpid()}"
    tables.append_table(result, name, partition_by=("ds",), cluster_by=("country",), as_table=True)
    tables.append_table(result, name, partition_by=("ds",), cluster_by=("country",), as_table=True)
    assert spark.table(name).count() == 2 * result.count()
    assert sorted(spark.table(name).columns) == sorted(COLUMNS)


def test_identical_rows_of_one_day_spread_over_files(spark, scratch_dir):
    # Made-up rows: one day where a single repeated row dominates, plus a few other countries.
    row = ("g1", "n", "BBB", 2, "100+", 0.5, "2024-01-05", "B", "BB", "BBB")
    rows = [row] * 4000 + [("g2", "n", c, 2, "100+", 0.25, "2024-01-05", c, c[:2], c) for c in ("AAA", "CCC")] * 50
    df = spark.createDataFrame(
        rows,
        "gadm_id string, gadm_name string, country string, polygon_level int, home_to_ping_distance_category string, "
        "distance_category_ping_fraction double, ds string, country_name string, alpha_2_code string, alpha_3_code string",
    ).withColumn("ds", F.col("ds").cast("date")).repartition(8)
    target = _fresh(scratch_dir, "spread")
    # At this tiny size adaptive execution would merge the ranges back into one task; at real
    # volumes the partitions are large enough to stay apart.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        tables.write_clustered(df, target)
    finally:
        spark.conf.set(key, before)
    files = glob.glob(f"{target}/ds=2024-01-05/*.parquet")
    total, holding_copies = 0, 0
    for path in files:
        countries = pq.read_table(path, columns=["country"]).column("country").to_pylist()
        assert countries == sorted(countries)
        total += len(countries)
        holding_copies += "BBB" in countries
    assert total == len(rows)
    assert holding_copies > 1
