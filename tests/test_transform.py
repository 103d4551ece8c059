from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from homerange.functions.columns import release_date
from homerange.operators import transform
from homerange.plans import jobs
from conftest import assert_matches_sql, data_root, plan_text


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.long_distance, transform.LONG_DISTANCE_SQL),
        (jobs.cast_polygon_level, transform.CAST_POLYGON_LEVEL_SQL),
        (jobs.filter_band, transform.FILTER_BAND_SQL),
        (jobs.drop_noise, transform.DROP_NOISE_SQL),
        (jobs.join_countries, transform.JOIN_COUNTRIES_SQL),
        (jobs.conform_schema, transform.CONFORMED_LAKE_SQL),
        (jobs.quarantine_rejects, transform.REJECTED_LAKE_SQL),
        (jobs.scan_lake_job, "SELECT * FROM movement_lake"),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transform_jobs_match_sql(spark, duck_small, duck_odd, job, sql, scale):
    con = duck_small if scale == "sf0.01" else duck_odd
    assert_matches_sql(job(spark, data_root(scale)), con, sql)


def test_accepted_plus_rejected_is_input(spark):
    lake = jobs.scan_lake_job(spark, data_root("odd"))
    accepted = transform.conform_schema(lake).count()
    rejected = transform.quarantine_rejects(lake).count()
    assert accepted + rejected == lake.count()


def _facts(spark):
    # Hand-made edge rows: exact band, strict positivity, NaN, case and
    # duplicate dimension keys.
    base = dict(gadm_name="n", polygon_level="2", ds="2024-01-05")
    rows = [
        ("e1", "AAA", "100+", 0.25),
        ("e1", "AAA", "100+", 0.25),
        ("e2", "AAA", "100+", 0.0),
        ("e3", "AAA", "100+", -0.01),
        ("e4", "AAA", "100+", 1e-12),
        ("e5", "AAA", "100+", 1.02),
        ("e6", "AAA", "100+", None),
        ("e7", "AAA", "100+", float("nan")),
        ("e8", "AAA", "[10, 100)", 0.5),
        ("e9", "AAA", "100+ ", 0.5),
        ("e10", None, "100+", 0.5),
        ("e11", "ZZZ", "100+", 0.5),
        ("e12", "aaa", "100+", 0.5),
        ("e13", "DUP", "100+", 0.5),
    ]
    return spark.createDataFrame(
        [
            Row(
                gadm_id=g,
                gadm_name=base["gadm_name"],
                country=c,
                polygon_level=base["polygon_level"],
                home_to_ping_distance_category=b,
                distance_category_ping_fraction=f,
                ds=base["ds"],
                file_name="movement-distribution-2024-01-08-000.csv",
            )
            for g, c, b, f in rows
        ],
        "gadm_id string, gadm_name string, country string, polygon_level string, "
        "home_to_ping_distance_category string, distance_category_ping_fraction double, "
        "ds string, file_name string",
    )


def test_long_distance_edge_rows(spark):
    codes = spark.createDataFrame(
        [("A", "AA", "AAA"), ("D1", "D1", "DUP"), ("D2", "D2", "DUP")],
        "country_name string, alpha_2_code string, alpha_3_code string",
    )
    out = transform.long_distance(_facts(spark), codes)
    got = sorted(r.gadm_id for r in out.collect())
    assert got == ["e1", "e1", "e13", "e13", "e4", "e5"]
    assert out.columns[-3:] == ["country_name", "alpha_2_code", "alpha_3_code"]
    assert "file_name" not in out.columns


def test_polygon_level_and_day_typing(spark):
    df = spark.createDataFrame(
        [("2",), ("2.0",), ("2.9",), (" 2",), ("x",), ("NaN",), ("1e12",), ("",), (None,), ("-1.5",), ("2d",)],
        "t string",
    )
    from homerange.functions.columns import polygon_level_int, strict_date

    got = [r[0] for r in df.select(polygon_level_int("t")).collect()]
    assert got == [2, 2, 2, 2, None, None, None, None, None, -1, None]
    days = spark.createDataFrame(
        [("2024-02-29",), ("2024-02-30",), ("2024-13-01",), ("2024/03/05",), ("",), (None,), ("2024-1-05",), ("2024",)],
        "t string",
    )
    got = [r[0] for r in days.select(strict_date("t")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29"] + [None] * 7


def test_long_distance_plan_pushes_filters_and_broadcasts(spark):
    plan = plan_text(jobs.long_distance(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EqualTo(home_to_ping_distance_category,100+)" in plan
    assert "GreaterThan(distance_category_ping_fraction,0.0)" in plan


def test_scan_lake_unites_columns_by_name(spark, scratch_dir):
    import os
    import tempfile

    from homerange.sources.lake import scan_lake

    base = tempfile.mkdtemp(prefix="lake-", dir=scratch_dir)
    spark.createDataFrame(
        [("g1", "n1", "AAA", "2", "100+", 0.5, "2024-01-01", "f1.csv")],
        "gadm_id string, gadm_name string, country string, polygon_level string, "
        "home_to_ping_distance_category string, distance_category_ping_fraction double, ds string, file_name string",
    ).write.parquet(os.path.join(base, "a"))
    spark.createDataFrame(
        [("2024-01-02", 0.25, "g2", "f2.csv", "0", "1")],
        "ds string, distance_category_ping_fraction double, gadm_id string, file_name string, "
        "home_to_ping_distance_category string, polygon_level string",
    ).write.parquet(os.path.join(base, "b"))
    for merge in (False, True):
        rows = sorted(tuple(r) for r in scan_lake(spark, [os.path.join(base, "a"), os.path.join(base, "b")], merge).collect())
        assert rows == [
            ("g1", "n1", "AAA", "2", "100+", 0.5, "2024-01-01", "f1.csv"),
            ("g2", None, None, "1", "0", 0.25, "2024-01-02", "f2.csv"),
        ]


def test_scan_lake_rejects_conflicting_types(spark, scratch_dir):
    import os
    import tempfile

    from homerange.sources.lake import scan_lake

    base = tempfile.mkdtemp(prefix="lake-types-", dir=scratch_dir)
    spark.createDataFrame([("g1", 2)], "gadm_id string, polygon_level bigint").write.parquet(os.path.join(base, "a"))
    spark.createDataFrame([("g2", 2.5)], "gadm_id string, polygon_level double").write.parquet(os.path.join(base, "b"))
    paths = [os.path.join(base, "a"), os.path.join(base, "b")]
    for merge in (True, False):
        with pytest.raises(Exception):
            scan_lake(spark, paths, merge).collect()


def test_command_line_runs_a_job(spark, scratch_dir):
    import os
    import tempfile

    from homerange.__main__ import available_jobs, main

    assert {"long_distance", "country_daily", "region_clusters"} <= set(available_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch_dir), "country_daily")
    main(["country_daily", data_root("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.country_daily(spark, data_root("sf0.001")).count()
    with pytest.raises(Exception):
        main(["country_daily", data_root("sf0.001"), out])


def test_release_date_and_last_segment(spark):
    from homerange.functions.columns import file_last_segment, release_date

    names = spark.createDataFrame(
        [("movement-distribution-2024-01-08-000.csv",), ("x-2024-02-30-1.csv",), ("no-date.csv",), (None,),
         ("a/b/c-2024-03-04.zip",)],
        "n string",
    )
    got = [(str(r.d) if r.d else None, r.s) for r in names.select(release_date("n").alias("d"), file_last_segment("n").alias("s")).collect()]
    assert got == [
        ("2024-01-08", "movement-distribution-2024-01-08-000.csv"),
        (None, "x-2024-02-30-1.csv"),
        (None, "no-date.csv"),
        (None, None),
        ("2024-03-04", "c-2024-03-04.zip"),
    ]


def test_a_day_or_number_with_a_line_break_is_not_valid(spark):
    from homerange.functions.columns import polygon_level_int, strict_date

    row = spark.range(1).select(strict_date(F.lit("2024-01-05\n")).alias("day"), strict_date(F.lit("2024-01-05")).alias("good"))
    assert row.first().day is None and row.first().good is not None
    assert spark.range(1).select(polygon_level_int(F.lit("2\n")).alias("x")).first().x is None


def test_release_date_is_found_with_one_pattern(spark):
    names = {
        "movement-distribution-2024-01-08-000.csv": "2024-01-08", "2024-01-08-to-2024-02-05.csv": "2024-01-08",
        "release-2024-02-30.csv": None, "2024-02-30-2024-03-01.csv": None, "12024-01-081.csv": "2024-01-08", "0000-00-00": None,
        "release-2024-1-8.csv": None, "٢٠٢٤-٠١-٠٨.csv": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(name,) for name in names], "file_name string").select("file_name", release_date("file_name").alias("day"))
    assert {r.file_name: r.day and str(r.day) for r in rows.collect()} == names
    plan = plan_text(rows).lower()
    assert "regexp_extract" in plan and "rlike" not in plan
