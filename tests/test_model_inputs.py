"""Reports for epidemic models: regression, people's travel, exported series and the forecast's test. All rows are made up."""

from __future__ import annotations

import math
import tempfile
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, data_root
from homerange.operators import forecast, model_series, people, reports
from homerange.operators.drivers import INDICATORS, mobility_drivers
from homerange.plans import jobs
from homerange.sinks.csv_files import read_csv, write_csv

START = date(2024, 1, 1)


def series(spark, rows: list[tuple]):
    """Country, day number, mobility and the three indicators, as the two inputs."""
    daily = [(c, START + timedelta(d), float(y)) for c, d, y, *_ in rows]
    levels = [(c, START + timedelta(d), name, None if v is None else float(v)) for c, d, _, *x in rows for name, v in zip(INDICATORS, x, strict=True)]
    return (
        spark.createDataFrame(daily, "country string, ds date, mean_fraction double"),
        spark.createDataFrame(levels, "country string, ds date, indicator string, mean_value double"),
    )


@pytest.mark.parametrize("shift", [0.0, 40.0])
def test_slopes_and_errors_equal_a_direct_fit(spark, shift):
    random = np.random.default_rng(5)
    rows, left, right = [], [], []
    for k, country in enumerate("ABC"):
        for day in range(25 + k):
            x = random.normal([100, 0.4, 55], [30, 0.1, 12])
            y = k + x @ [0.001, -0.2, 0.004] + random.normal() / 50
            rows.append((country, day, y + (shift if country == "B" else 0), *x))
            left.append([*x, *np.eye(3)[k]])
            right.append(y)
    rows += [("A", 100, 5.0, None, 0.5, 50.0)]  # without cases: left out
    left, right = np.array(left), np.array(right)
    fit, rest, *_ = np.linalg.lstsq(left, right, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(left.T @ left)) * rest[0] / (len(right) - 6))
    got = {r.indicator: r for r in mobility_drivers(*series(spark, rows)).collect()}
    for i, name in enumerate(INDICATORS):
        assert (got[name].days, got[name].countries) == (len(right), 3)
        assert math.isclose(got[name].coefficient, fit[i], rel_tol=1e-7) and math.isclose(got[name].std_error, errors[i], rel_tol=1e-7)


def test_slopes_that_are_not_unique_are_null(spark):
    random = np.random.default_rng(6)
    free = random.normal(size=(12, 3))
    cases = {
        "related": [("A", d, x[0], x[0], x[1], 2 * x[0] - x[1]) for d, x in enumerate(free)],
        "constant in each country": [(c, d, x[0], x[0], x[1], 0.1 * k + 0.1) for k, c in enumerate("AB") for d, x in enumerate(free)],
        "none": [],
        "few": [("A", d, *free[d], d * d) for d in range(3)],
    }
    for name, rows in cases.items():
        got = mobility_drivers(*series(spark, rows)).collect()
        assert [tuple(r) for r in got] == [(i, None, None, len(rows), len({r[0] for r in rows})) for i in INDICATORS], name
    exact = mobility_drivers(*series(spark, [("A", d, *free[d], d * d) for d in range(4)])).collect()
    assert all(r.coefficient is not None and r.std_error is None for r in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, duck_small, duck_odd, scale):
    con = duck_odd if scale == "odd" else duck_small
    assert_matches_sql(jobs.people_travel_daily(spark, data_root(scale)), con, people.PEOPLE_TRAVEL_DAILY_SQL)
    assert_matches_sql(jobs.region_model_series(spark, data_root(scale)), con, model_series.MODEL_SERIES_SQL)


def test_people_count_and_more_people_change_only_the_totals(spark):
    day = "2024-01-05"
    movement = spark.createDataFrame(
        [("r1", "100+", 0.5, day), ("r1", "0", 0.5, day), ("r2", "0", 1.0, day), ("r3", "100+", 1.0, day), ("r4", "0", 1.0, "2024-01-06")],
        "gadm_id string, home_to_ping_distance_category string, distance_category_ping_fraction double, ds string",
    )
    bands = spark.createDataFrame([("0", 0.0), ("100+", 200.0)], "category string, distance_km double")
    regions = spark.createDataFrame([(f"r{i}", "AAA") for i in range(1, 5)], "gadm_id string, country string")
    people_in = lambda k: spark.createDataFrame([("r1", 100 * k), ("r2", 300 * k), ("r3", 0), ("r4", 400 * k)], "gadm_id string, population long")
    run = lambda k: sorted(map(tuple, people.people_travel_daily(movement, bands, regions, people_in(k)).collect()))
    assert run(1) == [("AAA", date(2024, 1, 5), 2, 400, 25.0, 0.125, 50.0, 0.5), ("AAA", date(2024, 1, 6), 1, 400, 0.0, 0.0, 0.0, 0.5)]
    assert run(7) == [(c, d, n, 7 * p, km, share, 7 * t, part) for c, d, n, p, km, share, t, part in run(1)]


def test_csv_files_give_every_value_back(spark, scratch_dir):
    texts = [None, "", " ", "NA", "null", '"', '""', 'a "b", c', "two\nlines", "two\r\nlines", "\r", " out ", "é😀", "\\", '\\"', "a\\", "#x", ",", "\t", "'", "1"]
    numbers = [None, 0.1, 1 / 3, -0.0, 5e-324, 1.7976931348623157e308, 1e16, 123456789.123456789, float("inf"), 0.30000000000000004]
    rows = [(t, numbers[i % len(numbers)], None if i % 3 else 2**62 + i, START if i % 2 else None, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "a string, x double, n long, ds date, z string").repartition(3)
    path = tempfile.mkdtemp(prefix="csv-", dir=scratch_dir) + "/out"
    write_csv(frame, path)
    assert_same_rows([tuple(r) for r in read_csv(spark, path, frame.schema).collect()], rows, rel=0)


def test_later_mobility_changes_no_forecast(spark):
    values = [("A", START + timedelta(d), 0.01 + d / 10_000 + (d % 7) / 1000) for d in range(90)]
    values += [("B", START + timedelta(d), 0.02) for d in range(90) if d != 70] + [("C", START + timedelta(80), 0.5)]
    run = lambda rows: {r.country: r for r in forecast.forecast_backtest(spark.createDataFrame(rows, "country string, ds date, mean_fraction double")).collect()}
    got = run(values)
    assert sorted(got) == ["A", "B"] and (got["A"].days, got["B"].days) == (28, 27)
    assert got["A"].mae < 1e-3 < got["A"].mean_mae and got["B"].coverage == 1 and got["B"].mae < 1e-12
    later = [(c, d, y + (1 if d > START + timedelta(61) else 0)) for c, d, y in values]
    moved = run(later)
    assert math.isclose(moved["B"].mae, 1, rel_tol=1e-9) and moved["B"].coverage == 0 and math.isclose(moved["B"].mean_mae, 1, rel_tol=1e-9)


def test_backtest_of_nothing(spark):
    empty = reports.country_daily(jobs.long_distance(spark, data_root("sf0.001")).where(F.lit(False)))
    assert forecast.forecast_backtest(empty).count() == 0
