from __future__ import annotations

import pytest

from homerange.operators import indicators, quality, reports, timeseries
from homerange.plans import jobs
from conftest import assert_matches_sql, data_root

CASES = [
    (jobs.country_daily, reports.COUNTRY_DAILY_SQL),
    (jobs.country_monthly, reports.COUNTRY_MONTHLY_SQL),
    (jobs.weekday_profile, reports.WEEKDAY_PROFILE_SQL),
    (jobs.country_month_rollup, reports.COUNTRY_MONTH_ROLLUP_SQL),
    (jobs.fraction_percentiles, reports.FRACTION_PERCENTILES_SQL),
    (jobs.distance_distribution, reports.DISTANCE_DISTRIBUTION_SQL),
    (jobs.mean_distance, reports.MEAN_DISTANCE_SQL),
    (jobs.country_mean_distance, reports.COUNTRY_MEAN_DISTANCE_SQL),
    (jobs.country_band_profile, reports.COUNTRY_BAND_PROFILE_SQL),
    (jobs.band_level_cube, reports.BAND_LEVEL_CUBE_SQL),
    (jobs.top_regions_monthly, reports.TOP_REGIONS_MONTHLY_SQL),
    (jobs.region_monthly_distance, reports.REGION_MONTHLY_DISTANCE_SQL),
    (jobs.mobility_vs_indicator, reports.MOBILITY_VS_INDICATOR_SQL),
    (jobs.indicator_lag_correlation, reports.INDICATOR_LAG_CORRELATION_SQL),
    (jobs.indicator_regression, reports.INDICATOR_REGRESSION_SQL),
    (jobs.rolling_7day_long_distance, timeseries.ROLLING_7DAY_SQL),
    (jobs.baseline_change, timeseries.BASELINE_CHANGE_SQL),
    (jobs.mobility_anomalies, timeseries.MOBILITY_ANOMALIES_SQL),
    (jobs.country_day_over_day, timeseries.COUNTRY_DAY_OVER_DAY_SQL),
    (jobs.month_over_month_change, timeseries.MONTH_OVER_MONTH_SQL),
    (jobs.latest_indicators, indicators.LATEST_INDICATORS_SQL),
    (jobs.country_indicator_daily, indicators.COUNTRY_INDICATOR_DAILY_SQL),
    (jobs.duplicate_keys_report, quality.DUPLICATE_KEYS_SQL),
    (jobs.unmatched_countries, quality.UNMATCHED_COUNTRIES_SQL),
    (jobs.band_sum_check, quality.BAND_SUM_CHECK_SQL),
    (jobs.region_day_gaps, quality.REGION_DAY_GAPS_SQL),
    (jobs.country_coverage_daily, quality.COUNTRY_COVERAGE_SQL),
    (jobs.level_fallback_share, quality.LEVEL_FALLBACK_SQL),
    (jobs.file_audit, quality.FILE_AUDIT_SQL),
    (jobs.schema_drift_report, quality.SCHEMA_DRIFT_SQL),
    (jobs.late_rows_report, quality.LATE_ROWS_SQL),
    (jobs.stale_regions, quality.STALE_REGIONS_SQL),
    (jobs.region_directory, quality.REGION_DIRECTORY_SQL),
    (jobs.dedupe_facts, quality.DEDUPE_FACTS_SQL),
    (jobs.validate_country_codes, quality.VALIDATE_COUNTRY_CODES_SQL),
    (jobs.country_weekly, reports.COUNTRY_WEEKLY_SQL),
    (jobs.restatement_changes, quality.RESTATEMENT_CHANGES_SQL),
    (jobs.country_band_shift, reports.COUNTRY_BAND_SHIFT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, duck_small, duck_odd, job, sql, scale):
    con = duck_small if scale == "sf0.01" else duck_odd
    assert_matches_sql(job(spark, data_root(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_regions_within_error(spark, scale):
    root = data_root(scale)
    exact = {(r.country, r.ds): r.regions for r in jobs.country_daily(spark, root).collect()}
    approx = {(r.country, r.ds): r.regions_est for r in jobs.approx_regions_daily(spark, root).collect()}
    assert set(exact) == set(approx)
    close = [abs(approx[k] - v) <= max(1, 0.05 * v) for k, v in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(approx[k] >= 1 and abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    root = data_root(scale)
    values = {}
    for r in reports.region_day_values_for_quantiles(jobs.long_distance(spark, root)).collect():
        values.setdefault((r.country, r.month), []).append(r.x)
    got = jobs.approx_fraction_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.country, r.month)])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            # Within 1% of n; when that is under half a rank, the nearest rank.
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_validate_country_codes_flags_each_rule(spark):
    # Made-up dimension rows: a null name, malformed and repeated codes, and the valid code NA.
    codes = spark.createDataFrame(
        [
            ("Namibia", "NA", "NAM"),
            (None, "AA", "AAA"),
            ("Lower", "bb", "bbb"),
            ("Long", "CCC", "CCCC"),
            ("Dup one", "DD", "DUP"),
            ("Dup two", "DD", "DUP"),
        ],
        "country_name string, alpha_2_code string, alpha_3_code string",
    )
    got = sorted(tuple(r) for r in quality.validate_country_codes(codes).collect())
    assert got == sorted(
        [
            ("null_field", "country_name", 1),
            ("bad_alpha_3", "bbb", 1),
            ("bad_alpha_3", "CCCC", 1),
            ("bad_alpha_2", "bb", 1),
            ("bad_alpha_2", "CCC", 1),
            ("duplicate_alpha_3", "DUP", 2),
            ("duplicate_alpha_2", "DD", 2),
        ]
    )


def test_a_region_day_without_any_usable_fraction_keeps_its_row(spark):
    from homerange.operators.reports import distance_distribution

    rows = [("R1", "2024-01-05", "100+", None), ("R1", "2024-01-06", "100+", float("nan")), ("R1", "2024-01-07", "0", 0.5)]
    schema = "gadm_id string, ds string, home_to_ping_distance_category string, distance_category_ping_fraction double"
    bands = spark.createDataFrame([("0", 0.0), ("100+", 100.0)], "category string, distance_km double")
    got = {str(r.ds): (r.band_0, r.band_100_plus) for r in distance_distribution(spark.createDataFrame(rows, schema), bands).collect()}
    assert got == {"2024-01-05": (None, None), "2024-01-06": (None, None), "2024-01-07": (0.5, None)}


def test_a_constant_series_has_no_correlation(spark):
    from homerange.functions.columns import pearson

    # 0.1 averaged over one to three regions differs in the last bit only.
    rows = [(0.1, 1.0), (0.30000000000000004 / 3, 2.0), (0.1, 3.0)]
    assert spark.createDataFrame(rows, "x double, y double").agg(pearson("x", "y").alias("r")).first().r is None


def test_polygon_levels_are_typed_as_a_reader_would(spark):
    # Made-up files: white space around a number doesn't matter, white space alone is text.
    levels = {"a": ["2", " 2", "1\t"], "b": ["2", "2.5 "], "c": ["2", None], "d": ["2", " "], "e": ["", "x"], "f": [None]}
    rows = [(file, level) for file, texts in levels.items() for level in texts]
    got = quality.schema_drift_report(spark.createDataFrame(rows, "file_name string, polygon_level string")).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "integer", 0, 0), ("b", "double", 0, 1), ("c", "double", 1, 0),
        ("d", "string", 0, 0), ("e", "string", 1, 0), ("f", "double", 1, 0),
    ]
