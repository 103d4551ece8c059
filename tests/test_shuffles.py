"""How often the lake's rows are shuffled, read from the plans."""

from __future__ import annotations

from homerange.operators import model_series, quality, transform
from homerange.plans import reporting
from homerange.sources.lake import LAKE_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lake(spark):
    row = ("AAA.1_1", "North", "AAA", "2", "100+", 0.5, "2024-01-01", "movement-distribution-2024-01-08-000.csv")
    return transform.conform_schema(spark.createDataFrame([row], LAKE_SCHEMA))


def test_distinct_counts_see_only_rows_of_repeated_keys(spark):
    plan = _plan(quality.duplicate_keys_report(_lake(spark)))
    assert plan.index("Expand") < plan.index("LeftSemi")


def test_model_series_shuffle_rows_once(spark):
    directory = spark.createDataFrame([("AAA.1_1", "North", "AAA")], "gadm_id string, gadm_name string, country string")
    population = spark.createDataFrame([("AAA.1_1", 5)], "gadm_id string, population long")
    levels = spark.createDataFrame([], "gadm_id string, ds date, indicator string, value double")
    plan = _plan(model_series.model_series(_lake(spark), directory, population, levels))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and transform.BAND in line.split("ENSURE")[0]]
def test_distinct_facts_fill_no_memory_before_the_shuffle(spark):
    plan = _plan(quality.dedupe_facts(_lake(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_band_sums_shuffle_rows_once(spark):
    assert _plan(quality.band_sum_check(_lake(spark))).count("Exchange hashpartitioning") == 1


def test_releases_are_compared_after_one_shuffle(spark):
    plan = _plan(reporting.latest_rows(_lake(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("SortAggregate") < plan.index("Exchange hashpartitioning")
