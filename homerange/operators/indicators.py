"""Health-authority indicators: resolving corrections and daily country series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerange.operators.joins import broadcast_if_small

INDICATOR_KEY = ("gadm_id", "ds", "indicator")


def latest_indicators(reports: DataFrame) -> DataFrame:
    """One current report per (region, day, indicator).

    The winner has the latest ``reported_at``, ties going to the greatest
    ``report_id``. ``max_by`` is a declarative aggregate, so each map task
    keeps only its best report per key before the shuffle; a key reported
    many times never gathers its reports in one place. A negative value
    means "no usable number" and becomes null; such a winner still wins.
    """
    order = F.struct("reported_at", "report_id")
    best = F.max_by(F.struct("report_id", "country", "value", "reported_at"), order)
    resolved = reports.groupBy(*INDICATOR_KEY).agg(best.alias("w"))
    return resolved.select(
        *INDICATOR_KEY,
        F.col("w.report_id").alias("report_id"),
        F.col("w.country").alias("country"),
        F.when(F.col("w.value") >= 0, F.col("w.value")).alias("value"),
        F.col("w.reported_at").alias("reported_at"),
    )


def country_indicator_daily(latest: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (country, day, indicator): regions and mean, min and max of current values."""
    known = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    rows = latest.filter(F.col("value").isNotNull()).join(known, "country", "left_semi")
    return rows.groupBy("country", "ds", "indicator").agg(
        F.countDistinct("gadm_id").alias("regions"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def indicator_series(latest: DataFrame, indicator: str = "policy_stringency") -> DataFrame:
    """Daily country series of one indicator: mean current value over reporting regions."""
    rows = latest.filter((F.col("indicator") == indicator) & F.col("value").isNotNull())
    return rows.groupBy("country", "ds").agg(F.avg("value").alias("indicator_value"))


# Reference SQL (DuckDB dialect).
LATEST_INDICATORS_SQL = (
    "SELECT gadm_id, ds, indicator, report_id, country, CASE WHEN value >= 0 THEN value END AS value, reported_at "
    "FROM (SELECT *, row_number() OVER (PARTITION BY gadm_id, ds, indicator "
    "ORDER BY reported_at DESC, report_id DESC) AS rn FROM health_indicators) WHERE rn = 1"
)

COUNTRY_INDICATOR_DAILY_SQL = (
    "SELECT country, ds, indicator, count(DISTINCT gadm_id) AS regions, avg(value) AS mean_value, "
    "min(value) AS min_value, max(value) AS max_value FROM (" + LATEST_INDICATORS_SQL + ") "
    "WHERE value IS NOT NULL AND country IN (SELECT alpha_3_code FROM country_codes) GROUP BY 1, 2, 3"
)

INDICATOR_SERIES_SQL = (
    "SELECT country, ds, avg(value) AS indicator_value FROM (" + LATEST_INDICATORS_SQL + ") "
    "WHERE indicator = 'policy_stringency' AND value IS NOT NULL GROUP BY 1, 2"
)
