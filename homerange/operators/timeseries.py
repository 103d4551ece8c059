"""Per-region and per-country time series: smoothing, changes, baselines, anomalies.

Windows are partitioned by region or country and ordered by day number,
so a calendar-day frame (``rangeBetween``) skips missing days instead of
counting rows. Region windows hold one region's history per partition
group; country windows run on already aggregated daily rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerange.functions.columns import spread_beyond_rounding
from homerange.operators.transform import FRACTION, LONG_DISTANCE_SQL


def region_day_values(long_distance: DataFrame) -> DataFrame:
    """A region-day's value: the plain mean fraction of its flagship rows."""
    return long_distance.groupBy("gadm_id", "ds").agg(F.avg(FRACTION).alias("value"))


def _day_number():
    return F.unix_date("ds")


def rolling_mean(values: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the calendar days ds-(days-1)..ds that have a value."""
    frame = Window.partitionBy("gadm_id").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return values.select(
        "gadm_id",
        "ds",
        "value",
        F.avg("value").over(frame).alias("rolling_mean"),
        F.count("value").over(frame).cast("int").alias("days_in_window"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each country-day against the country's latest earlier day present."""
    w = Window.partitionBy("country").orderBy("ds")
    prev_ds = F.lag("ds").over(w)
    prev_mean = F.lag("mean_fraction").over(w)
    return daily.select(
        "country",
        "ds",
        "mean_fraction",
        prev_ds.alias("prev_ds"),
        prev_mean.alias("prev_mean_fraction"),
        (F.col("mean_fraction") - prev_mean).alias("change"),
    )


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each country-month against the calendar month just before, if present."""
    w = Window.partitionBy("country").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("mean_fraction").over(w))
    with_prev = monthly.select("country", "month", "mean_fraction", prev.alias("prev_mean_fraction"))
    return with_prev.withColumn("change", F.col("mean_fraction") - F.col("prev_mean_fraction"))


def baseline_change(
    values: DataFrame,
    baseline_start: date | str = "2024-01-01",
    baseline_end: date | str = "2024-01-14",
) -> DataFrame:
    """Percentage change of each region-day against the region's baseline-period mean.

    The baseline is a whole-partition window average over the region's
    rows, so no join back to a baseline table is needed.
    """
    start, end = F.lit(str(baseline_start)).cast("date"), F.lit(str(baseline_end)).cast("date")
    in_base = (F.col("ds") >= start) & (F.col("ds") <= end)
    baseline = F.avg(F.when(in_base, F.col("value"))).over(Window.partitionBy("gadm_id"))
    with_base = values.select("gadm_id", "ds", "value", baseline.alias("baseline"))
    pct = F.when(F.col("baseline") != 0, F.lit(100.0) * (F.col("value") - F.col("baseline")) / F.col("baseline"))
    return with_base.withColumn("pct_change", pct)


def anomalies(values: DataFrame, history_days: int = 28, min_history: int = 14, threshold: float = 3.0) -> DataFrame:
    """Region-days whose value is at least ``threshold`` standard deviations from the prior weeks."""
    frame = Window.partitionBy("gadm_id").orderBy(_day_number()).rangeBetween(-history_days, -1)
    scored = values.select(
        "gadm_id",
        "ds",
        "value",
        F.avg("value").over(frame).alias("history_mean"),
        F.count("value").over(frame).cast("int").alias("history_days"),
        F.stddev_samp("value").over(frame).alias("history_sd"),
        spread_beyond_rounding(F.min("value").over(frame), F.max("value").over(frame)).alias("history_varies"),
    )
    z = F.when(
        (F.col("history_days") >= min_history) & F.col("history_varies"),
        (F.col("value") - F.col("history_mean")) / F.col("history_sd"),
    )
    flagged = scored.withColumn("z", z).filter(F.abs(F.col("z")) >= threshold)
    return flagged.select("gadm_id", "ds", "value", "history_mean", "history_days", "z")


# Reference SQL (DuckDB dialect).
def _with_values(body: str) -> str:
    return (
        "WITH ld AS (" + LONG_DISTANCE_SQL + "), v AS (SELECT gadm_id, ds, avg(distance_category_ping_fraction) "
        "AS value FROM ld GROUP BY 1, 2) " + body
    )


ROLLING_7DAY_SQL = _with_values(
    "SELECT gadm_id, ds, value, avg(value) OVER w AS rolling_mean, CAST(count(value) OVER w AS INTEGER) "
    "AS days_in_window FROM v WINDOW w AS (PARTITION BY gadm_id ORDER BY ds "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)

BASELINE_CHANGE_SQL = _with_values(
    "SELECT v.gadm_id, v.ds, v.value, b.baseline, CASE WHEN b.baseline <> 0 THEN 100.0 * (v.value - b.baseline) "
    "/ b.baseline END AS pct_change FROM v LEFT JOIN (SELECT gadm_id, avg(value) AS baseline FROM v "
    "WHERE ds BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' GROUP BY 1) b ON b.gadm_id = v.gadm_id"
)

MOBILITY_ANOMALIES_SQL = _with_values(
    "SELECT gadm_id, ds, value, history_mean, history_days, z FROM (SELECT *, CASE WHEN history_days >= 14 "
    "AND history_sd > 0 THEN (value - history_mean) / history_sd END AS z FROM (SELECT gadm_id, ds, value, "
    "avg(value) OVER w AS history_mean, CAST(count(value) OVER w AS INTEGER) AS history_days, "
    "stddev_samp(value) OVER w AS history_sd FROM v WINDOW w AS (PARTITION BY gadm_id ORDER BY ds "
    "RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))) WHERE abs(z) >= 3"
)

COUNTRY_DAY_OVER_DAY_SQL = (
    "WITH ld AS (" + LONG_DISTANCE_SQL + "), d AS (SELECT country, ds, avg(distance_category_ping_fraction) AS "
    "mean_fraction FROM ld GROUP BY 1, 2) SELECT country, ds, mean_fraction, lag(ds) OVER w AS prev_ds, "
    "lag(mean_fraction) OVER w AS prev_mean_fraction, mean_fraction - lag(mean_fraction) OVER w AS change "
    "FROM d WINDOW w AS (PARTITION BY country ORDER BY ds)"
)

MONTH_OVER_MONTH_SQL = (
    "WITH ld AS (" + LONG_DISTANCE_SQL + "), m AS (SELECT country, CAST(date_trunc('month', ds) AS DATE) AS month, "
    "avg(distance_category_ping_fraction) AS mean_fraction FROM ld GROUP BY 1, 2) "
    "SELECT a.country, a.month, a.mean_fraction, b.mean_fraction AS prev_mean_fraction, "
    "a.mean_fraction - b.mean_fraction AS change FROM m a LEFT JOIN m b ON b.country = a.country "
    "AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"
)
