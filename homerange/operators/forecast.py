"""Short-range forecasts of each country's daily long-distance fraction.

Per country the daily series is modelled as a linear trend plus a
day-of-week effect. Everything is fitted with grouped aggregates: the
trend with ``regr_slope`` / ``regr_intercept``, the weekly effect as the
mean residual per weekday, the spread as the standard deviation of what
remains. The forecast rows are generated per country with ``explode``,
so the job scales with countries times horizon, not with the history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerange.functions.columns import spread_beyond_rounding


def _weekday(c):
    return (F.weekday(c) + 1).cast("int")


def trend_weekday_forecast(
    daily: DataFrame,
    horizon_days: int = 28,
    z: float = 1.96,
    indicator_series: DataFrame | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Forecast ``mean_fraction`` for the ``horizon_days`` days after each country's last day, or after ``last_day``.

    Columns: country, ds (forecast day), horizon (1..horizon_days),
    forecast, lower and upper (forecast -/+ ``z`` residual standard
    deviations; the forecast and lower bound are floored at 0),
    history_days (days the model was fitted on) and, when an indicator
    series is given, ``last_indicator``: the country's latest daily
    indicator value up to its last mobility day, carried along for
    models that combine mobility with policy levels.
    """
    series = daily.select("country", "ds", F.col("mean_fraction").alias("y"), F.unix_date("ds").alias("t"))
    trend = series.groupBy("country").agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean_y"),
        (F.max("ds") if last_day is None else F.max(F.lit(last_day))).alias("last_ds"),
        F.count(F.lit(1)).alias("history_days"),
    )
    fitted = series.join(trend, "country").withColumn(
        "level",
        F.when(F.col("slope").isNull(), F.col("mean_y")).otherwise(F.col("intercept") + F.col("slope") * F.col("t")),
    )
    residual = fitted.withColumn("r", F.col("y") - F.col("level")).withColumn("weekday", _weekday("ds"))
    weekly = residual.groupBy("country", "weekday").agg(F.avg("r").alias("season"))
    spread = (
        residual.join(weekly, ["country", "weekday"])
        .groupBy("country")
        .agg(F.stddev_samp(F.col("r") - F.col("season")).alias("sd"))
    )
    horizon = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon")
    future = trend.select("*", horizon).withColumn("ds", F.date_add("last_ds", F.col("horizon")))
    future = future.withColumn("weekday", _weekday("ds")).join(weekly, ["country", "weekday"], "left")
    future = future.join(spread, "country", "left")
    if indicator_series is not None:
        known = indicator_series.join(trend.select("country", "last_ds"), "country").filter(
            F.col("ds") <= F.col("last_ds")
        )
        last = known.groupBy("country").agg(F.max_by("indicator_value", "ds").alias("last_indicator"))
        future = future.join(last, "country", "left")
    else:
        future = future.withColumn("last_indicator", F.lit(None).cast("double"))
    level = F.when(F.col("slope").isNull(), F.col("mean_y")).otherwise(
        F.col("intercept") + F.col("slope") * F.unix_date("ds")
    )
    point = level + F.coalesce("season", F.lit(0.0))
    margin = F.lit(z) * F.coalesce("sd", F.lit(0.0))
    return future.select(
        "country",
        "ds",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(point, F.lit(0.0)).alias("forecast"),
        F.greatest(point - margin, F.lit(0.0)).alias("lower"),
        F.greatest(point + margin, F.lit(0.0)).alias("upper"),
        "history_days",
        "last_indicator",
    )


def forecast_backtest(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Test the forecast on the last ``horizon_days`` days, which it doesn't see.

    One row per country with a forecast and an actual value on some of these days: the ``days`` compared, the mean
    absolute error of the forecast (``mae``) and of the country's plain mean before (``mean_mae``), and the share of days within the
    forecast's interval (``coverage``; a difference within rounding counts as equal).
    """
    latest = daily.agg(F.max("ds")).first()[0]
    cutoff = (latest or date(1970, 1, 1)) - timedelta(days=horizon_days)
    seen, hidden = daily.filter(F.col("ds") <= F.lit(cutoff)), daily.filter(F.col("ds") > F.lit(cutoff))
    forecast = trend_weekday_forecast(seen, horizon_days, last_day=cutoff).select("country", "ds", "forecast", "lower", "upper")
    plain = seen.groupBy("country").agg(F.avg("mean_fraction").alias("plain"))
    compared = hidden.select("country", "ds", F.col("mean_fraction").alias("actual")).join(forecast, ["country", "ds"]).join(plain, "country")
    actual = F.col("actual")
    inside = ~spread_beyond_rounding(actual, F.col("lower")) & ~spread_beyond_rounding(F.col("upper"), actual)
    return compared.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("mae"),
        F.avg(F.abs(F.col("plain") - actual)).alias("mean_mae"),
        F.avg(inside.cast("double")).alias("coverage"),
    )
