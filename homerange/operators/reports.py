"""Country and region reports over the flagship result and the typed lake.

All aggregations are ``groupBy`` / ``rollup`` / ``cube`` with built-in
aggregate functions, so Spark combines partial aggregates on the map side
before the shuffle; a country holding a large share of the rows then
costs one pre-aggregated row per map task, not its raw rows. Joins to the
fixed dimensions (countries, bands) are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerange.functions.columns import BANDS, month_start, pearson, positive_fraction, strict_date, usable_fraction, varies
from homerange.operators.joins import broadcast_if_small
from homerange.operators.transform import BAND, CONFORMED_LAKE_SQL, FRACTION, LONG_DISTANCE_SQL

# Result column for each band of a region-day distribution, in band order.
BAND_COLUMNS = {"0": "band_0", "(0, 10)": "band_0_10", "[10, 100)": "band_10_100", "100+": "band_100_plus"}


def country_daily(long_distance: DataFrame) -> DataFrame:
    """Per (country, day): reporting regions and the mean, min and max long-band fraction."""
    return long_distance.groupBy("country", "ds").agg(
        F.min("country_name").alias("country_name"),
        F.countDistinct("gadm_id").alias("regions"),
        F.avg(FRACTION).alias("mean_fraction"),
        F.min(FRACTION).alias("min_fraction"),
        F.max(FRACTION).alias("max_fraction"),
    ).select("country", "country_name", "ds", "regions", "mean_fraction", "min_fraction", "max_fraction")


def country_monthly(long_distance: DataFrame) -> DataFrame:
    """Per (country, month): distinct days and regions and the mean long-band fraction."""
    return (
        long_distance.withColumn("month", month_start("ds"))
        .groupBy("country", "month")
        .agg(
            F.min("country_name").alias("country_name"),
            F.countDistinct("ds").alias("days"),
            F.countDistinct("gadm_id").alias("regions"),
            F.avg(FRACTION).alias("mean_fraction"),
        )
        .select("country", "country_name", "month", "days", "regions", "mean_fraction")
    )


def _valid_days(movement: DataFrame) -> DataFrame:
    return movement.withColumn("ds", strict_date("ds")).filter(F.col("ds").isNotNull())


def distance_distribution(movement: DataFrame, band_distances: DataFrame) -> DataFrame:
    """Per (region, day): the mean fraction of each band, one column per band.

    Only bands listed in ``band_distances`` count. The bands are fixed, so
    conditional aggregation replaces a pivot and needs no extra pass to
    discover the pivot values.
    """
    bands = broadcast_if_small(band_distances.select(F.col("category").alias(BAND)).distinct())
    rows = _valid_days(movement.select("gadm_id", "ds", BAND, FRACTION)).join(bands, BAND, "left_semi")
    usable = usable_fraction(FRACTION)
    return rows.groupBy("gadm_id", "ds").agg(
        *[F.avg(F.when((F.col(BAND) == band) & usable, F.col(FRACTION))).alias(name) for band, name in BAND_COLUMNS.items()]
    )


def mean_distance(movement: DataFrame, band_distances: DataFrame) -> DataFrame:
    """Per (region, day): fraction-weighted mean of the band distances, and the weight total."""
    bands = broadcast_if_small(
        band_distances.select(F.col("category").alias(BAND), "distance_km")
    )
    rows = _valid_days(movement.select("gadm_id", "ds", BAND, FRACTION)).filter(positive_fraction(FRACTION))
    rows = rows.join(bands, BAND, "inner")
    return rows.groupBy("gadm_id", "ds").agg(
        (F.sum(F.col(FRACTION) * F.col("distance_km")) / F.sum(FRACTION)).alias("mean_distance_km"),
        F.sum(FRACTION).alias("fraction_total"),
    )


def region_countries(movement: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (region, country) pairs whose country is a known alpha-3 code."""
    known = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    return movement.select("gadm_id", "country").distinct().join(known, "country", "left_semi")


def country_mean_distance(mean_distance_rows: DataFrame, region_country: DataFrame) -> DataFrame:
    """Per (country, day): regions and the unweighted mean of their mean distance."""
    joined = mean_distance_rows.join(region_country, "gadm_id", "inner")
    return joined.groupBy("country", "ds").agg(
        F.count("gadm_id").alias("regions"),
        F.avg("mean_distance_km").alias("mean_distance_km"),
    )


def country_band_profile(movement: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (country, day, band): distinct regions and the mean positive fraction."""
    known = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    rows = movement.select("gadm_id", "country", "ds", BAND, FRACTION).filter(
        F.col(BAND).isin(*BANDS) & positive_fraction(FRACTION)
    )
    rows = _valid_days(rows).join(known, "country", "left_semi")
    return rows.groupBy("country", "ds", F.col(BAND).alias("band")).agg(
        F.countDistinct("gadm_id").alias("regions"),
        F.avg(FRACTION).alias("mean_fraction"),
    )


def country_month_rollup(long_distance: DataFrame) -> DataFrame:
    """Country-month rows, country subtotals and a grand total (level 0, 1, 2)."""
    rolled = (
        long_distance.withColumn("month", month_start("ds"))
        .rollup("country", "month")
        .agg(
            (F.grouping("country") + F.grouping("month")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("gadm_id").alias("regions"),
            F.avg(FRACTION).alias("mean_fraction"),
        )
    )
    return rolled.select("country", "month", "level", "rows", "regions", "mean_fraction")


def band_level_cube(conformed: DataFrame) -> DataFrame:
    """Row counts and mean fraction for every subset of (country, level, band)."""
    rows = conformed.filter(F.col(FRACTION) > 0)
    cubed = rows.cube("country", "polygon_level", BAND).agg(
        (F.grouping("country") == 1).alias("g_country"),
        (F.grouping("polygon_level") == 1).alias("g_level"),
        (F.grouping(BAND) == 1).alias("g_band"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(FRACTION).alias("mean_fraction"),
    )
    return cubed.select("country", "polygon_level", BAND, "g_country", "g_level", "g_band", "rows", "mean_fraction")


def weekday_profile(long_distance: DataFrame) -> DataFrame:
    """Per (country, ISO weekday 1-7): distinct days and the mean long-band fraction."""
    return (
        long_distance.withColumn("weekday", (F.weekday("ds") + 1).cast("int"))
        .groupBy("country", "weekday")
        .agg(F.countDistinct("ds").alias("days"), F.avg(FRACTION).alias("mean_fraction"))
    )


def _holds_rank(rank: Column) -> Column:
    """True on the (value, count) row whose run of ranks contains ``rank``."""
    return (F.col("first_rank") <= rank) & (rank < F.col("upto"))


def fraction_percentiles(long_distance: DataFrame, probabilities=(0.5, 0.9), names=("median", "p90")) -> DataFrame:
    """Exact linear-interpolated quantiles of the fraction per (country, month).

    Repeated values are first collapsed to (value, count) pairs, so a
    group is ranked over its distinct values only; the ranking is a sorted
    window that spills to disk rather than an in-memory collection of the
    group. The p-quantile is x(i) + f * (x(i+1) - x(i)) with
    i = floor(p * (n - 1)) and f its fractional remainder.
    """
    keys = ["country", "month"]
    values = (
        region_day_values_for_quantiles(long_distance)
        .groupBy(*keys, "x")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ordered = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = values.withColumn("upto", F.sum("c").over(ordered)).withColumn("n", F.sum("c").over(whole))
    ranked = ranked.withColumn("first_rank", F.col("upto") - F.col("c"))
    aggs = [F.first("n").alias("n")]
    for p, name in zip(probabilities, names):
        pos = F.lit(p) * (F.col("n") - 1)
        i = F.floor(pos)
        j = F.least(i + 1, F.col("n") - 1)
        aggs.append(F.max(F.when(_holds_rank(i), F.col("x"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(_holds_rank(j), F.col("x"))).alias(f"{name}_hi"))
        aggs.append(F.first(pos - i).alias(f"{name}_f"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        "n",
        *[
            (F.col(f"{name}_lo") + F.col(f"{name}_f") * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name)
            for name in names
        ],
    )


def region_day_values_for_quantiles(long_distance: DataFrame) -> DataFrame:
    """The (country, month, fraction) rows that the quantile reports rank."""
    return long_distance.select("country", month_start("ds").alias("month"), F.col(FRACTION).alias("x"))


def approx_fraction_quantiles(long_distance: DataFrame, accuracy: int = 10_000, exact_below: int = 100) -> DataFrame:
    """Approximate median and 90th percentile per (country, month); n is exact.

    ``percentile_approx`` keeps a bounded quantile sketch per group, so a
    hot country costs sketch memory, not its rows; its rank error is at most
    n / ``accuracy``. For groups of fewer than ``exact_below`` rows a rank
    error of one is already more than 1% of n, so those groups (bounded in
    size) take the value at the nearest rank to p * (n - 1) instead.
    """
    keys = ["country", "month"]
    rows = region_day_values_for_quantiles(long_distance)
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.5, 0.9], accuracy).alias("q"),
    )
    small = sketch.filter(F.col("n") < exact_below).select(*keys, "n")
    ranked = rows.join(small, keys, "inner").withColumn(
        "i", F.row_number().over(Window.partitionBy(*keys).orderBy("x")) - 1
    )
    nearest = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("i") == F.round(F.lit(0.5) * (F.col("n") - 1)), F.col("x"))).alias("median_exact"),
        F.max(F.when(F.col("i") == F.round(F.lit(0.9) * (F.col("n") - 1)), F.col("x"))).alias("p90_exact"),
    )
    joined = sketch.join(nearest, keys, "left")
    return joined.select(
        *keys,
        "n",
        F.coalesce("median_exact", F.col("q")[0]).alias("median"),
        F.coalesce("p90_exact", F.col("q")[1]).alias("p90"),
    )


def approx_regions_daily(long_distance: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting regions per (country, day).

    A relative standard deviation of 2% puts 5% at 2.5 and 15% at 7.5
    standard errors, with a quarter of the sketch memory of 1%; repeated
    rows never raise the estimate.
    """
    return long_distance.groupBy("country", "ds").agg(
        F.approx_count_distinct("gadm_id", rsd).alias("regions_est")
    )


def mobility_vs_indicator(daily: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Per country: pairs of (daily mobility, daily indicator) and their Pearson r."""
    pairs = daily.select("country", "ds", "mean_fraction").join(
        indicator_series.select("country", "ds", "indicator_value"), ["country", "ds"], "inner"
    )
    return pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson("mean_fraction", "indicator_value").alias("r"),
    )


def indicator_lag_correlation(daily: DataFrame, indicator_series: DataFrame, max_lag: int = 14) -> DataFrame:
    """Per (country, lag): Pearson r of the indicator on day d with mobility on day d + lag.

    Each indicator row is exploded into one row per lag and equi-joined on
    the shifted day, so the work is (lags x indicator rows), never a
    product of the two series.
    """
    shifted = indicator_series.select(
        "country", "ds", "indicator_value", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    ).withColumn("mobility_ds", F.date_add("ds", F.col("lag")))
    mobility = daily.select("country", F.col("ds").alias("mobility_ds"), "mean_fraction")
    pairs = shifted.join(mobility, ["country", "mobility_ds"], "inner")
    return pairs.groupBy("country", F.col("lag").cast("int").alias("lag")).agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson("indicator_value", "mean_fraction").alias("r"),
    )


def indicator_regression(daily: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Per country: least-squares line mobility = intercept + slope * indicator, and its r2."""
    pairs = daily.select("country", "ds", F.col("mean_fraction").alias("y")).join(
        indicator_series.select("country", "ds", F.col("indicator_value").alias("x")), ["country", "ds"], "inner"
    )
    fitted = pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("pairs"),
        varies("x").alias("x_varies"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        pearson("x", "y").alias("r"),
    )
    fitted = fitted.filter((F.col("pairs") >= 3) & F.col("x_varies"))
    return fitted.select("country", "pairs", "slope", "intercept", (F.col("r") * F.col("r")).alias("r2"))


def country_weekly(long_distance: DataFrame) -> DataFrame:
    """Per (country, ISO week starting Monday): distinct days and regions and the mean long-band fraction."""
    return (
        long_distance.withColumn("week", F.date_trunc("week", "ds").cast("date"))
        .groupBy("country", "week")
        .agg(
            F.min("country_name").alias("country_name"),
            F.countDistinct("ds").alias("days"),
            F.countDistinct("gadm_id").alias("regions"),
            F.avg(FRACTION).alias("mean_fraction"),
        )
        .select("country", "country_name", "week", "days", "regions", "mean_fraction")
    )


def country_band_shift(
    conformed: DataFrame,
    codes: DataFrame,
    baseline_start: str = "2024-01-01",
    baseline_end: str = "2024-01-14",
) -> DataFrame:
    """Per (country, month, band): the month's mean fraction against the country's baseline days.

    Rows are conformed lake rows of the four bands with a non-negative
    fraction and a known country. One aggregation per (country, month,
    band) also sums the rows that fall on baseline days; a window over
    (country, band) then adds those sums up, so the baseline needs no
    second pass or join. ``shift`` is month mean minus baseline mean, null
    when the country has no baseline rows for the band.
    """
    known = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    rows = conformed.filter(F.col(BAND).isin(*BANDS) & (F.col(FRACTION) >= 0)).join(known, "country", "left_semi")
    start, end = F.lit(baseline_start).cast("date"), F.lit(baseline_end).cast("date")
    in_base = (F.col("ds") >= start) & (F.col("ds") <= end)
    monthly = rows.groupBy("country", month_start("ds").alias("month"), F.col(BAND).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(FRACTION).alias("mean_fraction"),
        F.sum(F.when(in_base, F.col(FRACTION))).alias("base_sum"),
        F.count(F.when(in_base, F.lit(1))).alias("base_rows"),
    )
    per_band = Window.partitionBy("country", "band")
    baseline = F.sum("base_sum").over(per_band) / F.sum("base_rows").over(per_band)
    with_base = monthly.withColumn(
        "baseline_fraction", F.when(F.sum("base_rows").over(per_band) > 0, baseline)
    )
    return with_base.select(
        "country",
        "month",
        "band",
        "rows",
        "mean_fraction",
        "baseline_fraction",
        (F.col("mean_fraction") - F.col("baseline_fraction")).alias("shift"),
    )


def top_regions_monthly(long_distance: DataFrame, k: int = 5) -> DataFrame:
    """Per (country, month): the ``k`` regions with the highest mean long-band fraction.

    Regions are aggregated first; the ranking window then runs on one row
    per region and month, and ``row_number() <= k`` lets Spark keep only
    the top ``k`` per group on the map side before the window's shuffle.
    """
    per_region = (
        long_distance.withColumn("month", month_start("ds"))
        .groupBy("country", "month", "gadm_id")
        .agg(F.avg(FRACTION).alias("mean_fraction"), F.countDistinct("ds").alias("days"))
    )
    w = Window.partitionBy("country", "month").orderBy(F.desc("mean_fraction"), F.asc("gadm_id"))
    ranked = per_region.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("country", "month", "rank", "gadm_id", "mean_fraction", "days")


def region_home_country(movement: DataFrame) -> DataFrame:
    """Each region's country: its smallest non-null lake country value, null if none."""
    return movement.groupBy("gadm_id").agg(F.min("country").alias("country"))


def region_monthly_distance(mean_distance_rows: DataFrame, home_country: DataFrame) -> DataFrame:
    """Per (region, month): mean distance from home and its dense rank within country and month."""
    monthly = (
        mean_distance_rows.withColumn("month", month_start("ds"))
        .groupBy("gadm_id", "month")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("mean_distance_km").alias("mean_distance_km"))
    )
    monthly = monthly.join(home_country, "gadm_id", "left")
    w = Window.partitionBy("country", "month").orderBy(F.desc("mean_distance_km"))
    return monthly.select(
        "gadm_id", "month", "country", "days", "mean_distance_km", F.dense_rank().over(w).cast("int").alias("rank")
    )


# Reference SQL (DuckDB dialect); each reads the flagship result as ``ld``.
def _with_long_distance(body: str) -> str:
    return "WITH ld AS (" + LONG_DISTANCE_SQL + ") " + body


COUNTRY_DAILY_SQL = _with_long_distance(
    "SELECT country, min(country_name) AS country_name, ds, count(DISTINCT gadm_id) AS regions, "
    "avg(distance_category_ping_fraction) AS mean_fraction, min(distance_category_ping_fraction) AS min_fraction, "
    "max(distance_category_ping_fraction) AS max_fraction FROM ld GROUP BY country, ds"
)

COUNTRY_MONTHLY_SQL = _with_long_distance(
    "SELECT country, min(country_name) AS country_name, CAST(date_trunc('month', ds) AS DATE) AS month, "
    "count(DISTINCT ds) AS days, count(DISTINCT gadm_id) AS regions, "
    "avg(distance_category_ping_fraction) AS mean_fraction FROM ld GROUP BY 1, 3"
)

WEEKDAY_PROFILE_SQL = _with_long_distance(
    "SELECT country, CAST(isodow(ds) AS INTEGER) AS weekday, count(DISTINCT ds) AS days, "
    "avg(distance_category_ping_fraction) AS mean_fraction FROM ld GROUP BY 1, 2"
)

COUNTRY_MONTH_ROLLUP_SQL = _with_long_distance(
    "SELECT country, month, CAST(grouping(country) + grouping(month) AS INTEGER) AS level, count(*) AS rows, "
    "count(DISTINCT gadm_id) AS regions, avg(distance_category_ping_fraction) AS mean_fraction "
    "FROM (SELECT *, CAST(date_trunc('month', ds) AS DATE) AS month FROM ld) GROUP BY ROLLUP (country, month)"
)

FRACTION_PERCENTILES_SQL = _with_long_distance(
    "SELECT country, CAST(date_trunc('month', ds) AS DATE) AS month, count(*) AS n, "
    "quantile_cont(distance_category_ping_fraction, 0.5) AS median, "
    "quantile_cont(distance_category_ping_fraction, 0.9) AS p90 FROM ld GROUP BY 1, 2"
)

_VALID_DAYS_SQL = (
    "SELECT gadm_id, country, home_to_ping_distance_category, distance_category_ping_fraction, "
    "CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) AS ds FROM movement_lake "
    "WHERE regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL"
)

DISTANCE_DISTRIBUTION_SQL = (
    "SELECT gadm_id, ds, "
    "avg(CASE WHEN home_to_ping_distance_category = '0' AND NOT isnan(distance_category_ping_fraction) THEN distance_category_ping_fraction END) AS band_0, "
    "avg(CASE WHEN home_to_ping_distance_category = '(0, 10)' AND NOT isnan(distance_category_ping_fraction) THEN distance_category_ping_fraction END) AS band_0_10, "
    "avg(CASE WHEN home_to_ping_distance_category = '[10, 100)' AND NOT isnan(distance_category_ping_fraction) THEN distance_category_ping_fraction END) "
    "AS band_10_100, "
    "avg(CASE WHEN home_to_ping_distance_category = '100+' AND NOT isnan(distance_category_ping_fraction) THEN distance_category_ping_fraction END) "
    "AS band_100_plus "
    "FROM (" + _VALID_DAYS_SQL + ") v "
    "WHERE home_to_ping_distance_category IN (SELECT category FROM band_distances) "
    "GROUP BY gadm_id, ds"
)

MEAN_DISTANCE_SQL = (
    "SELECT gadm_id, ds, sum(distance_category_ping_fraction * distance_km) / sum(distance_category_ping_fraction) "
    "AS mean_distance_km, sum(distance_category_ping_fraction) AS fraction_total "
    "FROM (" + _VALID_DAYS_SQL + ") v JOIN band_distances b ON b.category = v.home_to_ping_distance_category "
    "WHERE distance_category_ping_fraction > 0 AND NOT isnan(distance_category_ping_fraction) GROUP BY gadm_id, ds"
)

COUNTRY_MEAN_DISTANCE_SQL = (
    "WITH md AS (" + MEAN_DISTANCE_SQL + "), "
    "rc AS (SELECT DISTINCT gadm_id, country FROM movement_lake WHERE country IN (SELECT alpha_3_code FROM country_codes)) "
    "SELECT rc.country, md.ds, count(*) AS regions, avg(md.mean_distance_km) AS mean_distance_km "
    "FROM md JOIN rc ON rc.gadm_id = md.gadm_id GROUP BY 1, 2"
)

COUNTRY_BAND_PROFILE_SQL = (
    "SELECT country, ds, home_to_ping_distance_category AS band, count(DISTINCT gadm_id) AS regions, "
    "avg(distance_category_ping_fraction) AS mean_fraction FROM (" + _VALID_DAYS_SQL + ") v "
    "WHERE home_to_ping_distance_category IN ('0', '(0, 10)', '[10, 100)', '100+') "
    "AND distance_category_ping_fraction > 0 AND NOT isnan(distance_category_ping_fraction) "
    "AND country IN (SELECT alpha_3_code FROM country_codes) GROUP BY 1, 2, 3"
)


def _with_conformed(body: str) -> str:
    return "WITH cf AS (" + CONFORMED_LAKE_SQL + ") " + body


BAND_LEVEL_CUBE_SQL = _with_conformed(
    "SELECT country, polygon_level, home_to_ping_distance_category, grouping(country) = 1 AS g_country, "
    "grouping(polygon_level) = 1 AS g_level, grouping(home_to_ping_distance_category) = 1 AS g_band, "
    "count(*) AS rows, avg(distance_category_ping_fraction) AS mean_fraction FROM cf "
    "WHERE distance_category_ping_fraction > 0 AND NOT isnan(distance_category_ping_fraction) "
    "GROUP BY CUBE (country, polygon_level, home_to_ping_distance_category)"
)

TOP_REGIONS_MONTHLY_SQL = _with_long_distance(
    "SELECT country, month, rank, gadm_id, mean_fraction, days FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY country, month ORDER BY mean_fraction DESC, gadm_id ASC) AS INTEGER) AS rank FROM "
    "(SELECT country, CAST(date_trunc('month', ds) AS DATE) AS month, gadm_id, "
    "avg(distance_category_ping_fraction) AS mean_fraction, count(DISTINCT ds) AS days FROM ld GROUP BY 1, 2, 3)) "
    "WHERE rank <= 5"
)

REGION_MONTHLY_DISTANCE_SQL = (
    "WITH md AS (" + MEAN_DISTANCE_SQL + "), hc AS (SELECT gadm_id, min(country) AS country FROM movement_lake "
    "GROUP BY 1), m AS (SELECT gadm_id, CAST(date_trunc('month', ds) AS DATE) AS month, count(*) AS days, "
    "avg(mean_distance_km) AS mean_distance_km FROM md GROUP BY 1, 2) "
    "SELECT m.gadm_id, m.month, hc.country, m.days, m.mean_distance_km, CAST(dense_rank() OVER "
    "(PARTITION BY hc.country, m.month ORDER BY m.mean_distance_km DESC) AS INTEGER) AS rank "
    "FROM m LEFT JOIN hc ON hc.gadm_id = m.gadm_id"
)

_SERIES_SQL = (
    "WITH ld AS (" + LONG_DISTANCE_SQL + "), daily AS (SELECT country, ds, avg(distance_category_ping_fraction) "
    "AS y FROM ld GROUP BY 1, 2), latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gadm_id, ds, "
    "indicator ORDER BY reported_at DESC, report_id DESC) AS rn FROM health_indicators) WHERE rn = 1), "
    "series AS (SELECT country, ds, avg(value) AS x FROM latest WHERE indicator = 'policy_stringency' "
    "AND value >= 0 GROUP BY 1, 2) "
)

MOBILITY_VS_INDICATOR_SQL = _SERIES_SQL + (
    "SELECT d.country, count(*) AS pairs, covar_samp(d.y, s.x) / nullif(stddev_samp(d.y) * stddev_samp(s.x), 0) "
    "AS r FROM daily d JOIN series s ON s.country = d.country AND s.ds = d.ds GROUP BY 1"
)

INDICATOR_LAG_CORRELATION_SQL = _SERIES_SQL + (
    "SELECT s.country, CAST(l.lag AS INTEGER) AS lag, count(*) AS pairs, "
    "covar_samp(s.x, d.y) / nullif(stddev_samp(s.x) * stddev_samp(d.y), 0) AS r "
    "FROM series s, range(0, 15) l(lag), daily d WHERE d.country = s.country AND d.ds = s.ds + CAST(l.lag AS INTEGER) "
    "GROUP BY 1, 2"
)

INDICATOR_REGRESSION_SQL = _SERIES_SQL + (
    "SELECT country, pairs, slope, intercept, r * r AS r2 FROM (SELECT d.country, count(*) AS pairs, "
    "var_samp(s.x) AS vx, regr_slope(d.y, s.x) AS slope, regr_intercept(d.y, s.x) AS intercept, "
    "covar_samp(s.x, d.y) / nullif(stddev_samp(s.x) * stddev_samp(d.y), 0) AS r "
    "FROM daily d JOIN series s ON s.country = d.country AND s.ds = d.ds GROUP BY 1) WHERE pairs >= 3 AND vx > 0"
)

COUNTRY_WEEKLY_SQL = _with_long_distance(
    "SELECT country, min(country_name) AS country_name, CAST(date_trunc('week', ds) AS DATE) AS week, "
    "count(DISTINCT ds) AS days, count(DISTINCT gadm_id) AS regions, "
    "avg(distance_category_ping_fraction) AS mean_fraction FROM ld GROUP BY 1, 3"
)

COUNTRY_BAND_SHIFT_SQL = _with_conformed(
    "SELECT m.country, m.month, m.band, m.rows, m.mean_fraction, b.baseline_fraction, "
    "m.mean_fraction - b.baseline_fraction AS shift FROM (SELECT country, CAST(date_trunc('month', ds) AS DATE) "
    "AS month, home_to_ping_distance_category AS band, count(*) AS rows, avg(distance_category_ping_fraction) "
    "AS mean_fraction FROM cf WHERE home_to_ping_distance_category IN ('0', '(0, 10)', '[10, 100)', '100+') "
    "AND distance_category_ping_fraction >= 0 AND NOT isnan(distance_category_ping_fraction) AND country IN (SELECT alpha_3_code FROM country_codes) "
    "GROUP BY 1, 2, 3) m LEFT JOIN (SELECT country, home_to_ping_distance_category AS band, "
    "avg(distance_category_ping_fraction) AS baseline_fraction FROM cf "
    "WHERE home_to_ping_distance_category IN ('0', '(0, 10)', '[10, 100)', '100+') "
    "AND distance_category_ping_fraction >= 0 AND NOT isnan(distance_category_ping_fraction) AND country IN (SELECT alpha_3_code FROM country_codes) "
    "AND ds BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' GROUP BY 1, 2) b "
    "ON b.country = m.country AND b.band = m.band"
)
