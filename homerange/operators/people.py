"""Travel of people instead of regions: country means weighted by population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerange.functions.columns import LONG_BAND, positive_fraction, strict_date
from homerange.operators.joins import broadcast_if_small
from homerange.operators.reports import MEAN_DISTANCE_SQL
from homerange.operators.transform import BAND, FRACTION


def people_travel_daily(movement: DataFrame, band_distances: DataFrame, region_country: DataFrame, population: DataFrame) -> DataFrame:
    """Per (country, day): mean distance from home and share of the longest band, weighted by population.

    Regions without a positive population are left out. ``population`` sums the weights of the regions with rows
    that day, ``travellers`` is the part of it in the longest band, and ``coverage`` compares it with all regions that
    ever count for the country. A region with several country codes counts under each.
    """
    bands = broadcast_if_small(band_distances.select(F.col("category").alias(BAND), "distance_km"))
    days = movement.select("gadm_id", BAND, FRACTION, strict_date("ds").alias("ds")).filter(F.col("ds").isNotNull())
    rows = days.filter(positive_fraction(FRACTION)).join(bands, BAND)
    longest = F.sum(F.when(F.col(BAND) == LONG_BAND, F.col(FRACTION)).otherwise(0.0))
    region_days = rows.groupBy("gadm_id", "ds").agg(
        (F.sum(F.col(FRACTION) * F.col("distance_km")) / F.sum(FRACTION)).alias("km"),
        (longest / F.sum(FRACTION)).alias("long"),
    )
    weights = region_country.join(population.filter(F.col("population") > 0).select("gadm_id", "population"), "gadm_id")
    weighted = region_days.join(broadcast_if_small(weights), "gadm_id")

    mean = lambda c: F.sum(F.col(c) * F.col("population")) / F.sum("population")
    daily = weighted.groupBy("country", "ds").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("population").alias("people"),
        mean("km").alias("mean_distance_km"),
        mean("long").alias("long_share"),
    )
    counted = weighted.select("country", "gadm_id", "population").distinct()
    everyone = counted.groupBy("country").agg(F.sum("population").alias("everyone"))
    return daily.join(broadcast_if_small(everyone), "country").select(
        "country", "ds", "regions", F.col("people").alias("population"), "mean_distance_km", "long_share",
        (F.col("people") * F.col("long_share")).alias("travellers"), (F.col("people") / F.col("everyone")).alias("coverage"),
    )


# Reference SQL (DuckDB dialect).
PEOPLE_TRAVEL_DAILY_SQL = (
    "WITH md AS (" + MEAN_DISTANCE_SQL + "), lb AS (SELECT gadm_id, CAST(ds AS DATE) AS ds, "
    "sum(distance_category_ping_fraction) AS far FROM movement_lake WHERE home_to_ping_distance_category = '100+' "
    "AND distance_category_ping_fraction > 0 AND NOT isnan(distance_category_ping_fraction) "
    "AND regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2), "
    "w AS (SELECT DISTINCT m.gadm_id, m.country, p.population FROM movement_lake m JOIN region_population p "
    "ON p.gadm_id = m.gadm_id WHERE p.population > 0 AND m.country IN (SELECT alpha_3_code FROM country_codes)), "
    "rd AS (SELECT w.country, md.ds, md.gadm_id, w.population AS p, mean_distance_km AS km, "
    "coalesce(far, 0) / fraction_total AS share FROM md JOIN w ON w.gadm_id = md.gadm_id "
    "LEFT JOIN lb ON lb.gadm_id = md.gadm_id AND lb.ds = md.ds), "
    "t AS (SELECT country, sum(p) AS everyone FROM (SELECT DISTINCT country, gadm_id, p FROM rd) GROUP BY 1) "
    "SELECT rd.country, ds, count(*) AS regions, sum(p) AS population, sum(p * km) / sum(p) AS mean_distance_km, "
    "sum(p * share) / sum(p) AS long_share, sum(p * share) AS travellers, sum(p) / any_value(everyone) AS coverage "
    "FROM rd JOIN t ON t.country = rd.country GROUP BY 1, 2"
)
