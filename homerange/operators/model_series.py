"""Input series for epidemic models: each region's mobility, population and health indicators per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerange.functions.columns import BANDS, release_date
from homerange.operators.drivers import INDICATORS
from homerange.operators.indicators import LATEST_INDICATORS_SQL
from homerange.operators.joins import broadcast_if_small
from homerange.operators.quality import REGION_DIRECTORY_SQL
from homerange.operators.reports import BAND_COLUMNS
from homerange.operators.transform import BAND, CONFORMED_LAKE_SQL, FRACTION


def model_series(conformed: DataFrame, directory: DataFrame, population: DataFrame, latest_indicators: DataFrame) -> DataFrame:
    """One row per region and day with a column per band and per indicator; what is absent is null.

    A band's fraction comes from the latest release that has it for the region and day: the mean of the distinct
    values there. Names and countries are those of the region directory.
    """
    # Rows without a release date are older than all others.
    release = F.coalesce(release_date("file_name"), F.lit("0001-01-01").cast("date")).alias("release")
    rows = conformed.filter(F.col(BAND).isin(*BANDS)).select("gadm_id", "ds", BAND, release, FRACTION)
    # All steps below group by region and day or finer, so this is the only time that the rows are shuffled.
    rows = rows.repartition("gadm_id", "ds")
    values = rows.distinct().groupBy("gadm_id", "ds", BAND, "release").agg(F.avg(FRACTION).alias("fraction"))
    current = [F.max_by(F.when(F.col(BAND) == band, F.col("fraction")), F.when(F.col(BAND) == band, F.col("release"))).alias(name) for band, name in BAND_COLUMNS.items()]
    mobility = values.groupBy("gadm_id", "ds").agg(*current)

    levels = [F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(name) for name in INDICATORS]
    health = latest_indicators.filter(F.col("indicator").isin(*INDICATORS)).groupBy("gadm_id", "ds").agg(*levels)
    regions = directory.select("gadm_id", "gadm_name", "country").join(population.select("gadm_id", "population"), "gadm_id", "left")
    joined = mobility.join(broadcast_if_small(regions), "gadm_id", "left").join(health, ["gadm_id", "ds"], "left")
    return joined.select("gadm_id", "gadm_name", "country", "ds", *BAND_COLUMNS.values(), "population", *INDICATORS)


# Reference SQL (DuckDB dialect).
MODEL_SERIES_SQL = (
    "WITH v AS (SELECT DISTINCT gadm_id, ds, home_to_ping_distance_category AS band, distance_category_ping_fraction AS x, "
    "coalesce(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS release FROM (" + CONFORMED_LAKE_SQL + ") c), "
    "l AS (SELECT gadm_id, ds, band, avg(x) AS x FROM (SELECT *, rank() OVER (PARTITION BY gadm_id, ds, band "
    "ORDER BY release DESC) AS k FROM v) WHERE k = 1 GROUP BY 1, 2, 3), "
    "m AS (SELECT gadm_id, ds, max(x) FILTER (band = '0') AS band_0, max(x) FILTER (band = '(0, 10)') AS band_0_10, "
    "max(x) FILTER (band = '[10, 100)') AS band_10_100, max(x) FILTER (band = '100+') AS band_100_plus FROM l "
    "WHERE band IN ('0', '(0, 10)', '[10, 100)', '100+') GROUP BY 1, 2), "
    "h AS (SELECT gadm_id, ds, max(value) FILTER (indicator = 'cases_per_100k') AS cases_per_100k, "
    "max(value) FILTER (indicator = 'campaign_reach') AS campaign_reach, "
    "max(value) FILTER (indicator = 'policy_stringency') AS policy_stringency FROM (" + LATEST_INDICATORS_SQL + ") i GROUP BY 1, 2) "
    "SELECT m.gadm_id, d.gadm_name, d.country, m.ds, band_0, band_0_10, band_10_100, band_100_plus, p.population, "
    "cases_per_100k, campaign_reach, policy_stringency FROM m LEFT JOIN (" + REGION_DIRECTORY_SQL + ") d ON d.gadm_id = m.gadm_id "
    "LEFT JOIN region_population p ON p.gadm_id = m.gadm_id LEFT JOIN h ON h.gadm_id = m.gadm_id AND h.ds = m.ds"
)
