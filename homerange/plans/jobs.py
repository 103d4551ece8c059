"""Ready-to-run jobs over a data folder.

Each function takes a SparkSession and the folder that holds the named
tables (``movement_lake.parquet``, ``country_codes.parquet`` and so on)
and returns the job's result as a lazy DataFrame. Nothing is collected
to the Spark driver; callers decide whether to show, write or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homerange.operators import drivers, forecast, indicators, links, model_series, people, profiles, quality, reports, timeseries, transform
from homerange.plans import ingest
from homerange.sources import archives, listing
from homerange.sources.lake import scan_lake
from homerange.sources.tables import read_table, table_path


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return scan_lake(spark, table_path(root, "movement_lake"))


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes")


def long_distance(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: long-band region-days with a positive fraction, with country data."""
    return transform.long_distance(_lake(spark, root), _codes(spark, root))


def scan_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Every lake row once, columns bound by name."""
    return _lake(spark, root)


def cast_polygon_level(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows with the polygon level typed as int."""
    return transform.cast_polygon_level(_lake(spark, root))


def filter_band(spark: SparkSession, root: str, band: str = "100+") -> DataFrame:
    """Lake rows of one band."""
    return transform.filter_band(_lake(spark, root), band)


def drop_noise(spark: SparkSession, root: str, floor: float = 0.0) -> DataFrame:
    """Lake rows whose fraction is a real number above ``floor``."""
    return transform.drop_noise(_lake(spark, root), floor)


def join_countries(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows with their country's name and codes."""
    return transform.join_countries(_lake(spark, root), _codes(spark, root))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows that satisfy the declared schema, typed."""
    return transform.conform_schema(_lake(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows that fail the declared schema, with the reason."""
    return transform.quarantine_rejects(_lake(spark, root))


def _flagship(spark: SparkSession, root: str) -> DataFrame:
    return transform.long_distance(_lake(spark, root), _codes(spark, root))


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    return transform.conform_schema(_lake(spark, root))


def _bands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "band_distances")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return indicators.latest_indicators(read_table(spark, root, "health_indicators"))


def validate_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Failed checks of the country dimension; empty when it is fit to join."""
    return quality.validate_country_codes(_codes(spark, root))


def country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily country report of long-distance travel."""
    return reports.country_daily(_flagship(spark, root))


def country_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly country report of long-distance travel."""
    return reports.country_monthly(_flagship(spark, root))


def distance_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per region-day, the mean fraction of every band."""
    return reports.distance_distribution(_lake(spark, root), _bands(spark, root))


def mean_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per region-day, the average distance from home."""
    return reports.mean_distance(_lake(spark, root), _bands(spark, root))


def country_mean_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per country-day, the mean of regional average distances from home."""
    lake = _lake(spark, root)
    return reports.country_mean_distance(
        reports.mean_distance(lake, _bands(spark, root)), reports.region_countries(lake, _codes(spark, root))
    )


def country_band_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per country-day, the mean fraction in every band."""
    return reports.country_band_profile(_lake(spark, root), _codes(spark, root))


def country_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Country-month report with country subtotals and a grand total."""
    return reports.country_month_rollup(_flagship(spark, root))


def band_level_cube(spark: SparkSession, root: str) -> DataFrame:
    """Cube of counts and mean fraction over country, level and band."""
    return reports.band_level_cube(_conformed(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean long-band fraction per country and day of week."""
    return reports.weekday_profile(_flagship(spark, root))


def fraction_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile per country and month."""
    return reports.fraction_percentiles(_flagship(spark, root))


def approx_fraction_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th percentile per country and month."""
    return reports.approx_fraction_quantiles(_flagship(spark, root))


def approx_regions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting regions per country and day."""
    return reports.approx_regions_daily(_flagship(spark, root))


def top_regions_monthly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k regions of each country with the most long-distance travel per month."""
    return reports.top_regions_monthly(_flagship(spark, root), k)


def region_monthly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean distance from home per region, ranked within its country."""
    lake = _lake(spark, root)
    return reports.region_monthly_distance(
        reports.mean_distance(lake, _bands(spark, root)), reports.region_home_country(lake)
    )


def rolling_7day_long_distance(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean of each region's long-band fraction."""
    return timeseries.rolling_mean(timeseries.region_day_values(_flagship(spark, root)), 7)


def country_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each country's mean long-band fraction."""
    return timeseries.day_over_day(reports.country_daily(_flagship(spark, root)))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each country's monthly mean from the month before."""
    return timeseries.month_over_month(reports.country_monthly(_flagship(spark, root)))


def baseline_change(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change of each region-day against the region's early-January baseline."""
    return timeseries.baseline_change(timeseries.region_day_values(_flagship(spark, root)))


def mobility_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Region-days far outside the region's previous four weeks."""
    return timeseries.anomalies(timeseries.region_day_values(_flagship(spark, root)))


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One current indicator value per region, day and indicator."""
    return _latest(spark, root)


def country_indicator_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily country series of every indicator."""
    return indicators.country_indicator_daily(_latest(spark, root), _codes(spark, root))


def mobility_vs_indicator(spark: SparkSession, root: str, indicator: str = "policy_stringency") -> DataFrame:
    """Per country, the correlation of daily mobility with a daily indicator."""
    series = indicators.indicator_series(_latest(spark, root), indicator)
    return reports.mobility_vs_indicator(reports.country_daily(_flagship(spark, root)), series)


def indicator_lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per country and lag 0-14 days, correlation of policy stringency with later mobility."""
    series = indicators.indicator_series(_latest(spark, root), "policy_stringency")
    return reports.indicator_lag_correlation(reports.country_daily(_flagship(spark, root)), series)


def indicator_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the least-squares line of mobility on policy stringency."""
    series = indicators.indicator_series(_latest(spark, root), "policy_stringency")
    return reports.indicator_regression(reports.country_daily(_flagship(spark, root)), series)


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Region-day-band keys stored more than once."""
    return quality.duplicate_keys_report(_conformed(spark, root))


def unmatched_countries(spark: SparkSession, root: str) -> DataFrame:
    """Lake country values that fail to join the dimension."""
    return quality.unmatched_countries(_lake(spark, root), _codes(spark, root))


def band_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Region-days of a release with missing bands or fractions not summing to one."""
    return quality.band_sum_check(_conformed(spark, root))


def region_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days a region went silent inside its reporting span."""
    return quality.region_day_gaps(_conformed(spark, root))


def country_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Reporting regions per country and day, by polygon level."""
    return quality.country_coverage_daily(_conformed(spark, root))


def level_fallback_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's regions published at the coarser level."""
    return quality.level_fallback_share(_conformed(spark, root), _codes(spark, root))


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per release file: volume, regions, day range, rejected and late rows."""
    return quality.file_audit(_lake(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Files whose polygon level a per-file inference would type differently."""
    return quality.schema_drift_report(_lake(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived more than a week after their day, per file and day."""
    return quality.late_rows_report(_conformed(spark, root))


def stale_regions(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Regions silent for more than ``days`` before the latest day."""
    return quality.stale_regions(_conformed(spark, root), days)


def region_directory(spark: SparkSession, root: str) -> DataFrame:
    """Current name, country and level of every region."""
    return quality.region_directory(_conformed(spark, root))


def dedupe_facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed lake rows without exact repeats."""
    return quality.dedupe_facts(_conformed(spark, root))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_ledger")


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zip_archives")


def extract_links(spark: SparkSession, root: str, css_class: str = listing.DOWNLOAD_CLASS) -> DataFrame:
    """Download links with the given class on every listing page, in document order."""
    return listing.extract_links(_pages(spark, root), css_class)


def skip_leading_links(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Listing links without each page's first ``n`` (documentation) links."""
    return links.skip_leading_links(listing.extract_links(_pages(spark, root)), n)


def build_manifest(spark: SparkSession, root: str, prefix: str = links.RELEASE_HOST) -> DataFrame:
    """Download URL and file name of every release link."""
    return links.build_manifest(links.skip_leading_links(listing.extract_links(_pages(spark, root))), prefix)


def new_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed release files not yet in the ledger, each once."""
    return ingest.release_candidates(_pages(spark, root), _ledger(spark, root))


def expand_archives(spark: SparkSession, root: str) -> DataFrame:
    """Members of the latest fetch of every archive, or an error row for unreadable ones."""
    return archives.expand_archives(_archives(spark, root))


def parse_csv_members(spark: SparkSession, root: str) -> DataFrame:
    """Text rows of every CSV member of the fetched archives."""
    return archives.parse_csv_members(_archives(spark, root))


def region_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Six mobility profiles of regions by k-means over band fractions."""
    return profiles.region_clusters(profiles.region_profiles(_conformed(spark, root)), k)


def similar_regions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five regions with the most similar travel profile, for every region."""
    return profiles.similar_regions(profiles.region_profiles(_conformed(spark, root)), k)


def mobility_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Four-week forecast of each country's daily long-distance fraction, with its latest policy level."""
    series = indicators.indicator_series(_latest(spark, root), "policy_stringency")
    return forecast.trend_weekday_forecast(reports.country_daily(_flagship(spark, root)), horizon_days, indicator_series=series)


def country_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly country report of long-distance travel."""
    return reports.country_weekly(_flagship(spark, root))


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Region-day-band values that a later release changed, with the size of the change."""
    return quality.restatement_changes(_conformed(spark, root))


def country_band_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per country, month and band, the shift of the mean fraction from the early-January baseline."""
    return reports.country_band_shift(_conformed(spark, root), _codes(spark, root))


def mobility_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How daily mobility varies with case numbers, campaigns and travel policy taken together."""
    daily = reports.country_daily(_flagship(spark, root))
    return drivers.mobility_drivers(daily, indicators.country_indicator_daily(_latest(spark, root), _codes(spark, root)))


def people_travel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per country-day, how far people travel from home and how many travel farthest."""
    lake, population = _lake(spark, root), read_table(spark, root, "region_population")
    return people.people_travel_daily(lake, _bands(spark, root), reports.region_countries(lake, _codes(spark, root)), population)


def region_model_series(spark: SparkSession, root: str) -> DataFrame:
    """Each region's daily mobility, population and health indicators, as input for epidemic models."""
    conformed, population = _conformed(spark, root), read_table(spark, root, "region_population")
    return model_series.model_series(conformed, quality.region_directory(conformed), population, _latest(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The mobility forecast's error and interval on the last four weeks, which it doesn't see."""
    return forecast.forecast_backtest(reports.country_daily(_flagship(spark, root)))
