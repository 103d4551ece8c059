"""The monthly run: from listing pages to up-to-date report tables.

The run has four steps. Each works out what is left to do from the tables themselves, so a run that stopped
anywhere is started again in the same way, and one without new releases changes nothing:

1. download the releases that the store and the ledger lack,
2. load stored archives that the ledger lacks into the lake,
3. rebuild the days of the long-distance table that newly loaded archives touch, from the whole lake,
4. rebuild the months of the country reports in which days were rebuilt.

    python -m homerange.plans.monthly --page-url https://releases.example/mobility --countries country_codes.csv \\
        --store /lake/archives --lake /lake/movement --quarantine /lake/quarantine --errors /lake/errors \\
        --ledger /lake/ledger --work /lake/work --long-distance /reports/long_distance \\
        --country-daily /reports/country_daily --country-monthly /reports/country_monthly
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerange.functions.columns import month_start
from homerange.operators import reports
from homerange.operators.links import RELEASE_HOST
from homerange.operators.transform import FACT_COLUMNS
from homerange.plans import ingest
from homerange.plans.downloads import archive_store, download_pages, download_releases
from homerange.plans.reporting import LONG_DISTANCE_SCHEMA, read_days, rebuild_days, touched_days
from homerange.sinks.loads import last_load, read_current, read_loads, read_stored, replace_keys
from homerange.sinks.tables import read_table_or_empty
from homerange.sources.country_codes import scan_country_codes
from homerange.sources.lake import LAKE_SCHEMA, scan_lake
from homerange.sources.tables import schema_of

LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


DAILY_SCHEMA = schema_of(
    country="string", country_name="string", ds="date", regions="long", mean_fraction="double", min_fraction="double",
    max_fraction="double", month="date",
)
MONTHLY_SCHEMA = schema_of(
    country="string", country_name="string", month="date", days="long", regions="long", mean_fraction="double"
)


@dataclass(frozen=True)
class Places:
    """Where the monthly run finds and keeps its tables."""

    countries: str  # CSV file with a header
    store: str
    lake: str
    quarantine: str
    errors: str
    ledger: str
    work: str  # intermediate results, in a new folder per run
    long_distance: str
    country_daily: str
    country_monthly: str
    earlier_lake: str | None = None  # lake files converted before the first run


def whole_lake(spark: SparkSession, places: Places) -> DataFrame:
    """Every movement row, as text: earlier lake files and the archives loaded since."""
    loaded = ingest.read_lake(spark, places.lake).select(
        *[F.col(name).cast(LAKE_SCHEMA[name].dataType).alias(name) for name in FACT_COLUMNS]
    )
    if places.earlier_lake is None:
        return loaded
    return scan_lake(spark, places.earlier_lake).select(*FACT_COLUMNS).unionByName(loaded)


def load_new_archives(spark: SparkSession, pages: DataFrame, places: Places, site: str = RELEASE_HOST) -> None:
    """Load listed archives that are stored but not in the ledger."""
    ledger = read_table_or_empty(spark, places.ledger, LEDGER_SCHEMA)
    names = ingest.release_candidates(pages, ledger, prefix=site).select("file_name")
    waiting = archive_store(spark, places.store).join(names, "file_name", "left_semi")
    if waiting.select("file_name").isEmpty():
        return
    paths = ingest.LakePaths(places.lake, places.quarantine, places.errors, f"{places.work}/{uuid.uuid4().hex}", places.ledger)
    ingest.load_archives(spark, waiting, paths)


def refresh_long_distance(spark: SparkSession, places: Places, rebuild: bool = False) -> None:
    """Rebuild the days on which archives loaded since the last refresh have, or had, rows.

    The table is partitioned by day and sorted by country. A day left without rows has none in the table. The first
    refresh, and one with ``rebuild``, covers all days.
    """
    latest, _ = last_load(spark, places.lake)
    _, covered = last_load(spark, places.long_distance)
    lake = whole_lake(spark, places)
    if covered is None or rebuild:
        stored = read_days(spark, places.long_distance).select(F.col("ds").cast("string"))
        days = touched_days(lake.select("ds").union(stored))
    elif latest > covered:
        changed = read_loads(spark, places.lake, ingest.KEY_SCHEMA).filter(F.col("number") > covered).select(*ingest.LAKE_KEY)
        rows = read_stored(spark, places.lake, ingest.LAKE_RECORD_SCHEMA).join(changed.distinct(), [*ingest.LAKE_KEY], "left_semi")
        days = touched_days(rows.select(F.col("ds").cast("string")))
    else:
        return
    rebuild_days(lake, scan_country_codes(spark, places.countries), days, places.long_distance, source=latest)


def refresh_reports(spark: SparkSession, places: Places) -> None:
    """Rebuild both country reports for the months in which days were rebuilt since their last refresh."""
    latest, _ = last_load(spark, places.long_distance)
    day = T.StructType([LONG_DISTANCE_SCHEMA["ds"]])
    days = read_loads(spark, places.long_distance, day).withColumn("month", month_start("ds"))
    flagship = read_days(spark, places.long_distance)
    daily = lambda rows: reports.country_daily(rows).withColumn("month", month_start("ds"))
    for path, schema, report in (
        (places.country_daily, DAILY_SCHEMA, daily),
        (places.country_monthly, MONTHLY_SCHEMA, reports.country_monthly),
    ):
        covered = last_load(spark, path)[1] or 0
        if latest > covered:
            months = days.filter(F.col("number") > covered).select("month").distinct()
            rows = flagship.withColumn("month", month_start("ds")).join(F.broadcast(months), "month", "left_semi").drop("month")
            replace_keys(report(rows).select(*schema.fieldNames()), months, path, ("month",), source=latest)


def read_country_daily(spark: SparkSession, places: Places) -> DataFrame:
    return read_current(spark, places.country_daily, DAILY_SCHEMA, ("month",)).drop("month")


def read_country_monthly(spark: SparkSession, places: Places) -> DataFrame:
    return read_current(spark, places.country_monthly, MONTHLY_SCHEMA, ("month",))


def monthly_run(
    spark: SparkSession,
    pages: DataFrame,
    places: Places,
    opener: Callable[[str, float], bytes] | None = None,
    delay_seconds: float = 30.0,
    rebuild: bool = False,
    site: str = RELEASE_HOST,
) -> DataFrame:
    """Run all steps for the releases on ``pages``; returns the releases that could not be downloaded.

    The links on the pages are relative to ``site``.
    """
    ledger = read_table_or_empty(spark, places.ledger, LEDGER_SCHEMA)
    wanted = ingest.release_candidates(pages, ledger, prefix=site).select("file_name", "file_url")
    attempted = download_releases(spark, wanted, places.store, opener, delay_seconds=delay_seconds).drop("content")
    failed = attempted.filter(F.col("error").isNotNull()).collect()
    load_new_archives(spark, pages, places, site)
    refresh_long_distance(spark, places, rebuild)
    refresh_reports(spark, places)
    return spark.createDataFrame(failed, attempted.schema)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="homerange.plans.monthly", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--page-url", action="append", help="URL of a listing page; may be repeated")
    source.add_argument("--pages", help="Parquet table of listing pages (page_id, html)")
    for place in fields(Places):
        parser.add_argument(f"--{place.name.replace('_', '-')}", required=place.name != "earlier_lake")
    parser.add_argument("--site", default=RELEASE_HOST, help="what the links on the pages are relative to")
    parser.add_argument("--rebuild", action="store_true", help="rebuild every day, as after a change of the countries")
    args = vars(parser.parse_args(argv))

    spark = SparkSession.builder.appName("homerange-monthly").getOrCreate()
    urls, pages, rebuild, site = (args.pop(name) for name in ("page_url", "pages", "rebuild", "site"))
    if urls:
        pages = f"{args['work']}/pages-{uuid.uuid4().hex}"
        download_pages(spark, urls).write.parquet(pages)
    listing = spark.read.parquet(pages)
    for release in monthly_run(spark, listing, Places(**args), rebuild=rebuild, site=site).collect():
        print(f"not downloaded: {release.file_url}: {release.error}")


if __name__ == "__main__":
    main()
