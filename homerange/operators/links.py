"""From listing links to the release files still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerange.functions.columns import file_last_segment
from homerange.operators.joins import broadcast_if_small

# Host that release hrefs on the listing pages are relative to.
RELEASE_HOST = "https://releases.example"


def skip_leading_links(links: DataFrame, n: int = 2) -> DataFrame:
    """Drop the first ``n`` matches of every page; positions keep their numbers."""
    return links.filter(F.col("pos") >= n)


def build_manifest(links: DataFrame, prefix: str = RELEASE_HOST) -> DataFrame:
    """Download URL (prefix + href, as plain text) and file name (text after the last '/')."""
    return links.select(
        "page_id",
        "pos",
        "href",
        F.concat(F.lit(prefix), F.col("href")).alias("file_url"),
        file_last_segment("href").alias("file_name"),
    )


def new_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Named release files not in the ledger, each once (smallest page and position wins).

    The ledger is reduced to distinct names first; it is broadcast when its
    estimated size allows, otherwise the anti join shuffles both sides.
    The same archive listed on several pages is kept once with a
    ``row_number`` that Spark limits per map task before its shuffle.
    """
    known = broadcast_if_small(ledger.select("file_name").distinct())
    named = manifest.filter(F.col("file_name").isNotNull() & (F.col("file_name") != ""))
    unseen = named.join(known, "file_name", "left_anti")
    first = Window.partitionBy("file_name").orderBy("page_id", "pos")
    once = unseen.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
    return once.select("page_id", "pos", "href", "file_url", "file_name")


# Reference SQL (DuckDB dialect) for the link steps after extraction,
# reading extracted links from a view named ``links``.
SKIP_LEADING_LINKS_SQL = "SELECT page_id, pos, href FROM links WHERE pos >= 2"

BUILD_MANIFEST_SQL = (
    "SELECT page_id, pos, href, 'https://releases.example' || href AS file_url, "
    "regexp_extract(href, '[^/]*$') AS file_name FROM (" + SKIP_LEADING_LINKS_SQL + ")"
)

NEW_FILES_SQL = (
    "SELECT page_id, pos, href, file_url, file_name FROM (SELECT *, row_number() OVER (PARTITION BY file_name "
    "ORDER BY page_id, pos) AS n FROM (" + BUILD_MANIFEST_SQL + ") WHERE file_name IS NOT NULL AND file_name <> '' "
    "AND file_name NOT IN (SELECT file_name FROM ingest_ledger)) WHERE n = 1"
)
