"""Release listing pages: download links with a given class, in document order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Class list that marks a release download anchor on the listing pages.
DOWNLOAD_CLASS = "btn btn-outline resource-link track-download"


def _anchor_hrefs(html: str | None, tokens: list[str]) -> list[str | None]:
    """``href`` of every ``<a>`` whose class tokens equal ``tokens``, in document order.

    The standard-library HTML parser skips comments and script bodies,
    accepts single and double quotes and decodes character references in
    attribute values. An anchor without ``href`` contributes None, so it
    still takes a position.
    """
    from html.parser import HTMLParser

    found: list[str | None] = []

    class _Anchors(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag != "a":
                return
            first: dict[str, str] = {}
            for name, value in attrs:
                first.setdefault(name, value or "")
            if "class" in first and first["class"].split() == tokens:
                found.append(first.get("href"))

        handle_startendtag = handle_starttag

    if html:
        parser = _Anchors(convert_charrefs=True)
        parser.feed(html)
        parser.close()
    return found


def extract_links(pages: DataFrame, css_class: str = DOWNLOAD_CLASS) -> DataFrame:
    """One row per matching anchor: ``page_id``, 0-based ``pos`` among matches, ``href``.

    Pages are parsed in Arrow batches by a pandas UDF, one page per call of
    the parser, so the work spreads over the pages' partitions; the
    positions come from ``posexplode`` of the per-page list.
    """
    tokens = css_class.split()

    @pandas_udf("array<string>")
    def hrefs(html: pd.Series) -> pd.Series:
        return html.map(lambda h: _anchor_hrefs(h, tokens))

    exploded = pages.select("page_id", F.posexplode(hrefs("html")).alias("pos", "href"))
    return exploded.select(F.col("page_id").cast("long"), F.col("pos").cast("int"), "href")
