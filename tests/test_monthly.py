"""The monthly run and its steps, against a made-up download site held in a folder."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from homerange.operators import reports, transform
from homerange.plans import downloads, ingest, monthly
from homerange.plans.reporting import read_days
from homerange.sinks.loads import read_current, replace_keys

LINK = '<a class="btn btn-outline resource-link track-download" href="/{}">x</a>'
COLUMNS = (
    "gadm_id", "gadm_name", "country", "polygon_level", "home_to_ping_distance_category",
    "distance_category_ping_fraction", "ds",
)


def packed(*rows: tuple) -> bytes:
    """An archive with one CSV member; each row gives region, country, fraction and day."""
    lines = [",".join(COLUMNS)] + [f"{r}_1,name,{c},2,100+,{x},{d}" for r, c, x, d in rows]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("m.csv", "\n".join(lines))
    return out.getvalue()


FEBRUARY = packed(("AAA.1", "AAA", 0.5, "2024-02-01"), ("BBB.1", "BBB", 0.25, "2024-02-02"), ("BBB.1", "BBB", "x", "2024-02-02"))
MARCH = packed(("AAA.1", "AAA", 0.125, "2024-03-01"), ("AAA.2", "AAA", 0.75, "2024-02-01"))


class Site:
    """Files by URL, and a note of every request."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(f"{folder}/files")
        os.makedirs(f"{folder}/asked")

        def opener(url: str, timeout: float) -> bytes:  # travels to the tasks, which can't import this module
            name = url.rsplit("/", 1)[1]
            tempfile.mkstemp(prefix=f"{name}-", dir=f"{folder}/asked")
            with open(f"{folder}/files/{name}", "rb") as file:
                return file.read()

        self.open = opener

    def put(self, name: str, content: bytes) -> None:
        with open(f"{self.folder}/files/{name}", "wb") as file:
            file.write(content)

    def asked(self) -> dict[str, int]:
        names = [name.rsplit("-", 1)[0] for name in os.listdir(f"{self.folder}/asked")]
        return {name: names.count(name) for name in names}


@pytest.fixture
def base(scratch_dir):
    return tempfile.mkdtemp(prefix="monthly-", dir=scratch_dir)


def listing(spark, *names):
    html = "".join(LINK.format(name) for name in ("guide.pdf", "terms.pdf", *names))
    return spark.createDataFrame([(1, html), (2, html)], "page_id long, html string")


def places(spark, base) -> monthly.Places:
    with open(f"{base}/codes.csv", "w") as file:
        file.write('country_name,alpha_2_code,alpha_3_code\n"Alpha, Land",AA,AAA\nBeta,NA,BBB\n')
    names = ("store", "lake", "quarantine", "errors", "ledger", "work", "long_distance", "country_daily", "country_monthly")
    return monthly.Places(f"{base}/codes.csv", **{name: f"{base}/{name}" for name in names})


def test_downloads_from_listing_to_store(spark, base):
    site = Site(f"{base}/site")
    site.put("feb.zip", FEBRUARY)
    site.put("cut.zip", MARCH[:60])
    wanted = ingest.release_candidates(listing(spark, "feb.zip", "cut.zip", "gone.zip"), spark.createDataFrame([], "file_name string"))
    run = lambda: {r.file_name: r for r in downloads.download_releases(spark, wanted, f"{base}/store", site.open, delay_seconds=0).collect()}
    first = run()
    assert bytes(first["feb.zip"].content) == FEBRUARY and first["feb.zip"].error is None
    assert all(first[name].content is None and first[name].error for name in ("cut.zip", "gone.zip"))
    assert site.asked() == {"feb.zip": 1, "cut.zip": 4, "gone.zip": 1}  # a missing file isn't asked for again
    site.put("cut.zip", MARCH)
    second = run()
    assert bytes(second["cut.zip"].content) == MARCH and bytes(second["feb.zip"].content) == FEBRUARY
    assert site.asked() == {"feb.zip": 1, "cut.zip": 5, "gone.zip": 2}
    stored = downloads.archive_store(spark, f"{base}/store")
    assert sorted(r.file_name for r in stored.collect()) == ["cut.zip", "feb.zip"]


def test_pages_are_downloaded_or_reported(spark, base):
    site = Site(f"{base}/site")
    site.put("page", "<p>é</p>".encode())
    assert downloads.download_pages(spark, ["https://h/page"], site.open).first().html == "<p>é</p>"
    with pytest.raises(Exception, match="no-page"):
        downloads.download_pages(spark, ["https://h/no-page"], site.open).collect()


def load(spark, base, content: bytes, run: int) -> ingest.LakePaths:
    paths = ingest.LakePaths(f"{base}/lake", f"{base}/q", f"{base}/e", f"{base}/s{run}")
    archives = spark.createDataFrame([("a.zip", datetime(2024, 1, run), bytearray(content))], "file_name string, fetched_at timestamp, content binary")
    ingest.load_archives(spark, archives, paths)
    return paths


def test_a_rewrite_leaves_nothing_of_the_rows_before(spark, base):
    counts = []
    bad = packed(("AAA.1", "AAA", "x", "2024-02-01"))
    for run, content in enumerate((FEBRUARY[:50], FEBRUARY, bad, FEBRUARY[:50], MARCH, packed()), 1):
        paths = load(spark, base, content, run)
        tables = ingest.read_lake(spark, paths.lake), ingest.read_quarantine(spark, paths.quarantine), ingest.read_errors(spark, paths.errors)
        counts.append(tuple(table.count() for table in tables))
    assert counts == [(0, 0, 1), (2, 1, 0), (0, 1, 0), (0, 1, 1), (2, 0, 0), (0, 0, 0)]


def test_rows_of_an_unfinished_write_are_not_seen(spark, base):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    replace_keys(rows, rows.select("k"), f"{base}/t")
    rows.write.parquet(f"{base}/t/load=stopped")
    replace_keys(rows.where("k = 3"), spark.createDataFrame([(1,), (3,)], "k long"), f"{base}/t")
    assert [tuple(r) for r in read_current(spark, f"{base}/t", rows.schema, ["k"]).collect()] == [(2, "b")]


def contents(spark, at: monthly.Places) -> dict[str, list]:
    tables = {
        "lake": ingest.read_lake(spark, at.lake),
        "quarantine": ingest.read_quarantine(spark, at.quarantine),
        "ledger": spark.read.parquet(at.ledger).select("file_name").distinct(),
        "long_distance": read_days(spark, at.long_distance),
        "country_daily": monthly.read_country_daily(spark, at),
        "country_monthly": monthly.read_country_monthly(spark, at),
    }
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def files(base: str) -> set[str]:
    return {f"{folder}/{name}" for folder, _, names in os.walk(base) for name in names if "/site/" not in folder}


def test_monthly_run_can_stop_anywhere(spark, scratch_dir, monkeypatch):
    results = []
    steps = [None, (ingest, "replace_keys"), (ingest, "append_ledger"), (monthly, "refresh_long_distance"), (monthly, "refresh_reports")]
    for step in steps:
        base = tempfile.mkdtemp(prefix="monthly-", dir=scratch_dir)
        at, site = places(spark, base), Site(f"{base}/site")
        site.put("feb.zip", FEBRUARY)
        monthly.monthly_run(spark, listing(spark, "feb.zip"), at, site.open, 0)
        site.put("mar.zip", MARCH)
        pages = listing(spark, "feb.zip", "mar.zip")
        if step:
            with monkeypatch.context() as patch:
                patch.setattr(*step, lambda *a, **k: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    monthly.monthly_run(spark, pages, at, site.open, 0)
        monthly.monthly_run(spark, pages, at, site.open, 0)
        results.append(contents(spark, at))
        if not step:
            before = files(base)
            monthly.monthly_run(spark, pages, at, site.open, 0)
            assert files(base) == before
    assert all(result == results[0] for result in results)
    assert len(results[0]["lake"]) == 4 and len(results[0]["quarantine"]) == 1
    february = [r for r in monthly.read_country_daily(spark, at).collect() if r.ds == date(2024, 2, 1)]
    assert [tuple(r) for r in february] == [("AAA", "Alpha, Land", date(2024, 2, 1), 2, 0.625, 0.5, 0.75)]
    again = transform.long_distance(monthly.whole_lake(spark, at), spark.read.csv(at.countries, header=True))
    assert sorted(map(str, reports.country_daily(again).collect())) == results[0]["country_daily"]


def test_a_day_that_loses_its_rows_leaves_every_table(spark, base):
    at, site = places(spark, base), Site(f"{base}/site")
    site.put("feb.zip", FEBRUARY)
    monthly.monthly_run(spark, listing(spark, "feb.zip"), at, site.open, 0)
    paths = ingest.LakePaths(at.lake, at.quarantine, at.errors, f"{base}/again")
    changed = packed(("AAA.1", "AAA", 0.5, "2024-03-05"))
    ingest.load_archives(spark, spark.createDataFrame([("feb.zip", datetime(2024, 3, 1), bytearray(changed))], "file_name string, fetched_at timestamp, content binary"), paths)
    monthly.refresh_long_distance(spark, at)
    monthly.refresh_reports(spark, at)
    assert [r.ds for r in read_days(spark, at.long_distance).collect()] == [date(2024, 3, 5)]
    assert [r.ds for r in monthly.read_country_daily(spark, at).collect()] == [date(2024, 3, 5)]
    assert [r.month for r in monthly.read_country_monthly(spark, at).collect()] == [date(2024, 3, 1)]


def test_command_line(spark, base, capsys):
    at, site = places(spark, base), Site(f"{base}/site")
    site.put("feb.zip", FEBRUARY)
    site.put("page", listing(spark, "feb.zip", "gone.zip").first().html.encode())
    options = [part for name, value in vars(at).items() if value for part in (f"--{name.replace('_', '-')}", value)]
    monthly.main(["--page-url", f"file://{base}/site/files/page", "--site", f"file://{base}/site/files", *options])
    assert monthly.read_country_daily(spark, at).agg(F.sum("regions")).first()[0] == 2
    assert "gone.zip" in capsys.readouterr().out
