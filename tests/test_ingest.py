from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from homerange.operators import links
from homerange.plans import ingest, jobs
from homerange.sources import archives, listing
from homerange.sources.fetch import fetch_resources
from homerange.sources.tables import read_table
from conftest import assert_matches_sql, assert_same_rows, data_root, duck_for

CLS = "btn btn-outline resource-link track-download"


def _pages(spark, *htmls):
    return spark.createDataFrame([(i, f"https://x/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")


def test_extract_links_edge_cases(spark):
    html = (
        f'<a class="{CLS}" href="/a.zip">a</a>'
        '<a class="btn resource-link btn-outline track-download" href="/reordered.zip">x</a>'
        f'<a class="{CLS} extra" href="/extra.zip">x</a>'
        f'<a class="{CLS}">no href</a>'
        f'<a class="{CLS}" href="/b.zip?x=1&amp;y=2">b</a>'
        f'<!-- <a class="{CLS}" href="/commented.zip">c</a> -->'
        f"<a href='/single.zip' class='{CLS}'>s</a>"
        f'<A CLASS="  btn  btn-outline\tresource-link track-download " HREF="/spaced.zip">u</A>'
    )
    out = listing.extract_links(_pages(spark, html, "<p>none</p>", None)).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.href) for r in out] == [
        (0, 0, "/a.zip"),
        (0, 1, None),
        (0, 2, "/b.zip?x=1&y=2"),
        (0, 3, "/single.zip"),
        (0, 4, "/spaced.zip"),
    ]


def test_skip_and_manifest_per_page(spark):
    def page(n):
        return "".join(f'<a class="{CLS}" href="/d/f{i}.zip">f</a>' for i in range(n))

    extracted = listing.extract_links(_pages(spark, page(0), page(2), page(3), f'<a class="{CLS}" href="/a/">x</a>' * 3))
    manifest = links.build_manifest(links.skip_leading_links(extracted), "https://h")
    rows = sorted((r.page_id, r.pos, r.file_url, r.file_name) for r in manifest.collect())
    assert rows == [(2, 2, "https://h/d/f2.zip", "f2.zip"), (3, 2, "https://h/a/", "")]


def test_new_files_dedupes_and_skips_ledger(spark):
    manifest = spark.createDataFrame(
        [(2, 5, "/x/a.zip", "u", "a.zip"), (1, 9, "/y/a.zip", "u", "a.zip"), (1, 3, "/b.zip", "u", "b.zip"),
         (1, 4, None, None, None), (1, 6, "/c/", "u", ""), (3, 2, "/B.zip", "u", "B.zip")],
        "page_id long, pos int, href string, file_url string, file_name string",
    )
    ledger = spark.createDataFrame([("b.zip",), ("b.zip",)], "file_name string")
    got = sorted((r.file_name, r.page_id, r.pos) for r in links.new_files(manifest, ledger).collect())
    assert got == [("B.zip", 3, 2), ("a.zip", 1, 9)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_link_steps_match_sql(spark, scale):
    root = data_root(scale)
    con = duck_for(root)
    extracted = jobs.extract_links(spark, root).toPandas()
    con.register("links", extracted)
    assert_matches_sql(jobs.skip_leading_links(spark, root), con, links.SKIP_LEADING_LINKS_SQL)
    assert_matches_sql(jobs.build_manifest(spark, root), con, links.BUILD_MANIFEST_SQL)
    assert_matches_sql(jobs.new_files(spark, root), con, links.NEW_FILES_SQL)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def _archives_df(spark, rows):
    return spark.createDataFrame(
        [(n, f"https://h/{n}", datetime(2024, 4, 1, h), c) for n, h, c in rows],
        "file_name string, url string, fetched_at timestamp, content binary",
    )


def test_archive_parsing_dialect(spark):
    header = "ds,distance_category_ping_fraction,country,polygon_level,gadm_id,gadm_name,home_to_ping_distance_category"
    body = (
        "﻿" + header + "\r\n"
        '2024-01-02,0.5,AAA, 2,A.1_1,"Name, with comma","(0, 10)"\r\n'
        '2024-01-03,NaN,AAA,2,A.2_1,"He said ""hi""",100+\r\n'
        '2024-01-04,,,2.0,A.3_1,"two\r\nlines",0\r\n'
    ).encode("utf-8")
    good = _zip({"dir/": b"", "m.CSV": body, "README.txt": b"x", "only_header.csv": header.encode()})
    df = _archives_df(spark, [("a.zip", 1, good), ("bad.zip", 1, good[:40]), ("a.zip", 0, _zip({}))])
    members = sorted((r.file_name, r.member, r.error is None) for r in archives.expand_archives(df).collect())
    assert members == [
        ("a.zip", "README.txt", True), ("a.zip", "m.CSV", True), ("a.zip", "only_header.csv", True),
        ("bad.zip", None, False),
    ]
    rows = archives.parse_csv_members(df).orderBy("gadm_id").collect()
    assert [r.gadm_name for r in rows] == ["Name, with comma", 'He said "hi"', "two\r\nlines"]
    assert [r.polygon_level for r in rows] == [" 2", "2", "2.0"]
    assert [r.distance_category_ping_fraction for r in rows] == ["0.5", "NaN", None]
    assert rows[2].country is None and rows[0].home_to_ping_distance_category == "(0, 10)"
    typed = ingest.type_records(archives.parse_csv_members(df))
    reasons = sorted((r.gadm_id, r.reject_reason) for r in typed.collect())
    assert reasons == [("A.1_1", None), ("A.2_1", "distance_category_ping_fraction"),
                       ("A.3_1", "distance_category_ping_fraction")]


def test_csv_round_trip_of_lake_rows(spark):
    lake = read_table(spark, data_root("sf0.001"), "movement_lake")
    rows = [r for r in lake.collect()]
    cols = list(archives.RECORD_COLUMNS)
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(list(reversed(cols)))
    for r in rows:
        writer.writerow(["" if r[c] is None else (repr(r[c]) if isinstance(r[c], float) else r[c]) for c in reversed(cols)])
    df = _archives_df(spark, [("r.zip", 1, _zip({"rows.csv": buf.getvalue().encode()}))])
    got = archives.parse_csv_members(df).select(*cols).collect()
    expected = [
        tuple(None if r[c] in (None, "") else (repr(r[c]) if isinstance(r[c], float) else r[c]) for c in cols)
        for r in rows
    ]
    assert_same_rows([tuple(g) for g in got], expected)


def _paths(base):
    return ingest.LakePaths(f"{base}/lake", f"{base}/q", f"{base}/e", f"{base}/s1", f"{base}/ledger")


def test_ingest_rerun_adds_nothing_and_laws_hold(spark, scratch_dir):
    root = data_root("sf0.01")
    base = tempfile.mkdtemp(prefix="ingest-", dir=scratch_dir)
    read_table(spark, root, "ingest_ledger").write.parquet(f"{base}/ledger")
    pages, arch = read_table(spark, root, "listing_pages"), read_table(spark, root, "zip_archives")
    first = ingest.ingest_releases(spark, pages, arch, spark.read.parquet(f"{base}/ledger"), _paths(base)).count()
    lake_rows = spark.read.parquet(f"{base}/lake").count()
    rejected = spark.read.parquet(f"{base}/q").count()
    assert first == lake_rows > 0
    second_paths = ingest.LakePaths(f"{base}/lake", f"{base}/q", f"{base}/e", f"{base}/s2", f"{base}/ledger")
    second = ingest.ingest_releases(spark, pages, arch, spark.read.parquet(f"{base}/ledger"), second_paths)
    assert second.count() == 0
    assert spark.read.parquet(f"{base}/lake").count() == lake_rows
    candidates = ingest.release_candidates(pages, read_table(spark, root, "ingest_ledger")).select("file_name")
    records = archives.parse_csv_members(arch.join(candidates, "file_name", "left_semi")).count()
    assert lake_rows + rejected == records


def test_write_lake_replaces_only_written_members(spark, scratch_dir):
    arch = read_table(spark, data_root("sf0.01"), "zip_archives")
    rows = ingest.typed_archive_rows(arch)
    lake = tempfile.mkdtemp(prefix="lake-", dir=scratch_dir) + "/lake"
    ingest.write_lake(rows, lake)
    total = ingest.read_lake(spark, lake).count()
    one = rows.filter(F.col("member") == "movement_1.csv")
    ingest.write_lake(one, lake)
    ingest.write_lake(rows, lake)
    assert ingest.read_lake(spark, lake).count() == total == rows.count()


def test_fetch_resources_retries_and_refuses(spark, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="fetch-", dir=scratch_dir), "page.html")
    with open(path, "wb") as f:
        f.write(b"<html>ok</html>")
    urls = spark.createDataFrame([(f"file://{path}",), (f"file://{path}.missing",), ("ftp://h/x",)], "url string")
    got = {r.url: r for r in fetch_resources(urls, retries=2, delay_seconds=0.0).collect()}
    assert bytes(got[f"file://{path}"].content) == b"<html>ok</html>" and got[f"file://{path}"].attempts == 1
    missing = got[f"file://{path}.missing"]
    assert missing.content is None and missing.error and missing.attempts == 3
    assert got["ftp://h/x"].attempts == 0 and got["ftp://h/x"].error.startswith("refused")


def test_fetch_retries_until_success_with_injected_opener(spark):
    calls_dir = tempfile.mkdtemp(prefix="calls-", dir="/tmp")

    def flaky(url, timeout):
        # Fails on the first two calls for each URL, then returns fixed bytes.
        marker = os.path.join(calls_dir, str(abs(hash(url))))
        count = len(os.listdir(marker)) if os.path.isdir(marker) else 0
        os.makedirs(os.path.join(marker, str(count)))
        if count < 2:
            raise OSError("temporary failure")
        return b"payload"

    urls = spark.createDataFrame([("https://example.invalid/a.zip",)], "url string")
    row = fetch_resources(urls, retries=3, delay_seconds=0.0, opener=flaky).collect()[0]
    assert bytes(row.content) == b"payload" and row.error is None and row.attempts == 3


def test_manifest_names_keep_query_strings(spark):
    extracted = spark.createDataFrame(
        [(1, 2, "/a/b.zip"), (1, 3, "/a/b.zip?x=1"), (1, 4, "/a/"), (1, 5, None), (1, 6, "plain.zip")],
        "page_id long, pos int, href string",
    )
    got = {r.pos: (r.file_url, r.file_name) for r in links.build_manifest(extracted, "https://h").collect()}
    assert got == {
        2: ("https://h/a/b.zip", "b.zip"),
        3: ("https://h/a/b.zip?x=1", "b.zip?x=1"),
        4: ("https://h/a/", ""),
        5: (None, None),
        6: ("https://hplain.zip", "plain.zip"),
    }


def test_same_member_name_in_two_archives_is_kept_twice(spark, scratch_dir):
    body = (
        "gadm_id,gadm_name,country,polygon_level,home_to_ping_distance_category,distance_category_ping_fraction,ds\n"
        "A.1_1,a,AAA,2,100+,0.5,2024-01-02\n"
    ).encode()
    df = _archives_df(spark, [("one.zip", 1, _zip({"m.csv": body})), ("two.zip", 1, _zip({"m.csv": body}))])
    lake = tempfile.mkdtemp(prefix="lake-", dir=scratch_dir) + "/lake"
    rows = ingest.typed_archive_rows(df)
    ingest.write_lake(rows, lake)
    ingest.write_lake(rows, lake)
    got = sorted((r.archive, r.member) for r in ingest.read_lake(spark, lake).collect())
    assert got == [("one.zip", "m.csv"), ("two.zip", "m.csv")]


def test_a_damaged_member_keeps_the_whole_archive_out_and_long_fields_are_read(spark):
    import io
    import zipfile
    from datetime import datetime

    from homerange.sources.archives import archive_records, expand_archives

    def packed(text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            archive.writestr("a.csv", text)
        return out.getvalue()

    rows = "gadm_id,gadm_name\n" + "R1,name\n" * 30000
    damaged = bytearray(packed(rows + "R2,last\n"))
    at = damaged.find(b"R2,last")
    damaged[at : at + 2] = b"XX"  # the checksum no longer fits
    long = packed("gadm_id,gadm_name\nR1," + "n" * 200_000 + "\nR2,b\n")
    archives = spark.createDataFrame(
        [("bad.zip", datetime(2024, 1, 1), damaged), ("long.zip", datetime(2024, 1, 1), bytearray(long))],
        "file_name string, fetched_at timestamp, content binary",
    )
    found = archive_records(archives).groupBy("file_name").agg(
        F.count("gadm_id").alias("rows"), F.count("error").alias("errors"), F.max(F.length("gadm_name")).alias("longest")
    )
    assert {tuple(r) for r in found.collect()} == {("bad.zip", 0, 1, None), ("long.zip", 2, 0, 200_000)}
    assert expand_archives(archives).where("error IS NOT NULL").select("file_name").first().file_name == "bad.zip"
