from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from homerange.operators import quality, reports, transform
from homerange.plans import ingest
from homerange.plans.reporting import FLAGSHIP_COLUMNS, read_by_name
from homerange.sources.lake import LAKE_COLUMNS, LAKE_SCHEMA
from homerange.sources.tables import read_table
from homerange.streaming import lake_stream
from conftest import assert_same_rows, data_root


def _release_order(names):
    return sorted(names, key=lambda n: (n.split("distribution-")[-1], n))


def _land_lake(root, landing, start, stop, table):
    """Write release files aside, then rename them into the watched folder in release order."""
    names = _release_order(table.column("file_name").unique().to_pylist())
    for i, name in enumerate(names[start:stop], start):
        rows = table.filter(pc.equal(table.column("file_name"), name))
        aside = os.path.join(root, f"aside-{i:05d}.parquet")
        pq.write_table(rows, aside)
        os.rename(aside, os.path.join(landing, f"{i:05d}.parquet"))
    return len(names)


def test_lake_streams_equal_batch_after_restarts(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    source = data_root("sf0.001")
    table = pq.read_table(f"{source}/movement_lake.parquet").select(list(LAKE_COLUMNS))
    codes = read_table(spark, source, "country_codes")
    total = len(table.column("file_name").unique())

    targets = {name: os.path.join(root, name) for name in ("flagship", "daily", "distinct")}

    def run_all():
        lake_stream.refresh_long_distance(spark, landing, codes, targets["flagship"], targets["flagship"] + "-cp")
        lake_stream.country_daily_stream(spark, landing, codes, targets["daily"], targets["daily"] + "-cp")
        lake_stream.stream_dedupe_facts(spark, landing, targets["distinct"], targets["distinct"] + "-cp")

    half = total // 2
    _land_lake(root, landing, 0, half, table)
    run_all()
    _land_lake(root, landing, half, total, table)
    run_all()
    run_all()

    lake = spark.read.parquet(f"{source}/movement_lake.parquet")
    flagship = transform.long_distance(lake, codes)
    got = [tuple(r) for r in read_by_name(spark, targets["flagship"], FLAGSHIP_COLUMNS).collect()]
    assert_same_rows(got, [tuple(r) for r in flagship.collect()])
    daily_cols = ("country", "country_name", "ds", "regions", "mean_fraction", "min_fraction", "max_fraction")
    got = [tuple(r) for r in read_by_name(spark, targets["daily"], daily_cols).collect()]
    assert_same_rows(got, [tuple(r) for r in reports.country_daily(flagship).collect()])
    got = [tuple(r) for r in read_by_name(spark, targets["distinct"], transform.FACT_COLUMNS).collect()]
    assert_same_rows(got, [tuple(r) for r in quality.dedupe_facts(transform.conform_schema(lake)).collect()])


def test_archive_stream_skips_ledgered_names_and_restarts(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="archive-stream-", dir=scratch_dir)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    source = data_root("sf0.01")
    archives = pq.read_table(f"{source}/zip_archives.parquet").sort_by("fetched_at")
    paths = ingest.LakePaths(*(os.path.join(root, n) for n in ("lake", "q", "e", "staging", "ledger")))
    read_table(spark, source, "ingest_ledger").write.parquet(paths.ledger)
    for i in range(archives.num_rows):
        aside = os.path.join(root, f"aside-{i}.parquet")
        pq.write_table(archives.slice(i, 1), aside)
        os.rename(aside, os.path.join(landing, f"{i:05d}.parquet"))
        if i == 1:
            lake_stream.ingest_archives_stream(spark, landing, paths, os.path.join(root, "cp"))
    lake_stream.ingest_archives_stream(spark, landing, paths, os.path.join(root, "cp"))
    lake_stream.ingest_archives_stream(spark, landing, paths, os.path.join(root, "cp"))
    got = ingest.read_lake(spark, paths.lake)
    ledgered = read_table(spark, source, "ingest_ledger").select("file_name")
    fresh = read_table(spark, source, "zip_archives").join(ledgered, "file_name", "left_anti")
    expected = ingest.typed_archive_rows(fresh)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    names = {r.file_name for r in spark.read.parquet(paths.ledger).collect()}
    assert {r.archive for r in got.select("archive").distinct().collect()} <= names
    assert got.filter(F.col("archive").isin(*[r.file_name for r in ledgered.collect()])).count() == 0


def test_distinct_rows_are_emitted_once_without_state(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="distinct-", dir=scratch_dir)
    landing, target, checkpoint = (os.path.join(root, n) for n in ("landing", "target", "checkpoint"))
    row = ("AAA.1_1", "North", None, "2", "100+", 0.5, "2024-01-01", "movement-distribution-2024-01-08-000.csv")
    other = (*row[:5], 0.25, "2024-01-02", row[7])
    for rows in ([row, row], [row, other], [other]):
        spark.createDataFrame(rows, LAKE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        lake_stream.stream_dedupe_facts(spark, landing, target, checkpoint)
    got = [(r.gadm_id, r[transform.FRACTION], str(r.ds)) for r in read_by_name(spark, target, transform.FACT_COLUMNS).collect()]
    assert sorted(got) == [("AAA.1_1", 0.25, "2024-01-02"), ("AAA.1_1", 0.5, "2024-01-01")]
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_only_later_batches_look_for_their_days_before_comparing(spark, scratch_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="first-", dir=scratch_dir)
    row = ("AAA.1_1", "North", None, "2", "100+", 0.5, "2024-01-01", "movement-distribution-2024-01-08-000.csv")
    seen, days_of = [], lake_stream.touched_days
    monkeypatch.setattr(lake_stream, "touched_days", lambda batch: seen.append(batch.columns) or days_of(batch))
    for rows in ([row, row], [row, (*row[:5], 0.25, *row[6:])]):
        spark.createDataFrame(rows, LAKE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        lake_stream.stream_dedupe_facts(spark, f"{root}/landing", f"{root}/target", f"{root}/checkpoint")
    assert seen == [list(transform.FACT_COLUMNS)]
    written = read_by_name(spark, f"{root}/target", (transform.FRACTION, "batch")).collect()
    assert sorted(map(tuple, written)) == [(0.25, 1), (0.5, 0)]


def test_a_first_batch_without_valid_days_writes_nothing(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="invalid-", dir=scratch_dir)
    row = ("AAA.1_1", "North", None, "2", "100+", 0.5, "2024-02-30", "movement-distribution-2024-03-08-000.csv")
    rows = [row, (*row[:6], None, row[7])]
    spark.createDataFrame(rows, LAKE_SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    lake_stream.stream_dedupe_facts(spark, f"{root}/landing", f"{root}/target", f"{root}/checkpoint")
    assert not os.path.exists(f"{root}/target")


def test_refreshing_batches_read_only_their_days(spark, scratch_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="days-", dir=scratch_dir)
    row = ("AAA.1_1", "North", "AAA", "2", "100+", 0.5, "2024-01-01", "movement-distribution-2024-01-08-000.csv")
    spark.createDataFrame([row], LAKE_SCHEMA).write.parquet(f"{root}/landing")
    codes, seen = spark.createDataFrame([("Aaa", "AA", "AAA")], "country_name string, alpha_2_code string, alpha_3_code string"), []
    monkeypatch.setattr(lake_stream, "touched_days", lambda batch: seen.append(batch.columns) or [])
    for refresh in (lake_stream.refresh_long_distance, lake_stream.country_daily_stream):
        refresh(spark, f"{root}/landing", codes, f"{root}/{refresh.__name__}", f"{root}/{refresh.__name__}-checkpoint")
    assert seen == [["ds"], ["ds"]]
