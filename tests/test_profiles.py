from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from homerange.operators import forecast, profiles
from homerange.plans import jobs
from conftest import data_root, plan_text


def _profiles(spark, scale):
    return profiles.region_profiles(jobs._conformed(spark, data_root(scale)))


def _brute_kmeans(ids, x, k=6, rounds=50):
    order = np.argsort(ids, kind="stable")
    centers = x[order[:k]].copy()
    labels = None
    for _ in range(rounds):
        d = np.zeros((len(x), k))
        for f in range(x.shape[1]):
            d = d + (x[:, None, f] - centers[None, :, f]) ** 2
        new = d.argmin(axis=1)
        if labels is not None and (new == labels).all():
            break
        labels = new
        for j in range(k):
            if (labels == j).any():
                centers[j] = x[labels == j].mean(axis=0)
    return labels, np.sqrt(((x - centers[labels]) ** 2).sum(axis=1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_clusters_match_brute_force(spark, scale):
    prof = _profiles(spark, scale).toPandas().sort_values("gadm_id")
    ids = prof["gadm_id"].to_numpy()
    x = prof[list(profiles.FEATURES)].to_numpy(dtype=float)
    labels, dist = _brute_kmeans(ids, x)
    got = profiles.region_clusters(_profiles(spark, scale)).toPandas().set_index("gadm_id").loc[ids]
    assert (got["cluster"].to_numpy() == labels).mean() > 0.99
    same = got["cluster"].to_numpy() == labels
    assert np.allclose(got["distance"].to_numpy()[same], dist[same], atol=1e-9)


def test_region_profiles_need_every_band(spark):
    rows = [("a", b, 0.25) for b in ("0", "(0, 10)", "[10, 100)", "100+")] + [("b", "0", 1.0), ("a", "0", -0.5)]
    df = spark.createDataFrame(rows, "gadm_id string, home_to_ping_distance_category string, distance_category_ping_fraction double")
    got = profiles.region_profiles(df).collect()
    assert [r.gadm_id for r in got] == ["a"] and got[0].band_0 == 0.25


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_regions_match_brute_force(spark, scale):
    prof = _profiles(spark, scale).toPandas()
    ids = prof["gadm_id"].to_numpy()
    x = prof[list(profiles.FEATURES)].to_numpy(dtype=float)
    expected = {}
    for i, gid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        others = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)
        expected[gid] = others[:5]
    got = {}
    for r in profiles.similar_regions(_profiles(spark, scale)).collect():
        got.setdefault(r.gadm_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert set(got) == set(expected)
    for gid, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(expected[gid]) + 1))
        assert [n for _, n, _ in rows] == [n for _, n in expected[gid]], gid
        assert all(math.isclose(a, b, abs_tol=1e-12) for (_, _, a), (b, _) in zip(rows, expected[gid]))


def test_similar_regions_with_clumped_and_few_points(spark):
    # Made-up profiles: a tight clump, far outliers and exact duplicates.
    pts = [(f"c{i:02d}", 0.1 + i * 1e-4, 0.2, 0.3, 0.4) for i in range(12)]
    pts += [("far1", 0.9, 0.9, 0.9, 0.9), ("far2", 0.0, 0.0, 0.0, 0.95), ("dup1", 0.5, 0.5, 0.5, 0.5), ("dup2", 0.5, 0.5, 0.5, 0.5)]
    df = spark.createDataFrame(pts, "gadm_id string, band_0 double, band_0_10 double, band_10_100 double, band_100_plus double")
    got = {}
    for r in profiles.similar_regions(df, k=3).collect():
        got.setdefault(r.gadm_id, []).append((r.rank, r.neighbor_id))
    x = np.array([p[1:] for p in pts])
    for i, p in enumerate(pts):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        best = [n for _, n in sorted((d[j], pts[j][0]) for j in range(len(pts)) if j != i)][:3]
        assert [n for _, n in sorted(got[p[0]])] == best
    two = profiles.similar_regions(df.limit(2), k=5).collect()
    assert len(two) == 2


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    # Made-up daily series: known trend plus a weekly pattern, no noise.
    start = date(2024, 1, 1)
    week = [0.02, -0.01, 0.0, 0.01, -0.02, 0.005, -0.005]
    rows = []
    for i in range(84):
        d = start + timedelta(days=i)
        rows.append(("AAA", d, 0.2 + 0.001 * i + week[d.weekday()]))
    daily = spark.createDataFrame(rows, "country string, ds date, mean_fraction double")
    held_out = daily.filter(F.col("ds") < F.lit(start + timedelta(days=70)))
    got = forecast.trend_weekday_forecast(held_out, horizon_days=14).orderBy("ds").collect()
    assert len(got) == 14 and got[0].ds == start + timedelta(days=70) and got[0].history_days == 70
    truth = {d: v for _, d, v in rows}
    errors = [abs(r.forecast - truth[r.ds]) for r in got]
    naive = [abs(rows[69][2] - truth[r.ds]) for r in got]
    assert max(errors) < 2e-3 and sum(errors) < sum(naive)
    assert all(r.lower <= r.forecast <= r.upper for r in got)


def test_forecast_carries_latest_indicator_up_to_last_day(spark):
    # Made-up series: mobility to 2024-01-10, indicator values before and after it.
    daily = spark.createDataFrame(
        [("AAA", date(2024, 1, d), 0.1 + d / 1000) for d in range(1, 11)], "country string, ds date, mean_fraction double"
    )
    series = spark.createDataFrame(
        [("AAA", date(2024, 1, 3), 40.0), ("AAA", date(2024, 1, 9), 55.0), ("AAA", date(2024, 1, 12), 70.0),
         ("BBB", date(2024, 1, 9), 10.0)],
        "country string, ds date, indicator_value double",
    )
    got = forecast.trend_weekday_forecast(daily, horizon_days=3, indicator_series=series).collect()
    assert len(got) == 3 and {r.last_indicator for r in got} == {55.0}
    assert [r.horizon for r in sorted(got, key=lambda r: r.ds)] == [1, 2, 3]


def test_similar_regions_with_a_large_group_of_copies(spark):
    # Made-up profiles: 30 identical copies, a pair of copies and scattered singletons.
    pts = [(f"copy{i:02d}", 0.4, 0.3, 0.2, 0.1) for i in range(30)]
    pts += [("pairA", 0.41, 0.3, 0.2, 0.1), ("pairB", 0.41, 0.3, 0.2, 0.1)]
    pts += [(f"s{i}", 0.1 + 0.05 * i, 0.5 - 0.03 * i, 0.2, 0.2) for i in range(6)]
    df = spark.createDataFrame(pts, "gadm_id string, band_0 double, band_0_10 double, band_10_100 double, band_100_plus double")
    x = np.array([p[1:] for p in pts])
    for k in (3, 5):
        got = {}
        for r in profiles.similar_regions(df, k=k).collect():
            got.setdefault(r.gadm_id, []).append((r.rank, r.neighbor_id, r.distance))
        assert set(got) == {p[0] for p in pts}
        for i, p in enumerate(pts):
            d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            best = sorted((d[j], pts[j][0]) for j in range(len(pts)) if j != i)[:k]
            rows = sorted(got[p[0]])
            assert [r[0] for r in rows] == list(range(1, k + 1))
            assert [r[1] for r in rows] == [n for _, n in best], p[0]
            assert all(math.isclose(r[2], b, abs_tol=1e-12) for r, (b, _) in zip(rows, best))


def test_first_search_cells_are_small_where_profiles_crowd(spark):
    crowd = [(f"r{i}", *((i // 8**j % 8) / 1e4 for j in range(3)), 0.0) for i in range(512)]
    columns = ", ".join(f"{name} double" for name in profiles.FEATURES)
    groups = spark.createDataFrame([*crowd, ("far", 1.0, 1.0, 1.0, 1.0)], f"gid string, {columns}")
    assert profiles.crowding_radius(groups, 1.0, 5) < 3e-4


@pytest.mark.parametrize("initial_radius", [None, 1e-3])
def test_search_reaches_few_cells_and_finds_all_neighbours(spark, initial_radius):
    # Made-up profiles: an even cloud, a dense crowd in it and a few far away, below zero too.
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.random((300, 4)), 0.5 + rng.random((100, 4)) / 1e4, 5 * rng.random((5, 4)) - 3])
    ids = [f"r{i:03d}" for i in range(len(x))]
    columns = ", ".join(f"{name} double" for name in profiles.FEATURES)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, x)], f"gadm_id string, {columns}")
    got = {(r.gadm_id, r.rank): r.neighbor_id for r in profiles.similar_regions(df, 4, initial_radius).collect()}
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    assert got == {(ids[i], n + 1): ids[j] for i in range(len(x)) for n, j in enumerate(np.argsort(distance[i], kind="stable")[:4])}


def test_profiles_are_sent_only_to_cells_within_reach(spark):
    columns = ", ".join(f"{name} double" for name in profiles.FEATURES)
    rows = [(f"r{i:02d}", i % 7 / 7, i % 11 / 11, i % 13 / 13, i % 17 / 17) for i in range(60)]
    plan = plan_text(profiles.similar_regions(spark.createDataFrame(rows, f"gadm_id string, {columns}")))
    assert "explode(sequence(" in plan and "explode([" not in plan


def test_similar_regions_of_none_or_one(spark):
    columns = ", ".join(f"{name} double" for name in profiles.FEATURES)
    one = spark.createDataFrame([("a", 0.1, 0.2, 0.3, 0.4)], f"gadm_id string, {columns}")
    assert profiles.similar_regions(one).collect() == profiles.similar_regions(one.limit(0)).collect() == []


def test_similar_regions_that_are_all_copies(spark):
    columns = ", ".join(f"{name} double" for name in profiles.FEATURES)
    copies = spark.createDataFrame([(i, 0.1, 0.2, 0.3, 0.4) for i in "abcd"], f"gadm_id string, {columns}")
    got = {(r.gadm_id, r.rank): (r.neighbor_id, r.distance) for r in profiles.similar_regions(copies, 2).collect()}
    assert got == {(i, n): (j, 0.0) for i in "abcd" for n, j in enumerate([j for j in "abcd" if j != i][:2], 1)}
