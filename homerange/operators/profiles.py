"""Regional travel profiles: clustering and nearest neighbours.

A region's profile is its mean fraction in each of the four bands. Both
jobs keep the per-region work on executors: k-means sends only the k
centers to the Spark driver each round, and the neighbour search joins
regions on grid cells instead of comparing every pair.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerange.functions.columns import BANDS
from homerange.operators.reports import BAND_COLUMNS
from homerange.operators.transform import BAND, FRACTION

FEATURES = tuple(BAND_COLUMNS[b] for b in BANDS)
#: Cell sizes tried for the neighbour search, each half of the one before.
CELL_SIZES = 16
#: Grid cells of the neighbour search, and how many times the regions wanted they hold where profiles crowd.
CELL, CROWD = ("g0", "g1", "g2", "g3"), 8


def region_profiles(conformed: DataFrame) -> DataFrame:
    """Mean non-negative fraction per band for every region that has all four bands."""
    rows = conformed.filter(F.col(BAND).isin(*BANDS) & (F.col(FRACTION) >= 0))
    profiles = rows.groupBy("gadm_id").agg(
        *[F.avg(F.when(F.col(BAND) == band, F.col(FRACTION))).alias(BAND_COLUMNS[band]) for band in BANDS]
    )
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    return profiles.filter(complete)


def _nearest_numpy(points, centers):
    """Nearest center per row (ties to the lower index) and the squared distances to all centers."""
    import numpy as np

    diff = points[:, None, :] - np.asarray(centers, dtype=float)[None, :, :]
    squared = diff[:, :, 0] * diff[:, :, 0]
    for f in range(1, diff.shape[2]):
        squared = squared + diff[:, :, f] * diff[:, :, f]
    return squared.argmin(axis=1), squared


def _round_stats(data: DataFrame, centers: list[list[float]], previous: list[list[float]] | None) -> list:
    """Per cluster: regions, feature sums and how many regions changed cluster since the last round.

    Each task assigns its regions with numpy and emits one partial row per
    cluster; only those partial rows are shuffled. The centers travel in
    the task closure, so no code is regenerated from round to round.
    """
    import pandas as pd

    k = len(centers)
    schema = "c int, n long, changed long, " + ", ".join(f"s_{f} double" for f in FEATURES)

    def assign(batches):
        import numpy as np

        for batch in batches:
            points = batch[list(FEATURES)].to_numpy(dtype=float)
            if len(points) == 0:
                continue
            labels, _ = _nearest_numpy(points, centers)
            moved = np.ones(len(points), dtype=bool)
            if previous is not None:
                moved = labels != _nearest_numpy(points, previous)[0]
            rows = []
            for j in range(k):
                mine = labels == j
                if mine.any():
                    sums = points[mine].sum(axis=0)
                    rows.append((j, int(mine.sum()), int(moved[mine].sum()), *[float(v) for v in sums]))
            yield pd.DataFrame(rows, columns=["c", "n", "changed", *[f"s_{f}" for f in FEATURES]])

    partial = data.mapInPandas(assign, schema)
    return partial.groupBy("c").agg(
        F.sum("n").alias("n"), F.sum("changed").alias("changed"), *[F.sum(f"s_{f}").alias(f) for f in FEATURES]
    ).collect()


def region_clusters(profiles: DataFrame, k: int = 6, max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means over region profiles.

    Start centers are the profiles of the k smallest region ids. Each round
    assigns every region to its nearest center (squared Euclidean, ties to
    the lower cluster) and moves each center to the mean of its regions; a
    center without regions stays. One Spark job per round computes both
    the new means and how many assignments changed, and the loop stops when
    none changed or after ``max_rounds`` rounds. Only the k centers reach
    the Spark driver. Returns each region's cluster and its distance to
    that cluster's center.
    """
    import pandas as pd

    data = profiles.select("gadm_id", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    start = data.orderBy("gadm_id").limit(k).collect()
    centers = [[float(r[c]) for c in FEATURES] for r in start]
    if not centers:
        data.unpersist()
        return data.select("gadm_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    previous: list[list[float]] | None = None
    assigned_with = centers
    for _ in range(max_rounds):
        stats = _round_stats(data, centers, previous)
        assigned_with = centers
        if previous is not None and sum(r["changed"] for r in stats) == 0:
            break
        previous = centers
        centers = [list(c) for c in centers]
        for r in stats:
            centers[r["c"]] = [r[f] / r["n"] for f in FEATURES]

    final_assign, final_centers = assigned_with, centers

    def label(batches):
        import numpy as np

        for batch in batches:
            points = batch[list(FEATURES)].to_numpy(dtype=float)
            if len(points) == 0:
                continue
            labels, _ = _nearest_numpy(points, final_assign)
            _, squared = _nearest_numpy(points, final_centers)
            distance = np.sqrt(squared[np.arange(len(points)), labels])
            yield pd.DataFrame({"gadm_id": batch["gadm_id"], "cluster": labels.astype("int32"), "distance": distance})

    return data.mapInPandas(label, "gadm_id string, cluster int, distance double")


def _cell(size: float, lows: list[float]) -> list[Column]:
    """The grid cell of a profile, as the columns ``g0`` to ``g3``."""
    return [F.floor((F.col(c) - F.lit(low)) / F.lit(size)).alias(g) for c, low, g in zip(FEATURES, lows, CELL)]


def similar_regions(profiles: DataFrame, k: int = 5, initial_radius: float | None = None) -> DataFrame:
    """For every region, the ``k`` other regions with the nearest profiles (exact).

    Regions with identical profiles are equally far from all others, so the
    search runs once for each distinct profile and looks for its ``k + 1``
    nearest regions, itself included. Of a large group of copies, only the
    ``k + 1`` smallest ids take part (a row-number limit that Spark applies
    on each map task first); each region then leaves itself out of what was
    found for its profile. Ties in distance go to the smaller neighbour id.
    """
    data = profiles.select("gadm_id", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    copies = Window.partitionBy(*FEATURES).orderBy("gadm_id")
    points = data.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    found = _nearest_to_profiles(points.persist(StorageLevel.MEMORY_AND_DISK), k + 1, initial_radius)
    others = data.join(found, list(FEATURES)).filter(F.col("neighbor_id") != F.col("gadm_id"))
    nearest = Window.partitionBy("gadm_id").orderBy("distance", "neighbor_id")
    ranked = others.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("gadm_id", F.col("rank").cast("int"), "neighbor_id", "distance")


def crowding_radius(groups: DataFrame, widest: float, k: int) -> float:
    """The largest cell size at which a profile shares its cell with at most ``k`` others on average.

    Tried are ``widest``, its half, its quarter and so on. The average is taken over profiles, not over
    cells, so that empty space between crowds doesn't count.
    """
    sizes = F.explode(F.array(*[F.lit(widest / 2**i) for i in range(CELL_SIZES)]))
    placed = groups.select(*FEATURES, sizes.alias("size"))
    cells = placed.groupBy("size", *[F.floor(F.col(c) / F.col("size")).alias(f"g_{c}") for c in FEATURES]).count()
    shared = cells.groupBy("size").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("profiles"))
    found = shared.agg(F.max(F.when(F.col("profiles") <= k + 1, F.col("size"))), F.min("size")).first()
    return found[0] or found[1]


def _nearest_to_profiles(points: DataFrame, count: int, initial_size: float | None) -> DataFrame:
    """The ``count`` regions nearest to each distinct profile, its own ones included.

    Profiles are placed on a grid. The regions in a profile's own cell show how far its nearest ones can be at
    most, and only the few cells within that distance are searched. Profiles whose cell holds too few regions are
    searched again with larger cells. The first cells are so small that few profiles share one even where
    profiles crowd, unless ``initial_size`` is given.
    """
    bounds = points.agg(F.count(F.lit(1)), *[F.min(c) for c in FEATURES], *[F.max(c) for c in FEATURES]).first()
    regions, lows, highs = bounds[0], list(bounds[1:5]), list(bounds[5:])
    if not regions:
        return points.select(*FEATURES, F.col("gadm_id").alias("neighbor_id"), F.lit(0.0).alias("distance"))
    count, widest = min(count, regions), max(high - low for low, high in zip(lows, highs))
    size = max(initial_size or (crowding_radius(points, widest, CROWD * count) if widest else 0), 1e-9)

    # What is left to search depends on every earlier round; with a shared checkpoint folder that chain is cut.
    can_checkpoint = bool(points.sparkSession.sparkContext.getCheckpointDir())
    pending, found = points.filter(F.col("copy") == 1).select(*FEATURES), []
    while True:
        cells = _cell(size, lows)
        placed = points.select(F.col("gadm_id").alias("neighbor_id"), *[F.col(c).alias(f"n_{c}") for c in FEATURES], *cells)
        found.append(_search(pending.select(*FEATURES, *cells), placed, count, size, lows))
        if size > widest:
            break
        sparse = placed.groupBy(*CELL).count().filter(F.col("count") < count)
        pending = pending.select(*FEATURES, *cells).join(sparse, list(CELL), "left_semi").select(*FEATURES)
        pending = pending.checkpoint() if can_checkpoint else pending.persist(StorageLevel.MEMORY_AND_DISK)
        if pending.isEmpty():
            break
        size *= 4
    return functools.reduce(DataFrame.unionByName, found)


def _search(queries: DataFrame, placed: DataFrame, count: int, size: float, lows: list[float]) -> DataFrame:
    """The ``count`` nearest regions of each profile whose cell holds so many."""
    squares = [(F.col(c) - F.col(f"n_{c}")) * (F.col(c) - F.col(f"n_{c}")) for c in FEATURES]
    distance = F.sqrt(sum(squares, F.lit(0.0)))
    # The last reach is a cell's diagonal, a little longer for the rounding of distances.
    reaches = [size * (i + 1) / 8 * (1 + 1e-9) for i in range(16)]
    own = queries.join(placed, list(CELL)).withColumn("distance", distance)
    within = [F.count(F.when(F.col("distance") <= reach, 1)) for reach in reaches]
    enough = F.coalesce(*[F.when(n >= count, F.lit(reach)) for n, reach in zip(within, reaches)])
    # Rows of a profile are already together with their cell, so this grouping needs no shuffle.
    near = own.groupBy(*CELL, *FEATURES).agg(enough.alias("reach")).filter(F.col("reach").isNotNull()).drop(*CELL)
    for c, low, g in zip(FEATURES, lows, CELL):
        first, last = (F.floor((edge - F.lit(low)) / F.lit(size)) for edge in (F.col(c) - F.col("reach"), F.col(c) + F.col("reach")))
        near = near.withColumn(g, F.explode(F.sequence(first, last)))
    close = near.join(placed, list(CELL)).withColumn("distance", distance).filter(F.col("distance") <= F.col("reach"))
    nearest = Window.partitionBy(*FEATURES).orderBy("distance", "neighbor_id")
    ranked = close.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= count)
    return ranked.select(*FEATURES, "neighbor_id", "distance")
