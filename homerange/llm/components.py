"""Connected components of a link table, as repeated star contractions on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from homerange.llm.storage import stored


def _toward_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each (node, neighbour) edge by one from the neighbour to the node's smallest neighbour."""
    return edges.join(smallest, "node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable from every node that has a link.

    `links` holds two columns of ids. Each round hangs the neighbours of a node on its smallest
    neighbour, first the larger ones, then the smaller ones, which halves the distances; it ends when
    every node points at its component's smallest id. Hub nodes meet only pre-aggregated minima.
    """
    left, right = links.columns
    edges = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour"))
        .where("node > neighbour")
        .distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        least = both.groupBy("node").agg(F.least(F.min("neighbour"), F.first("node")).alias("least"))
        large = _toward_smallest(both.where("neighbour > node"), least).where("node > neighbour")
        large = large.unionByName(least.select("node", F.col("least").alias("neighbour")).where("node > neighbour")).distinct()
        lower = large.groupBy("node").agg(F.min("neighbour").alias("least"))
        small = _toward_smallest(large, lower).where("node > neighbour")
        small = small.unionByName(lower.select("node", F.col("least").alias("neighbour"))).distinct()
        before, edges = edges, stored(small)
        if edges.count() == before.count() and edges.join(before, ["node", "neighbour"], "left_anti").isEmpty():
            break
    roots = edges.select(F.col("neighbour").alias("node")).distinct()
    return edges.withColumnRenamed("neighbour", "component").unionByName(roots.withColumn("component", F.col("node")))
