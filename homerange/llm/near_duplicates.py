"""Near-duplicate documents by circulant MinHash, with exact Jaccard verification.

A document is the set of its distinct word shingles. Two permutations of one universe of positions give
all coordinates of its signature: the first places the shingles, the second, shifted circularly by one
more position for each coordinate, ranks them. Documents that agree on a band of coordinates are
candidates; their full sets decide.

Large groups of copies never turn into all their pairs:

1. documents with equal sets form one class and go on as one representative;
2. shingles that no other candidate holds can't be shared. Their number bounds a document's similarity to
   any other, which rules out heavily edited copies before they meet;
3. each representative is compared with the least edited document of each of its bands, its leaders;
4. two documents that a leader doesn't link can only be similar if they differ from it in the same shingles.
   A prefix-filtered join on the rarest of these differences finds all such pairs, and full sets decide.

Defined cases: a text with fewer words than a shingle is one shingle; null and blank texts are empty
sets, linked with nothing; repeated rows are copies; other columns pass through untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from homerange.llm.components import connected_components
from homerange.llm.storage import broadcast_if_small, stored

#: A pair at similarity 0.8 misses every band with probability 0.0004, one at 0.85 with 0.000008.
BANDS, BAND_ROWS = 20, 5
COORDINATES = BANDS * BAND_ROWS
UNIVERSE = 1 << 20
#: Set rows handled at once, which bounds the memory that a very long text takes.
CHUNK = 4096
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct `size`-word shingles; A-Z count as a-z, words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * MIX[0] + hashes[i : len(words) - size + 1 + i])
    return np.unique(joined)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The placing permutation, and for each position the ranks that the shifted one gives there."""
    random = np.random.default_rng(20240101)
    place, rank = (random.permutation(UNIVERSE).astype(np.int32) for _ in range(2))
    wrapped = np.concatenate([rank, rank[: COORDINATES - 1]])
    return place, np.lib.stride_tricks.sliding_window_view(wrapped, COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a set that isn't empty."""
    place, ranks = _permutations()
    at = place[(shingles % np.uint64(UNIVERSE)).astype(np.int64)]
    lowest = [ranks[at[i : i + CHUNK]].min(axis=0) for i in range(0, len(at), CHUNK)]
    return np.min(lowest, axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = _mixed(keys * MIX[0] + column)
    return keys.view(np.int64)


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(text, size)
                if len(found):
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), digest, band_keys(signature(found))))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"])

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return documents.select("doc_id", "text").mapInPandas(sign, schema)


def _sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) of the listed documents."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    wanted = documents.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi")
    return wanted.mapInPandas(cut, "doc_id long, shingles array<long>")


def _shareable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members that can reach the similarity, with `common`: how many of their shingles another member holds."""
    owners = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = owners.agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1").groupBy("doc_id")
    joined = members.join(alone.agg(F.count("*").alias("alone")), "doc_id", "left")
    common = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    return joined.select("doc_id", "n_shingles", "band", common.alias("common")).where(100 * common >= percent * F.col("n_shingles"))


def _beside_leaders(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each member beside the least edited document of each of its bands, with the shingles that only one of them holds."""
    quality = F.struct((F.col("common") / F.col("n_shingles")).alias("share"), (-F.col("doc_id")).alias("order"))
    leaders = members.groupBy("band").agg(F.max(quality).alias("best"))
    pairs = members.join(leaders, "band").select("doc_id", (-F.col("best.order")).alias("leader")).where("leader <> doc_id").distinct()
    both = pairs.join(sets.withColumnRenamed("shingles", "own"), "doc_id").join(
        sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("other")), "leader"
    )
    return both.select(
        "leader",
        "doc_id",
        F.size("own").alias("n"),
        F.size("other").alias("leader_n"),
        F.concat(F.array_except("own", "other"), F.array_except("other", "own")).alias("differences"),
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets reach the similarity."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def _open_pairs(compared: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of one leader's members that may still link two components.

    Sets are similar when they differ in at most (100 - percent) / (100 + percent) of their summed sizes. At
    least one document of such a pair differs from the leader in more than that, so the two must share some of
    their differences from it: `needed` is the least number for any partner. With the rarest differences
    first, similar documents meet in the first `size - needed + 1`.
    """
    total, apart = 100 + percent, 100 - percent
    components = connected_components(links)
    labelled = compared.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").join(
        components.select(F.col("node").alias("leader"), F.col("component").alias("home")), "leader", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id")).withColumn("home", F.coalesce("home", "leader"))
    labelled = stored(
        labelled.withColumn("outside", F.col("component") != F.col("home"))
        .withColumn("excess", total * F.size("differences") - apart * F.col("n"))
        .withColumn("margin", F.when(F.col("outside"), -apart).otherwise(apart) * F.col("leader_n"))
        .withColumn("needed", F.greatest(F.ceil((F.col("excess") + F.col("margin")) / (2 * total)), F.lit(1)).cast("int"))
        .select("leader", "doc_id", "component", "outside", "excess", "needed", "differences")
    )
    unsettled = labelled.join(labelled.where("outside").select("leader").distinct(), "leader", "left_semi")
    each = unsettled.withColumn("difference", F.explode("differences")).drop("differences")
    held = each.groupBy("leader", "difference").agg(F.count("*").alias("holders")).where("holders > 1")
    tokens = stored(
        each.join(held, ["leader", "difference"])
        .groupBy("leader", "doc_id", "component", "outside", "excess", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "difference"))).alias("shared"))
        .withColumn("size", F.size("shared"))
        .where("size >= needed")
        .withColumn("token", F.explode(F.expr("slice(shared, 1, size - needed + 1).difference")))
        .drop("shared", "needed")
    )
    return (
        tokens.where("outside").alias("x")
        .join(tokens.alias("y"), ["leader", "token"])
        .where("x.component <> y.component")
        .where(F.col("x.excess") + F.col("y.excess") <= 2 * total * F.least("x.size", "y.size"))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when 100 * |intersection| >= `percent` * |union| of their `size`-word shingle
    sets. `component_id` is the smallest doc_id reachable over links; `kept` marks that document.
    """
    signed = stored(_signatures(documents, size))
    classes = stored(signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("representative")))
    single = signed.join(classes, (signed.digest == classes.digest) & (signed.doc_id == classes.representative), "left_semi")
    banded = single.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(shared, "band"))
    sets = stored(_sets(documents, stored(members.select("doc_id").distinct()), size))
    members = stored(_shareable(members, sets, percent))
    compared = stored(_beside_leaders(members, sets))
    similar = (100 + percent) * F.size("differences") <= (100 - percent) * (F.col("n") + F.col("leader_n"))
    links = stored(compared.where(similar).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    rest = _confirmed(_open_pairs(compared, links, percent), sets, percent)
    components = connected_components(links.union(rest)).withColumnRenamed("node", "representative")
    joined = signed.join(classes, "digest", "left").join(components, "representative", "left")
    component = F.coalesce("component", "representative", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group, unchanged.

    Rows without an id are known by their text and stay only if no copy has an id. Of repeated rows, with one id
    and one text, one stays.
    """
    unnamed = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = documents.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = near_duplicate_groups(keyed.select(F.col("__key").alias("doc_id"), "text"), size, percent)
    dropped = stored(groups.where("NOT kept").select(F.col("doc_id").alias("__key")).distinct())
    kept = keyed.join(broadcast_if_small(dropped), "__key", "left_anti")
    repeated = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__key")))
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        copies = kept.join(repeated, "__key", "left_semi").withColumn("__text", F.xxhash64("text"))
        kept = kept.join(repeated, "__key", "left_anti").unionByName(copies.dropDuplicates(["__key", "__text"]).drop("__text"))
    return kept.select(documents.columns)
