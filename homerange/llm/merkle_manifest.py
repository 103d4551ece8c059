"""A Merkle tree over a corpus: one root hash for the dataset, and for each document a proof that it belongs.

Leaves are document hashes. The leaves of one source, ordered by doc_id, form a tree in which every three
consecutive nodes (a last run may be shorter) become their common hash; the sources' top nodes form a tree
in the same way. A manifest is stored as one row per run of nodes, linked to the run that its own hash lies in.
A recursive query climbs these links to the root. Documents that lie together in a small block of the tree have
the same path above it, so the query climbs once for each block. Every document then gets its own path, from which
its proof is taken and the hash of the text as it was received is folded up to the root.

Defined cases: nulls hash as `-`; a null source or doc_id comes first in its order; rows that repeat a doc_id
are leaves of their own, ordered by hash; an empty table has no leaves and no root. A document that wasn't received has a null
`folded_root` and isn't verified; if several were received under one id, the one with the smallest hash counts.
Columns other than doc_id, source, lang, n_chars and text aren't covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from homerange.llm.storage import broadcast_if_small, stored

#: Nodes that share a parent.
RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: First level of the tree over the sources; no source has as many levels below it.
TOP = 40
#: Nodes in one file of a level, and how many runs a climb sends to every task. These are the top levels, where
#: most steps lead; only for the wide levels at the bottom are paths and runs shuffled.
FILE_NODES = 200_000
SENT_RUNS = 50_000
#: Lowest levels of the tree that make up a block, and how many leaves it has at most.
BLOCK_LEVELS = 4
BLOCK_LEAVES = RUN**BLOCK_LEVELS
#: Blocks whose climb makes one task.
CLIMB_BLOCKS = 20_000


def leaf_hash() -> Column:
    """Hash of a document's fields; each is preceded by its length, so no two documents give the same input."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts += [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """Add `__at`, the row's place in the given order, from 0.

    Sorted ranges are stored in the new folder `path` with each row's number in its range; the ranges' sizes then
    give their first places.
    """
    ranged = rows.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*order, "__tie")
    in_order = ranged.sortWithinPartitions(*order, "__tie").drop("__tie")
    in_order.withColumn("__n", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    part = F.shiftright("__n", 33).alias("__part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    # One row per range, as many as there are shuffle partitions.
    before = sizes.selectExpr("__part", "sum(size) OVER (ORDER BY __part) - size AS __before")
    found = placed.withColumn("__part", part).join(F.broadcast(before), "__part")
    local = F.col("__n").bitwiseAND(F.lit(2**33 - 1))
    return found.withColumn("__at", F.col("__before") + local).drop("__n", "__part", "__before")


def _run_id(level: Column, at: Column) -> Column:
    return F.shiftleft(level.cast("long"), 56) + at


def _write_level(nodes: DataFrame, level: int, path: str, files: int) -> DataFrame:
    """Store the runs that `nodes` form, and return their hashes as the nodes of the next level.

    Nodes have `first` (the place of their tree's first leaf), `size` (how many nodes the tree has at this level),
    `at` (their place among these), `hash`, and `top` (the place of the tree in the tree above, or null). Only trees of several nodes
    may be given. A run's `up` and `slot` say which run its hash lies in, and where; the root has null there.
    """
    child = F.struct(F.col("at"), F.unhex("hash").alias("hash"))
    runs = nodes.groupBy("first", "size", "top", F.floor(F.col("at") / RUN).alias("run")).agg(F.sort_array(F.collect_list(child)).alias("children"))
    runs = runs.withColumn("size", F.ceil(F.col("size") / RUN)).withColumn("hashes", F.col("children.hash"))
    joined = F.array_join(F.transform("hashes", lambda x: F.lower(F.hex(x))), "")
    up, slot = link(F.lit(level + 1))
    runs = runs.withColumnRenamed("run", "at").select(
        "first", "size", "top", "at", F.sha2(joined, 256).alias("hash"), "hashes",
        _run_id(F.lit(level + 1), F.col("first") + F.col("at")).alias("id"), up.alias("up"), slot.alias("slot"),
    )
    runs.coalesce(files).write.parquet(f"{path}/level={level + 1}")
    return nodes.sparkSession.read.parquet(f"{path}/level={level + 1}").drop("hashes", "id", "up", "slot")


def link(level: Column) -> tuple[Column, Column]:
    """Run and slot in which a node of this level lies: in its own tree, or above it if it's alone there."""
    alone = F.col("size") == 1
    inside = _run_id(level + 1, F.col("first") + F.floor(F.col("at") / RUN))
    above = _run_id(F.lit(TOP + 1), F.floor(F.col("top") / RUN))
    return F.when(alone, above).otherwise(inside), F.when(alone, F.col("top") % RUN).otherwise(F.col("at") % RUN).cast("int")


def _write_tree(nodes: DataFrame, level: int, path: str) -> DataFrame:
    """Store all runs of some trees, level by level; returns (first, subroot) of each tree."""
    tops = []
    while True:
        tops.append(nodes.where("size = 1").select("first", F.col("hash").alias("subroot")))
        nodes = nodes.where("size > 1")
        count = nodes.count()
        if count == 0:
            break
        nodes, level = _write_level(nodes, level, path, count // FILE_NODES + 1), level + 1
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def write_manifest(documents: DataFrame, path: str) -> None:
    """Build the tree over `documents` and store it in the new folder `path`.

    `leaves` has one row per document (doc_id, hash, and its place in the tree), `blocks` one per block of leaves
    (its source's top node, how many levels it has, and the run above it), `runs` the linked runs, `root` the root
    hash. Levels are built one after the other; each is a third of the one below.
    """
    spark = documents.sparkSession
    hashed = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_hash().alias("hash"))
    leaves = numbered(hashed, f"{path}/order", "source", "doc_id", "hash")
    sources = leaves.groupBy("source").agg(F.min("__at").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = stored(numbered(sources, f"{path}/sources", "source").withColumnRenamed("__at", "place"))
    count = sources.count()
    sources = sources.withColumn("top", F.when(F.lit(count > 1), F.col("place")))
    small = broadcast_if_small(sources)
    nodes = leaves.join(small, leaves["source"].eqNullSafe(small["source"])).select(
        "doc_id", "first", "size", "top", (F.col("__at") - F.col("first")).alias("at"), "hash"
    )
    nodes.write.parquet(f"{path}/leaves")
    nodes = spark.read.parquet(f"{path}/leaves")

    spark.createDataFrame([], RUNS_SCHEMA).write.parquet(f"{path}/runs/level=0")
    subroots = stored(_write_tree(nodes.drop("doc_id"), 0, f"{path}/runs"))
    tops = sources.join(subroots, "first").select(
        F.lit(0).cast("long").alias("first"), F.lit(count).cast("long").alias("size"), F.lit(None).cast("long").alias("top"),
        F.col("place").alias("at"), F.col("subroot").alias("hash"),
    )
    root = _write_tree(tops, TOP, f"{path}/runs").select(F.col("subroot").alias("root"))
    root.coalesce(1).write.parquet(f"{path}/root")

    levels = sum((F.col("size") > RUN**level).cast("int") for level in range(BLOCK_LEVELS))
    blocks = nodes.where(F.col("at") % BLOCK_LEAVES == 0).withColumn("block", F.col("first") + F.col("at")).withColumn("levels", levels)
    blocks = blocks.withColumn("at", F.floor(F.col("at") / BLOCK_LEAVES)).withColumn("size", F.ceil(F.col("size") / BLOCK_LEAVES))
    up, slot = link(F.lit(BLOCK_LEVELS))
    blocks = blocks.withColumn("up", up).withColumn("slot", slot).join(broadcast_if_small(subroots), "first")
    blocks.select("block", "levels", "subroot", "up", "slot").write.parquet(f"{path}/blocks")


RUNS_SCHEMA = "id long, up long, slot int, hashes array<binary>"

# Each step of the climb joins the run in which the path's node lies, and notes its hashes and the node's slot there.
# Rows of earlier steps stay, so a block's rows are its path, level by level.
CLIMB_SQL = """
WITH RECURSIVE climb (block, step, up, slot, run) AS (
  SELECT block, step, up, slot, run FROM {start}
  UNION ALL
  SELECT c.block, c.step + 1, r.up, r.slot, named_struct('slot', c.slot, 'hashes', r.hashes)
  FROM climb c JOIN {runs} r ON r.id = c.up
)
SELECT * FROM climb LIMIT ALL
"""


def first_sent_run(runs: DataFrame, most: int) -> int:
    """Smallest id of the highest levels that have at most `most` runs together."""
    level = F.shiftright("id", 56)
    sizes = runs.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()
    first, total = 2**63 - 1, 0
    for size in sizes:  # one row per level
        total += size["n"]
        if total > most:
            break
        first = size["level"] << 56
    return first


def climb_to_root(start: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of `start` and of all steps above them: block, step, up, slot and run."""
    spark, sent = start.sparkSession, first_sent_run(runs, SENT_RUNS)
    wide = runs.where(F.col("id") < sent)
    below = None
    if not wide.isEmpty():
        steps = stored(spark.sql(CLIMB_SQL, start=start, runs=wide))
        arrived = F.coalesce(F.col("up") >= sent, F.lit(False))
        below, start = steps.where(~arrived), steps.where(arrived)
    above = spark.sql(CLIMB_SQL, start=start, runs=F.broadcast(runs.where(F.col("id") >= sent)))
    return above if below is None else below.unionByName(above)


def joined_hash(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def parents(nodes: Column) -> Column:
    """Hashes of the runs that an array of nodes forms."""
    last = ((F.size(nodes) - 1) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda run: joined_hash(F.slice(nodes, run * RUN + 1, RUN)))


def path_in_block(at: Column) -> Column:
    """Slot and hashes of the runs above the leaf at this place of a block; `nodes0`, `nodes1`, ... are the block's levels."""
    runs = []
    for level in range(BLOCK_LEVELS):
        node = (at / RUN**level).cast("int")
        hashes = F.slice(f"nodes{level}", node - node % RUN + 1, RUN)
        runs += [F.struct((node % RUN).alias("slot"), hashes.alias("hashes"))]
    return F.slice(F.array(*runs), 1, F.col("levels"))


def leaf_paths(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add to each leaf its subroot and `path`, the runs from its own up to the root's.

    `leaves` has doc_id, first, at, hash and received; `blocks` has block, levels, subroot and `above`, the path above it.
    """
    at = F.col("at") % BLOCK_LEAVES
    leaf = F.struct(at.alias("at"), "doc_id", F.unhex("hash").alias("leaf"), "received")
    grouped = leaves.groupBy((F.col("first") + F.col("at") - at).alias("block")).agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
    found = grouped.join(blocks, "block").withColumn("nodes0", F.transform("leaves.leaf", lambda x: F.lower(F.hex(x))))
    for level in range(1, BLOCK_LEVELS):
        found = found.withColumn(f"nodes{level}", parents(F.col(f"nodes{level - 1}")))
    with_path = F.transform("leaves", lambda x: x.withField("path", F.concat(path_in_block(x["at"]), "above")))
    return found.select("subroot", F.inline(with_path))


def verify_documents(spark: SparkSession, path: str, received: DataFrame) -> DataFrame:
    """Check received documents against the manifest stored in `path`.

    Returns one row per leaf: doc_id, leaf, subroot, root, proof_sha256 (hash of all hashes beside its path),
    folded_root (what the received document and these hashes give) and verified (whether that is the root).
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    start = blocks.coalesce(blocks.count() // CLIMB_BLOCKS + 1).selectExpr(
        "block", "0 AS step", "up", "slot", "CAST(NULL AS STRUCT<slot: INT, hashes: ARRAY<BINARY>>) AS run"
    )
    climb = climb_to_root(start, spark.read.schema(RUNS_SCHEMA).parquet(f"{path}/runs"))
    steps = F.sort_array(F.collect_list(F.when(F.col("step") > 0, F.struct("step", "run"))))
    texts = lambda hashes: F.transform(hashes, lambda x: F.lower(F.hex(x)))
    above = F.transform(steps, lambda x: F.struct(x["run"]["slot"].alias("slot"), texts(x["run"]["hashes"]).alias("hashes")))
    blocks = blocks.drop("up", "slot").join(climb.groupBy("block").agg(above.alias("above")), "block")

    arrived = received.select(F.col("doc_id").cast("long").alias("id"), F.unhex(leaf_hash()).alias("hash"))
    arrived = arrived.groupBy("id").agg(F.min("hash").alias("received"))
    leaves = spark.read.parquet(f"{path}/leaves").select("doc_id", "first", "at", "hash")
    leaves = leaves.join(arrived, leaves["doc_id"].eqNullSafe(arrived["id"]), "left").drop("id")

    beside = F.transform("path", lambda run: F.filter(run["hashes"], lambda x, i: i != run["slot"]))
    fold = lambda own, run: joined_hash(F.transform(run["hashes"], lambda x, i: F.when(i == run["slot"], own).otherwise(x)))
    folded = F.when(F.col("received").isNotNull(), F.aggregate("path", F.lower(F.hex("received")), fold))
    root = F.broadcast(spark.read.parquet(f"{path}/root"))
    found = leaf_paths(leaves, blocks).crossJoin(root).withColumn("folded_root", folded)
    return found.select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), "subroot", "root", joined_hash(F.flatten(beside)).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
