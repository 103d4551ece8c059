"""Benchmark decontamination: find the words of documents that repeat a benchmark's word windows.

Every benchmark item is cut into windows of `window` consecutive words (an item with fewer words is one
window). A document is contaminated when it contains a whole window. The join works on shingles of up to
three words, as a prefix-filtered set join:

1. one scan finds the benchmark's shingles in the documents and keeps the words around each;
2. the number of documents that hold a shingle orders the shingles by rarity. A window can only occur
   where its rarest shingle does, so that one is the only prefix token a window has to join on;
3. the shingle's offset in the window fixes where the window starts; starts outside of the document
   are dropped, and the words there must equal the window's.

Defined cases: null or blank texts have no words and no windows, on either side; repeated documents are
each reported; repeated items count as one item id each; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from homerange.llm.storage import broadcast_if_small, stored
from homerange.llm.words import ASCII_NON_ALNUM, lower_ascii, split_words

SHINGLE = 3
WINDOW = 10


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (`window_words`) with the ids of their items and their shingle size."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window))).alias("window_words"))
        .groupBy("window_words")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("shingle_size", F.least(F.size("window_words"), F.lit(SHINGLE)))
    )


def _words():
    return split_words(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), ASCII_NON_ALNUM)


def _shingle(words: str, at: str, size: int) -> str:
    """SQL for the hash of `size` words from the zero-based position `at`."""
    return f"xxhash64({', '.join(f'get({words}, {at} + {i})' for i in range(size))})"


def _window_shingles(windows: DataFrame, size: int) -> DataFrame:
    """(window_words, items, offset, shingle) for the windows of one shingle size."""
    offsets = F.expr(f"sequence(0, size(window_words) - {size})")
    return (
        windows.where(F.col("shingle_size") == size)
        .select("window_words", "items", F.explode(offsets).alias("offset"))
        .withColumn("shingle", F.expr(_shingle("window_words", "offset", size)))
    )


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, items): every occurrence of a benchmark window, in words from 0."""
    windows = stored(benchmark_windows(benchmark, window))
    sizes = [row.shingle_size for row in windows.select("shingle_size").distinct().collect()]  # at most three
    none = "SELECT CAST(NULL AS LONG) doc_id, 0 start, 0 length, array('') items WHERE false"
    spans = documents.sparkSession.sql(none)
    texts = documents.select("doc_id", _words().alias("words"))
    for size in sizes:
        shingles = stored(_window_shingles(windows, size))
        wanted = broadcast_if_small(stored(shingles.select("shingle").distinct()))
        reach = window - 1
        around = F.expr(f"slice(words, greatest(at - {reach}, 0) + 1, least(at, {reach}) + {window})")
        hits = stored(
            texts.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
            .where(F.col("at") + size <= F.size("words"))
            .withColumn("shingle", F.expr(_shingle("words", "at", size)))
            .join(wanted, "shingle")
            .select("doc_id", "at", "shingle", around.alias("around"))
        )
        rarity = hits.select("shingle", "doc_id").distinct().groupBy("shingle").agg(F.count("*").alias("n"))
        rarest = F.min_by(F.struct("shingle", "offset"), F.struct("n", "offset")).alias("rarest")
        prefix = (
            shingles.join(rarity, "shingle", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .groupBy("window_words")
            .agg(rarest, F.first("items").alias("items"), F.min("n").alias("n"))
            .where("n > 0")
            .select("window_words", "items", "rarest.*")
        )
        start = F.col("at") - F.col("offset")
        inside = F.expr(f"slice(around, least(at, {reach}) - offset + 1, size(window_words))")
        found = (
            hits.join(broadcast_if_small(stored(prefix)), "shingle")
            .where((start >= 0) & (inside == F.col("window_words")))
            .select("doc_id", start.alias("start"), F.size("window_words").alias("length"), "items")
        )
        spans = spans.unionByName(found)
    return spans


#: Words covered by sorted (start, end) spans, overlaps counted once.
COVERED = """
aggregate(spans, struct(0 AS end, 0L AS total), (seen, span) -> struct(
    greatest(seen.end, span.end) AS end,
    seen.total + greatest(0, span.end - greatest(span.start, seen.end)) AS total)).total"""


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_hit, items) of every contaminated document: words hit, and sorted ids of the items found."""
    spans = contaminated_spans(documents, benchmark, window)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return (
        spans.groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"), F.flatten(F.collect_set("items")).alias("items"))
        .select("doc_id", F.expr(COVERED).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids) and contaminated."""
    found = contamination(documents, benchmark, window).withColumnRenamed("doc_id", "found_id")
    sizes = documents.select("doc_id", F.size(split_words(F.col("text"), ASCII_NON_ALNUM)).cast("long").alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, unchanged."""
    found = stored(contamination(documents, benchmark, window).select(F.col("doc_id").alias("__found")))
    return documents.join(broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col("__found")), "left_anti")
