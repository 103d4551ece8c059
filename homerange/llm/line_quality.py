"""Quality rules: text statistics, and lines that recur across the documents of one host.

A line that many different documents of a host share is page furniture (menus, notices), not prose. Lines
are normalised (lower case, outer spaces cut, digits as 0) and hashed; a line is dropped when the
number of distinct documents that hold it exceeds the host's limit, and a document is rejected
when most of its words lie in dropped lines. Copies of one document say nothing about furniture: equal
texts of a host count once, and so do texts that share lines and have hardly any text of their own. Pages that
are mostly menu, but have some lines of their own, are distinct documents however small that part is.

Defined cases: null or blank text has no words and fails the base rules; a null host is the host "";
each row is judged by itself, so repeated rows get equal verdicts; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from homerange.llm.storage import broadcast_if_small, stored
from homerange.llm.words import split_words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Characters outside shared lines up to which a text counts as a near copy of others: about two lines.
OWN_CHARACTERS = 150


def _normalised_lines(text: Column) -> Column:
    """One normalised form for each line of the text, in order."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]", "0")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _host(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def frequent_lines(
    documents: DataFrame, host: str = "source", min_documents: int = 10, max_share: float = 0.05
) -> DataFrame:
    """(host, lines): hashes of the lines above the host's limit.

    The limit is the larger of `min_documents` and `max_share` of the host's distinct documents, so a
    host's list is at most 1/`max_share` times as long as its average document. A document is known by its
    whole text, whatever lines it shares. Only near copies, with at most `OWN_CHARACTERS` outside shared
    lines, are known by the smallest hash of those.
    """
    lines = documents.select(_host(host).alias("host"), _normalised_lines(F.col("text")).alias("lines"))
    hashed = F.transform("lines", lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("size")))
    filled = F.filter(F.array_distinct(hashed), lambda line: line["size"] > 0)
    texts = stored(lines.select("host", F.xxhash64("lines").alias("body"), filled.alias("lines")).dropDuplicates(["host", "body"]))
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    each = texts.select("host", "body", size.alias("whole"), F.inline("lines"))
    shared = stored(each.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_documents).drop("n"))
    held = stored(
        each.join(broadcast_if_small(shared), ["host", "line"])
        .groupBy("host", "body", "whole")
        .agg(F.sum("size").alias("size"), F.min("line").alias("least"), F.collect_list("line").alias("lines"))
        .withColumn("copy", F.col("whole") - F.col("size") <= OWN_CHARACTERS)
    )
    known = F.struct("copy", F.when(F.col("copy"), F.col("least")).otherwise(F.col("body")).alias("key"))
    counted = (
        held.select("host", known.alias("known"), F.explode("lines").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
    )
    copies = held.where("copy").groupBy("host", "least").agg(F.count("*").alias("n"))
    surplus = copies.select("host", (1 - F.col("n")).alias("n"))
    sizes = texts.select("host", F.lit(1).cast("long").alias("n")).union(surplus).groupBy("host").agg(F.sum("n").alias("total"))
    return (
        counted.where(F.col("n") > min_documents)
        .join(sizes, "host")
        .where(F.col("n") > max_share * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("frequent"))
    )


def drop_frequent_lines(documents: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """Add `kept_text` (frequent lines removed) and `n_dropped_words` to every document."""
    frequent = broadcast_if_small(stored(frequent_lines(documents, host, **limits)), 20_000)
    frequent = frequent.withColumnsRenamed({"host": "__host", "frequent": "__frequent"})
    joined = documents.join(frequent, _host(host) == F.col("__host"), "left")
    normal = _normalised_lines(F.col("text"))
    hits = F.exists(normal, lambda line: F.array_contains("__frequent", F.xxhash64(line)))
    raw = F.split("text", "\n")
    keep = F.filter(
        F.arrays_zip(raw.alias("raw"), normal.alias("normal")),
        lambda line: ~F.array_contains("__frequent", F.xxhash64(line["normal"])),
    )
    affected = F.col("__frequent").isNotNull() & hits
    kept = F.when(affected, F.array_join(F.transform(keep, lambda line: line["raw"]), "\n")).otherwise(F.col("text"))
    return joined.withColumn("kept_text", kept).drop("__host", "__frequent")


#: Sort keys of a text's three-word windows: the window's hash rounded down to a multiple of the word
#: count, plus the window's position. One plain sort brings equal windows together.
WINDOW_KEYS = """
sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) ->
    shiftrightunsigned(xxhash64(word, get(words, i + 1), get(words, i + 2)), 2)
    div size(words) * size(words) + i))"""

#: Positions of windows whose neighbour in that order has the same hash and the same three words.
REPEATED_WINDOWS = """
sort_array(transform(filter(keys, (key, i) ->
    (key div size(words) = get(keys, i - 1) div size(words)
        and slice(words, int(key % size(words)) + 1, 3) = slice(words, int(get(keys, i - 1) % size(words)) + 1, 3))
    or (key div size(words) = get(keys, i + 1) div size(words)
        and slice(words, int(key % size(words)) + 1, 3) = slice(words, int(get(keys, i + 1) % size(words)) + 1, 3))
), key -> key % size(words)))"""

#: Words covered by the windows at these positions, overlaps counted once.
COVERED_WORDS = """
aggregate(transform(repeated, (at, i) -> if(i = 0, 3L, least(3L, at - get(repeated, i - 1)))), 0L, (a, b) -> a + b)"""

#: Lines with a word that equal an earlier line.
REPEATED_LINES = """size(lines) - size(array_distinct(lines))"""


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Counts of every text: words, their characters, symbols, repeated lines and repeated words.

    Returns all columns of `documents` inside the struct `document`, so that no name can clash.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Generated rows keep later filters above the counts; pushed below, a filter would repeat all the work in itself.
    counts = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", F.expr(COVERED_WORDS).alias("n_repeat_words"))
    return (
        documents.select(
            F.struct(*(documents[f"`{name}`"] for name in documents.columns)).alias("document"),
            split_words(content).alias("words"),
            lines.alias("lines"),
            F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        )
        .select("document", "words", "n_symbols", F.expr(REPEATED_LINES).cast("long").alias("n_dup_lines"), F.expr(WINDOW_KEYS).alias("keys"))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_dup_lines",
            F.expr(REPEATED_WINDOWS).alias("repeated"),
        )
        .select("document", F.inline(F.array(counts)))
    )


def judge_documents(documents: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """Text statistics, `kept_text` without frequent lines, and the verdict of every document.

    `base_failed`: fewer than 50 words, or more than half of the words in repeated three-word windows.
    `kept`: not `base_failed`, and at least half of the words remain once frequent lines are dropped.
    """
    judged = text_statistics(drop_frequent_lines(documents, host, **limits))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    original, kept = F.col("document.text"), F.col("document.kept_text")
    left = F.when(original == kept, F.col("n_words")).otherwise(F.size(split_words(kept)))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (2 * left >= F.col("n_words")))


def keep_good_documents(documents: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents that pass, with their columns and without frequent lines."""
    kept = judge_documents(documents, host, **limits).where("kept")
    return kept.select(
        *(F.col(f"document.`{'kept_text' if name == 'text' else name}`").alias(name) for name in documents.columns)
    )
