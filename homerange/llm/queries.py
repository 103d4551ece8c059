"""Corpus-preparation jobs over the tables of a data folder; each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from homerange.llm import decontaminate, line_quality, packing, personal_data, phrase_mining, repeated_text, secret_scan, token_files, word_pieces
from homerange.llm import near_duplicates as near_duplicate
from homerange.llm.spans import listing
from homerange.llm.storage import new_folder
from homerange.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten-word windows of benchmark items, and which items."""
    report = decontaminate.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = line_quality.judge_documents(read_table(spark, root, "documents"))
    return judged.select(
        F.col("document.doc_id").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85 % alike."""
    return near_duplicate.near_duplicate_groups(read_table(spark, root, "documents"), size=3, percent=85)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return packing_layout(read_table(spark, root, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """The packed pieces, with a checksum in place of their ids."""
    pieces = packing.cut_documents(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack_pieces(pieces, packing.group_count(documents))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.with_personal_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(listing(F.col("exact_spans")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = secret_scan.with_secret_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listing(F.col("exact_spans")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many words and greedy word pieces every document has."""
    return word_pieces.count_pieces(read_table(spark, root, "documents")).select("doc_id", "n_words", "n_pieces")


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = repeated_text.drop_repeated_text(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files; where each document's ids lie there, and their checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), path)
    return token_files.document_checksums(spark, path)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases whose words hold together most."""
    found = phrase_mining.collocations(read_table(spark, root, "documents"))
    return found.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")
