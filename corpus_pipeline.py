"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask and pack documents.

Each stage reads what the one before has written. All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from homerange.llm import decontaminate, line_quality, near_duplicates, packing, personal_data
from homerange.llm.storage import ensure_checkpoint_folder
from homerange.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and page furniture inside the others."""
    return line_quality.keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a window of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data_masks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in padded sequences of one length."""
    return packing.pack_sequences(packing.cut_documents(docs), packing.group_count(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data_masks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last stage's result.

    Stage results are Parquet folders in a new folder under the session's checkpoint folder.
    """
    ensure_checkpoint_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
