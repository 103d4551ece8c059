"""Shared-storage checkpoints and measured broadcasts for multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Rows up to which a measured side of narrow rows is sent to every executor (a few tens of MB).
BROADCAST_ROWS = 500_000


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Use the session's `spark.checkpoint.dir`; only a local session may fall back to a new temp folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(shared)


def stored(frame: DataFrame) -> DataFrame:
    """Compute `frame` once, keep it in the shared checkpoint folder, and cut its lineage there."""
    ensure_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame for broadcast when it is known to hold at most `rows` rows.

    Larger frames are returned unmarked, so the planner shuffles both sides of the join.
    """
    found = frame.limit(rows + 1).count()
    return F.broadcast(frame) if found <= rows else frame


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder (not yet created) in the shared checkpoint folder."""
    ensure_checkpoint_folder(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4()}"
