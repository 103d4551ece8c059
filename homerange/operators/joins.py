"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size a side may have and still be broadcast. Above it
# the join is left to the planner: a shuffle join, or a broadcast that AQE
# chooses once it has measured the real side at run time.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan, without running it.

    For file scans this is the on-disk size of the files read, and filters
    never lower it, so it does not understate a dimension read from storage.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is at most ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
