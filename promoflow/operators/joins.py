"""Helpers for joins and shuffles: broadcasts behind a size check, and an even spread of costly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side we broadcast on our own. Above it the planner keeps a shuffle join, and adaptive
# execution may still broadcast at run time once it has measured the real size.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``: file sizes for scans, upper bounds for what is built on them."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint only when the estimated size is at most ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def spread(df: DataFrame, key: str | Column) -> DataFrame:
    """``df`` dealt by ``key`` over the session's number of shuffle partitions.

    For rows that are small but costly to work on: adaptive execution judges partitions by their
    bytes and would put such rows into a few tasks. A number that is asked for is kept, unless the rows
    lie by the very same key already.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
