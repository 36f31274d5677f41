"""Size checks for choosing between a small-table fast path and the scalable default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from file sizes without running a job; very large if unknown."""
    return df._jdf.queryExecution().withCachedData().stats().sizeInBytes()


def is_small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is at most ``max_bytes``."""
    return estimated_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise the join shuffles as usual."""
    return broadcast(df) if is_small(df) else df


def shuffle_width(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce input splits to roughly the shuffle partition count, without a shuffle.

    Use before a sketch or top-k, where a single task merges one partial result per partition.
    The number of partial results then scales with cluster size rather than data size.
    """
    return df.coalesce(
        max(shuffle_width(df), 2 * df.sparkSession.sparkContext.defaultParallelism)
    )
