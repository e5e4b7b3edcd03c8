"""Performance tuning helpers for cases where Spark's estimates are inaccurate. None of them changes query results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 8 * 2**20
MIN_BYTES_PER_TASK = 2**18

# Up to this much input per core, a scan may have too few row groups to keep all cores busy.
SMALL_INPUT_BYTES_PER_CORE = 64 * 2**20

# Sentinel the planner reports for an input of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a materialized table is based on its file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or literal table if :func:`can_broadcast`; otherwise return it unchanged."""
    return broadcast(df) if can_broadcast(df) else df


def can_broadcast(df: DataFrame) -> bool:
    """Check whether broadcast joins are enabled and a materialized table is small enough to broadcast."""
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and estimate_size_in_bytes(df) <= MAX_BROADCAST_BYTES


def repartition_if_small(
    df: DataFrame, bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are already parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_in_bytes(df) < cores * bytes_per_core
        else df
    )


def num_partitions_for_size(df: DataFrame, bytes_per_task: int) -> int:
    """Return the partition count that gives each task ``bytes_per_task`` of the source tables, at least one per core."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(known_bytes / bytes_per_task),
    )


def repartition_by_size(df: DataFrame, bytes_per_task: int, *keys: str) -> DataFrame:
    """Repartition round-robin or by ``keys``, using :func:`num_partitions_for_size` to scale task count with input size."""
    return df.repartition(num_partitions_for_size(df, bytes_per_task), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small partitions about to grow."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return a fixed shuffle partition count for a materialized table: the configured count, or fewer if it is small."""
    spark = df.sparkSession
    size_based_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_in_bytes(df) // MIN_BYTES_PER_TASK,
    )
    return min(get_shuffle_partitions(spark), size_based_partitions)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to parse, without predicate pushdown.

    Spark pushes ``where`` below the parsing and re-evaluates it for every column reference, even though no scan can
    use such a predicate. Exploding an array of zero or one elements filters rows without being pushed down.
    """
    flagged = df.withColumn("_kept", condition)
    return flagged.selectExpr(
        *df.columns, "explode(IF(_kept, array(true), NULL)) AS _row"
    ).drop("_row")
