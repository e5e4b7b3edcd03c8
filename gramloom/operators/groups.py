"""Skew-aware aggregation, ranking and row numbering within groups.

Word frequencies follow Zipf's law, so a single word or context can account for a large share of all rows. These
operators never shuffle such a hot group to a single task, and all of them return exact results.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.operators.tuning import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_size_in_bytes,
    choose_shuffle_partitions,
)
from gramloom.sources.scratch import materialize

# Session config for the maximum number of rows from one group that a single task should process.
HOT_GROUP_ROWS_KEY = "spark.gramloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Converts the row threshold to bytes. A table within that size fits in one task and skips hot group detection.
_BYTES_PER_ROW = 80

# Salt buckets per task, and a cap on the total so that merging their partial results cannot overload one task.
_SALTS_PER_TASK, _MOST_SALTS = 8, 1024

Columns = Sequence[Column | str]


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running ``aggregate`` of ``value``, where ``combine`` merges partial results of an earlier and a later range."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        """Create a running sum."""
        return cls(value, F.sum, operator.add)

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        """Create a running minimum."""
        return cls(value, F.min, least)


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(HOT_GROUP_ROWS_KEY, str(DEFAULT_HOT_GROUP_ROWS)))


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` without disabling skew handling in an adjacent join on the same keys.

    Spark splits a skewed join partition only if no other operator shares the join's shuffles. Wrapping the keys in
    a struct gives the aggregation its own shuffle and map-side combine.
    """
    grouped = rows.groupBy(struct(*keys).alias("_group")).agg(*aggregates)
    return grouped.select("_group.*", *grouped.columns[1:])


def with_group_aggregates(
    materialized: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back onto its rows. A window would process each group in a single task."""
    return SkewAwareJoiner(materialized, keys).look_up(
        materialized,
        aggregate_groups(materialized, keys, *aggregates),
        keys,
        sized_as=materialized,
    )


def argmax(item: Column | str, score: Column) -> Column:
    """Aggregate to the highest-scoring item, choosing the bytewise smallest on ties. Null scores are ignored."""
    return min_by(item, when(score.isNotNull(), struct(-score, item)))


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Columns, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``k`` rows per group.
    See :func:`aggregate_groups` for why the keys are wrapped in a struct.
    """
    window = Window.partitionBy(struct(*keys)).orderBy(*order)
    return rows.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def top_k_multistage(
    rows: DataFrame, keys: Sequence[str], order: Columns, k: int
) -> DataFrame:
    """Run :func:`top_k_per_group` in two stages, for a few large groups that span all shuffle partitions.

    A single stage would send ``k`` rows from every partition to one task. Reducing buckets of partitions first
    means that a group's rows per task grow only with the square root of the partition count.
    """
    bucket = spark_partition_id() % math.isqrt(
        get_shuffle_partitions(rows.sparkSession)
    )
    partial_top_k = top_k_per_group(
        rows.withColumn("_heat", bucket), [*keys, "_heat"], order, k
    )
    return top_k_per_group(partial_top_k.drop("_heat", "rank"), keys, order, k)


def top_k_with_total(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    score: str,
    k: int,
    weight: Column,
    sliced: bool = True,
) -> DataFrame:
    """Return each group's top ``k`` items by score, with ``rank`` and the ``group_total`` of ``weight`` over all rows.

    Both are computed in one pass: each salt bucket is ranked and summed, then the partial results are merged.
    If no group is hot, pass ``sliced=False`` to skip salting and use a single window.
    """

    def select_top_k(
        candidates: DataFrame, partition_columns: Columns, row_weight: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_columns).orderBy(desc(score), item)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            "rank": row_number().over(rank_window),
            "group_total": F.sum(row_weight).over(total_window),
        }
        return candidates.withColumns(columns).filter(col("rank") <= k)

    if not sliced:
        return select_top_k(rows, keys, weight)
    num_salts = min(
        _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MOST_SALTS
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(item), num_salts)).repartition(
        *keys, "_salt"
    )
    partial_top_k = select_top_k(salted, [*keys, "_salt"], weight).drop("_salt")
    return select_top_k(partial_top_k, keys, expr("IF(rank = 1, group_total, 0)"))


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``. See :func:`running_aggregates`."""
    return _cast_rank_to_int(
        running_totals(rows, keys, order, {"rank": lit(1)}, census)
    )


def rank_presplit_groups(
    rows: DataFrame, keys: Sequence[str], order: Columns, is_hot: bool
) -> DataFrame:
    """Rank rows like :func:`rank_within_groups` when either all groups or none are known to be hot."""
    return _cast_rank_to_int(
        (_aggregate_over_range_partitions if is_hot else _aggregate_over_window)(
            rows, keys, order, {"rank": RunningAggregate.sum(lit(1))}
        )
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    weights: Mapping[str, Column],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a running sum within each group for each of ``weights``. See :func:`running_aggregates`."""
    return running_aggregates(rows, keys, order, _build_running_sums(weights), census)


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    aggregates: Mapping[str, RunningAggregate],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add each of ``aggregates``, computed from the start of the group through the current row.

    ``order`` must have no ties within a group. Regular groups use a single window; hot groups are range-partitioned.
    If given, ``census`` is used to detect hot groups; it should be a cheap proxy for ``rows`` with the same keys.
    """
    is_hot = hot_group_condition(
        SkewAwareJoiner(rows if census is None else census, keys), keys
    )
    if is_hot is None:
        return _aggregate_over_window(rows, keys, order, aggregates)
    rows = materialize(rows)
    regular_groups = _aggregate_over_window(
        rows.filter(~is_hot), keys, order, aggregates
    )
    return regular_groups.unionByName(
        _aggregate_over_range_partitions(rows.filter(is_hot), keys, order, aggregates)
    )


def global_running_totals(
    rows: DataFrame, order: Columns, weights: Mapping[str, Column]
) -> DataFrame:
    """Compute :func:`running_totals` over the whole table, for example to assign consecutive row numbers."""
    return _aggregate_over_range_partitions(
        rows.withColumn("_all", lit(0)), ["_all"], order, _build_running_sums(weights)
    ).drop("_all")


def hot_group_condition(joiner: SkewAwareJoiner, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching groups that would skew a window over ``keys``, or None if there are none."""
    max_task_bytes = (
        get_hot_group_threshold(joiner.stored.sparkSession) * _BYTES_PER_ROW
    )
    is_small = (
        can_broadcast(joiner.stored)
        and estimate_size_in_bytes(joiner.stored) <= max_task_bytes
    )
    return None if is_small else joiner.census(keys).is_crowded


def _build_running_sums(weights: Mapping[str, Column]) -> dict[str, RunningAggregate]:
    return {name: RunningAggregate.sum(weight) for name, weight in weights.items()}


def _cast_rank_to_int(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("rank", col("rank").cast("int"))


def _aggregate_over_window(
    rows: DataFrame,
    keys: Columns,
    order: Columns,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_range_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition, then combine them with the group's preceding partitions.

    Range boundaries are sampled, so the partition assignment is materialized before two plans read it. Only the first
    group in a partition can start in an earlier one, which limits the broadcast to one row per partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    keyed = partitioned.withColumn("_group", struct(*keys))
    range_keys = ["_group", "_range"]
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = {
        f"_before_{name}": agg.aggregate(name).over(preceding_window)
        for name, agg in aggregates.items()
    }
    range_totals = keyed.groupBy(*range_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_totals = (
        range_totals.withColumns(prefix_columns)
        .select(*range_keys, *prefix_columns)
        .dropna(how="all", subset=list(prefix_columns))
    )

    by_range = keyed.repartitionById(choose_shuffle_partitions(partitioned), "_range")
    result = _aggregate_over_window(
        by_range, [*keys, "_range"], order, aggregates
    ).join(broadcast(prefix_totals), range_keys, "left")
    for name, agg in aggregates.items():
        prefix_value = col(f"_before_{name}")
        local_value = col(name)
        result = result.withColumn(
            name,
            coalesce(agg.combine(prefix_value, local_value), prefix_value, local_value),
        )
    return result.select(*rows.columns, *aggregates)
