"""Skew-aware joins for data in which a single key, including null, may account for any share of the rows.

Adaptive query execution detects skew by compressed size, and rows that share a key compress too well to be detected.
These joins use row counts instead. Rows with *hot* keys are salted across several tasks, and the matching rows on the
other side are replicated to each. The skew profile affects only the query plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from gramloom.operators.tuning import can_broadcast, get_shuffle_partitions
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df

# Keys are counted in hash buckets, so the profile size is bounded by the shuffle partition count, regardless of the data.
_BUCKETS_PER_TASK = 64

# Hot buckets are split into slices, sized so that an evenly loaded task gets this many.
_SLICES_PER_TASK = 8

# In a many-to-many join, the approximate maximum number of rows per block on either side.
BLOCK_ROWS = 500

# Maximum number of 64-bit cells in the Bloom filter, which bounds its broadcast size regardless of the data.
SIEVE_CELLS = 2**19


@dataclass(frozen=True, eq=False)
class SkewProfile:
    """The skew of some ``keys``: ``slices`` maps each hash ``bucket`` that needs several slices to its slice count."""

    keys: Sequence[str]
    bucket: Column
    slices: Mapping[int, int]

    @property
    def is_crowded(self) -> Column | None:
        """A predicate matching rows with hot keys, or None if there are no hot keys."""
        return self.bucket.isin(list(self.slices)) if self.slices else None

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join on the keys, salting hot keys with a hash of the ``spread_by`` columns of ``rows``."""
        if not self.slices:
            return rows.join(lookup_df, list(self.keys), how)
        slices_df = create_literal_df(
            rows.sparkSession,
            list(self.slices.items()),
            "_bucket BIGINT, _slices BIGINT",
        )
        num_slices = coalesce("_slices", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_slices = df.withColumn("_bucket", self.bucket).join(
                broadcast(slices_df), "_bucket", "left"
            )
            return with_slices.select(*df.columns, salt.alias("_slice"))

        salted_df = add_salt(rows, pmod(xxhash64(*spread_by), num_slices))
        replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_slices - 1)))
        return salted_df.join(replicated_df, [*self.keys, "_slice"], how).drop("_slice")


def max_rows_per_slice(spark: SparkSession, rows: int) -> int:
    """Return the largest slice size that keeps a shuffle of ``rows`` rows balanced."""
    return max(math.ceil(rows / (get_shuffle_partitions(spark) * _SLICES_PER_TASK)), 1)


def profile_key_skew(rows: DataFrame, *key_sets: Sequence[str]) -> list[SkewProfile]:
    """Build a skew profile of ``rows`` for each of the ``key_sets`` in a single scan."""
    buckets = [_key_bucket(rows, keys) for keys in key_sets]
    bucket_counts = (
        rows.select(posexplode(array(*buckets))).groupBy("pos", "col").count().collect()
    )
    max_rows = max_rows_per_slice(
        rows.sparkSession, sum(size for *_, size in bucket_counts) // len(key_sets)
    )
    hot_buckets = [
        (pos, bucket_id, math.ceil(size / max_rows))
        for pos, bucket_id, size in bucket_counts
        if size > max_rows
    ]
    return [
        SkewProfile(
            keys,
            buckets[index],
            {
                bucket_id: slices
                for pos, bucket_id, slices in hot_buckets
                if pos == index
            },
        )
        for index, keys in enumerate(key_sets)
    ]


class SkewAwareJoiner:
    """Joins on any of the ``key_sets`` for rows that derive from a materialized ``source_df`` and retain its columns.

    Key skew is profiled once and reused across joins. Profiling is skipped if the table is too small to overload a task.
    ``how`` must be inner, left, left_semi or left_anti, and the lookup side must have few rows per key.
    """

    def __init__(self, source_df: DataFrame, *key_sets: Sequence[str]) -> None:
        self.stored = source_df
        self._key_sets = list(dict.fromkeys(map(tuple, key_sets)))

    def census(self, keys: Sequence[str]) -> SkewProfile:
        """Return the source table's skew profile for one of the key sets."""
        return self._censuses[self._key_sets.index(tuple(keys))]

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a ``lookup_df`` of any or unknown size. It is read once and need not be materialized."""
        if can_broadcast(self.stored):
            return rows.join(lookup_df, list(keys), how)
        return self.census(keys).join(
            rows,
            lookup_df,
            how,
            [name for name in self.stored.columns if name in rows.columns],
        )

    def look_up(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        sized_as: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`join`, but broadcast ``lookup_df`` if it is small.

        If it is not materialized, pass a materialized table with the same row count as ``sized_as``.
        """
        if can_broadcast(lookup_df if sized_as is None else sized_as):
            return rows.join(broadcast(lookup_df), list(keys), how)
        return self.join(rows, lookup_df, keys, how)

    @cached_property
    def _censuses(self) -> list[SkewProfile]:
        return profile_key_skew(self.stored, *self._key_sets)


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup_df`` with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    A small lookup table is broadcast; a larger one falls back to :func:`salted_join`.
    """
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, spread_by=spread_by, census=census)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`look_up`, for a ``lookup_df`` of any or unknown size. It is read once and need not be materialized.

    Hot keys are salted with a hash of the ``spread_by`` columns. If given, ``census`` is used to detect them: a cheaper
    substitute for ``rows`` with the same keys.
    """
    (profile,) = profile_key_skew(rows if census is None else census, keys)
    return profile.join(rows, lookup_df, how, spread_by)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a materialized subset of ``df`` containing every row whose ``keys`` occur in ``keys_df``.

    Each key in ``keys_df`` sets one bit of a Bloom filter that is applied while scanning the materialized ``df``, so
    ``df`` is not shuffled. False positives keep all their rows; the rate is about 3% per million keys in ``keys_df``.
    A small table is returned unfiltered.
    """
    if can_broadcast(df):
        return df
    key_hash = _hash_keys(df, keys)
    cell = pmod(shiftright(key_hash, 6), lit(SIEVE_CELLS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = keys_df.groupBy(cell.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (cell == col("_cell")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return materialize(df.join(broadcast(bloom_filter), might_match, "left_semi"))


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables on a many-to-many ``key``, where a small input can produce a huge output.

    Spark sizes tasks by their input, so it does not account for this fan-out. Each side of a hot key is split into
    blocks, and every pair of blocks can run in a separate task.
    """
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    block_rows = min(
        BLOCK_ROWS, max_rows_per_slice(keys_df.sparkSession, keys_df.count())
    )
    block_counts = (
        ceil(count_if(expr(side)) / block_rows) for side in ("is_left", "NOT is_left")
    )
    hot_keys_df = materialize(
        keys_df.groupBy(key)
        .agg(array(*block_counts).alias("_blocks"))
        .filter("array_max(_blocks) > 1")
    )

    def assign_blocks(df: DataFrame, side: int) -> DataFrame:
        num_blocks, num_other_blocks = (
            greatest(col("_blocks")[index], lit(1)) for index in (side, 1 - side)
        )
        return look_up(df, hot_keys_df, [key], spread_by=df.columns).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_blocks).alias(f"_block_{side}"),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(f"_block_{1 - side}"),
        )

    join_keys = [key, "_block_0", "_block_1"]
    repartitioned_left = assign_blocks(left, 0).repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    return repartitioned_left.join(
        assign_blocks(right, 1).hint("merge"), join_keys
    ).drop(*join_keys[1:])


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], column: Column | str, name: str
) -> DataFrame:
    """Add the minimum of ``column`` per group of non-null ``keys`` to a materialized table, as column ``name``.

    Most rows are shuffled once, for a window function. Only hot keys use an aggregation and a lookup join instead.
    """
    is_hot = profile_key_skew(df, keys)[0].is_crowded
    window_min = F.min(column).over(Window.partitionBy(*keys))
    if is_hot is None:
        return df.withColumn(name, window_min)
    regular_df = df.filter(~is_hot).withColumn(name, window_min)
    hot_df = df.filter(is_hot)
    minima_df = materialize(hot_df.groupBy(*keys).agg(F.min(column).alias(name)))
    return regular_df.unionByName(
        look_up(hot_df, minima_df, keys, "inner", spread_by=df.columns)
    )


def _key_bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    return pmod(
        _hash_keys(rows, keys),
        lit(get_shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_TASK),
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``rows``, so that both sides of a join hash identically."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
