"""Unique row keys, so that results can be computed on narrow projections and joined back to the full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from gramloom.operators.groups import global_running_totals
from gramloom.operators.tuning import broadcast_if_small, repartition_if_small
from gramloom.sources.scratch import materialize

# Below this size per core, a table is often a single row group and would be read by only one task.
_SPREAD_BYTES_PER_CORE = 4 * 2**20


def select_and_spread(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column exactly matching each name, repartitioning across all cores if the table is small."""
    positional_df = df.toDF(*_slots(df))
    return repartition_if_small(positional_df, _SPREAD_BYTES_PER_CORE).select(
        *_restore_column_names(df.columns, names)
    )


class KeyedTable:
    """A table with a unique, non-null ``key`` that is stable across scans.

    Keys follow ascending id order, or descending order if ``descending`` is set. Null ids sort last, and ties are
    broken by a hash of the row content. Unique, non-null ids provide the key directly; otherwise the table is
    materialized with row numbers.
    """

    def __init__(
        self, df: DataFrame, id_column: str = "doc_id", descending: bool = False
    ) -> None:
        self._names, self._slots = df.columns, _slots(df)
        positional_df = df.toDF(*self._slots)
        identifier = col(self._slots[self._names.index(id_column)]).cast("long")
        sort_key = bitwise_not(identifier) if descending else identifier
        self._rows = (
            positional_df.withColumn("key", sort_key)
            if _is_unique_key(positional_df, sort_key)
            else _add_row_numbers(positional_df, sort_key)
        )

    def select(self, *names: str) -> DataFrame:
        """Select ``key`` and the named columns, repartitioning across all cores if the table is small."""
        return repartition_if_small(self._rows, _SPREAD_BYTES_PER_CORE).select(
            "key", *_restore_column_names(self._names, names)
        )

    def without(self, keys_to_drop: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``keys_to_drop``."""
        keys = broadcast_if_small(materialize(keys_to_drop.select("key")))
        return self._restored(self._rows.join(keys, "key", "left_anti"))

    def repeated(self, copy_counts: DataFrame) -> DataFrame:
        """Return each original row ``copies`` times, looking up the count by ``key`` in ``copy_counts``."""
        positive_counts = broadcast_if_small(
            materialize(copy_counts.select("key", "copies").filter("copies > 0"))
        )
        return self._restored(
            self._rows.join(positive_counts, "key").withColumn(
                "copy", expr("explode(sequence(1, copies))")
            )
        )

    def _restored(self, df: DataFrame) -> DataFrame:
        return df.select(*self._slots).toDF(*self._names)


def _slots(df: DataFrame) -> list[str]:
    """Return positional column names, which prevent collisions between input columns and internal ones."""
    return [f"_{position}" for position in range(len(df.columns))]


def _restore_column_names(columns: list[str], names: tuple[str, ...]) -> list[Column]:
    return [col(f"_{columns.index(name)}").alias(name) for name in names]


def _is_unique_key(df: DataFrame, key: Column) -> bool:
    return (
        df.groupBy(key.alias("rank"))
        .count()
        .filter("count > 1 OR rank IS NULL")
        .isEmpty()
    )


def _add_row_numbers(df: DataFrame, sort_key: Column) -> DataFrame:
    """Number rows by ``sort_key``, then content hash. Physical position only breaks ties between identical rows."""
    indexed_df = materialize(df.withColumn("place", monotonically_increasing_id()))
    content_hash = xxhash64(to_json(struct(*df.columns)))
    sort_keys_df = materialize(
        indexed_df.select(
            sort_key.alias("rank"), content_hash.alias("content"), "place"
        )
    )
    row_numbers = global_running_totals(
        sort_keys_df, [asc_nulls_last("rank"), "content", "place"], {"key": lit(1)}
    )
    return indexed_df.join(
        broadcast_if_small(materialize(row_numbers.select("place", "key"))), "place"
    )
