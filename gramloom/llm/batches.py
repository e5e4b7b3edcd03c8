"""Helpers for streaming rows to Python workers in bounded batches and for broadcasting models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramloom.session import set_missing_configs

Item = TypeVar("Item")

_MAX_BATCH_ROWS = 512
_BATCH_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256


def chunks(
    items: Iterable[Item], size_func: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Split items into consecutive chunks, ending each once its total size reaches or exceeds ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def row_bytes(row: tuple) -> int:
    """Estimate the in-memory size in bytes of a row of scalar, string and binary values."""
    return _ROW_OVERHEAD_BYTES + sum(
        [len(value) for value in row if isinstance(value, (str, bytes))]
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    size_func: Callable[[tuple], int] = row_bytes,
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator using ``mapInArrow``.

    For text rows, Spark's default Arrow batch size uses several hundred megabytes of off-heap executor memory, so a
    smaller size is set unless the session already configures one. ``size_func`` returns an output row's size in bytes.
    """
    set_missing_configs(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
    )
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(func(iter_rows(batches)), size_func, _BATCH_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive tasks, so each pool would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _MAX_BATCH_ROWS).columns
                )
            )


def share(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object and its class using cloudpickle. A plain broadcast pickles the class only by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
