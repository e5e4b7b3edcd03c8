"""Base classes for streaming jobs: an output directory, a checkpoint inside it, and exactly-once batch semantics.

After an interruption, Spark retries the last batch with the same batch ID and rows. The jobs use that ID as
the version of each :class:`~gramloom.sources.versioned.VersionedTable` they write, so a retry is idempotent: it
completes any missing commits and changes nothing else.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gramloom.session import STATE_STORE_SETTINGS, set_missing_configs
from gramloom.sources.scratch import new_scratch_path, scratch_scope
from gramloom.sources.tables import SCHEMAS
from gramloom.sources.versioned import VersionedTable


class StreamingJob(ABC):
    """Maintains tables under ``folder``. The checkpoint is stored there too, so that it stays in sync with them."""

    # Name of the input table that defines the stream's schema.
    input_table: str

    # If set, a backlog is processed in batches of whole files totalling about this many bytes per core.
    batch_bytes_per_core: int | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def watch(self, landing_dir: str) -> DataFrame:
        """Return a stream of the Parquet files that arrive in ``landing_dir`` or its subdirectories."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if self.batch_bytes_per_core:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * self.batch_bytes_per_core
            )
        # By default Spark skips files over a week older than the newest one, such as copies from an archive.
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            landing_dir
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. The caller sets a trigger and starts it."""
        return self._writer(stream, self.apply_batch)

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()

    def _writer(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_batch_with_cleanup(rows: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_handler(rows, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(process_batch_with_cleanup)

    def _table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge)


class DeduplicatingJob(StreamingJob):
    """Deduplicates an at-least-once source, so that :meth:`apply_batch` sees each ``id_column`` value only once."""

    id_column: str

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer. IDs stay in state indefinitely (no watermark), so no row is dropped as late.

        That state is unbounded, so a new checkpoint keeps it in RocksDB unless the session configures a state store.
        """
        set_missing_configs(stream.sparkSession, STATE_STORE_SETTINGS)
        return self._writer(stream.dropDuplicates([self.id_column]), self._apply_stored)

    def _apply_stored(self, rows: DataFrame, batch_id: int) -> None:
        """Materialize the batch before applying it.

        This updates the deduplication state exactly once and runs the batch's joins in the job's own session, which
        splits skewed keys, unlike the session of a stateful stream.
        """
        path = new_scratch_path(self.spark)
        rows.write.parquet(path)
        self.apply_batch(self.spark.read.schema(rows.schema).parquet(path), batch_id)
