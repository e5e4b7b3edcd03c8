"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several plans read is materialized there as Parquet. Unlike a cache, it survives executor loss,
truncates the lineage, and gives the planner accurate size statistics, so a join broadcasts it only when it is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gramloom.sources import files
from gramloom.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dir_by_app: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gramloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, valid until the enclosing :func:`scratch_scope` or the application ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dir_by_app:
        _scratch_dir_by_app[app_id] = files.create_temp_dir(
            spark, get_shared_dir(spark)
        )
    return f"{_current_scope.get() or _scratch_dir_by_app[app_id]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running job."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory that is not cleaned up."""
    return output_dir or f"{get_shared_dir(spark)}/gramloom-output-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return write_table(df, new_scratch_path(df.sparkSession), partition_by)
