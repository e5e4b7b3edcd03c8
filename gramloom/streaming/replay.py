"""Replay a stored table through a streaming job in batches, for backfills and restart testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from gramloom.sources import files
from gramloom.sources.scratch import new_scratch_path
from gramloom.sources.tables import get_observed_metric
from gramloom.streaming.base import StreamingJob


def assign_batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number that splits ``df`` into roughly equal batches by a numeric or time column."""
    arrival_value = col(arrival_col).cast("double")
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(arrival_value.alias("moment")).approxQuantile(
        "moment", quantiles, 0.01
    )
    return sum(
        ((arrival_value > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def replay(
    df: DataFrame, job: StreamingJob, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` through ``job`` in batches ordered by ``arrival_col`` and return the job's result.

    Each batch is moved into the landing directory in one rename. The job stops after each batch and restarts from its
    checkpoint for the next. Batches use separate scans because a partitioned write would sort whole splits in memory.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark)
    landing_dir = new_scratch_path(spark)
    batch_number = assign_batch_number(df, arrival_col, num_batches)
    files.make_dirs(spark, landing_dir)
    stream = job.watch(landing_dir)
    for index in range(num_batches):
        batch_df = df.filter(batch_number == index).observe(
            observation := Observation(), count("*").alias("rows")
        )
        batch_df.write.parquet(f"{staging_dir}/{index}")
        if get_observed_metric(observation, "rows"):
            files.rename_path(spark, f"{staging_dir}/{index}", f"{landing_dir}/{index}")
            job.catch_up(stream)
    return job.result()
