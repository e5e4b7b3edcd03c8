"""Backfill queries that replay a stored table through a streaming job and return the job's output table.

The job's tables and checkpoint are written to ``output``, which defaults to a new directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators.model import known_contexts
from gramloom.operators.words import WORD_COLUMNS
from gramloom.plans.dataset import Dataset
from gramloom.sources import files
from gramloom.sources.scratch import resolve_output_dir
from gramloom.sources.tables import write_table
from gramloom.streaming.counts import ModelRefreshJob, RunningCountsJob
from gramloom.streaming.replay import replay
from gramloom.streaming.requests import (
    HourlyCoverageJob,
    NewTrigramsJob,
    PersonalisedSuggestionJob,
    SuggestionJob,
)
from gramloom.streaming.revisions import RevisionUpsertJob


def _require_empty_output_dir(spark: SparkSession, output: str | None) -> str:
    """Resolve the output directory and fail if it has a checkpoint, as a backfill would double-count existing rows."""
    output_dir = resolve_output_dir(spark, output)
    if files.exists(spark, f"{output_dir}/checkpoint"):
        raise FileExistsError(
            f"{output_dir} already holds a streaming job; choose a new folder for a backfill"
        )
    return output_dir


def stream_ngram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running n-gram counts and the corpus total from a stream of raw lines."""
    dataset = Dataset(spark, data_dir)
    job = RunningCountsJob(
        spark, _require_empty_output_dir(spark, output), dataset.words
    )
    return replay(dataset.table("ngram_lines"), job, "record_no")


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the published table of each context's top next word from a stream of raw lines."""
    dataset = Dataset(spark, data_dir)
    job = ModelRefreshJob(
        spark, _require_empty_output_dir(spark, output), dataset.words
    )
    return replay(dataset.table("ngram_lines"), job, "record_no")


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest revisions from a change feed with late rows, duplicates and retractions."""
    dataset = Dataset(spark, data_dir)
    job = RevisionUpsertJob(
        spark, _require_empty_output_dir(spark, output), dataset.words
    )
    return replay(dataset.table("ngram_revisions"), job, "arrived_at")


def stream_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve a stream of suggestion requests from the stored model, processing each exactly once."""
    dataset = Dataset(spark, data_dir)
    job = SuggestionJob(
        spark, _require_empty_output_dir(spark, output), dataset.model()
    )
    return replay(dataset.table("suggest_requests"), job, "arrived_at")


def stream_personalised_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve a stream of suggestion requests from the stored model and incrementally updated device history."""
    dataset = Dataset(spark, data_dir)
    job = PersonalisedSuggestionJob(
        spark, _require_empty_output_dir(spark, output), dataset.model(), dataset.words
    )
    return replay(dataset.table("suggest_requests"), job, "arrived_at")


def stream_hourly_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the hourly number of requests whose context is covered by the model."""
    dataset = Dataset(spark, data_dir)
    output_dir = _require_empty_output_dir(spark, output)
    job = HourlyCoverageJob(
        spark,
        output_dir,
        write_table(known_contexts(dataset.counts(2, 3)), f"{output_dir}/contexts"),
    )
    return replay(dataset.table("suggest_requests"), job, "arrived_at")


def stream_new_trigrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect user-entered trigrams that are missing from the corpus, as candidates for the next model."""
    dataset = Dataset(spark, data_dir)
    job = NewTrigramsJob(
        spark,
        _require_empty_output_dir(spark, output),
        dataset.counts(3).of(*WORD_COLUMNS),
        dataset.words,
    )
    return replay(dataset.table("suggest_requests"), job, "arrived_at")
