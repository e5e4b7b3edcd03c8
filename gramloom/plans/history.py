"""Queries for corpus trends over time and for count revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.jobs.revising import YearlyCountStore
from gramloom.operators import trends
from gramloom.operators.revisions import find_best_word_changes
from gramloom.plans.dataset import Dataset
from gramloom.sources.scratch import resolve_output_dir
from gramloom.streaming.replay import assign_batch_number


def yearly_ngram_frequency(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Compute the raw and smoothed relative frequency of each n-gram per year."""
    return trends.usage_curves(Dataset(spark, data_dir).summed(by=["pub_year"]), radius)


def ngram_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each n-gram's first, peak and last year, and its longest run of consecutive years."""
    return trends.compute_lifespans(Dataset(spark, data_dir).summed(by=["pub_year"]))


def rising_words(
    spark: SparkSession, data_dir: str, k: int = 20, min_count: int = 20
) -> DataFrame:
    """Return the top ``k`` words per decade by growth in relative frequency since the previous decade."""
    return trends.top_rising_words(
        Dataset(spark, data_dir).counts(1, by=["decade"]), k, min_count
    )


def decade_collocations(
    spark: SparkSession, data_dir: str, k: int = 100, min_count: int = 5
) -> DataFrame:
    """Return the top ``k`` bigrams per decade by normalised pointwise mutual information (NPMI)."""
    return trends.top_collocations(
        Dataset(spark, data_dir).counts(1, 2, by=["decade"]), k, min_count
    )


def continuation_drift(
    spark: SparkSession, data_dir: str, first_new_year: int = 1950, min_count: int = 10
) -> DataFrame:
    """Measure the drift in each context's next-word distribution between older and newer books."""
    dataset = Dataset(spark, data_dir)
    return trends.measure_context_drift(
        dataset.records(), dataset.words, first_new_year, min_count
    )


def yearly_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the yearly counts and merge the revisions into them, batched by arrival time."""
    dataset = Dataset(spark, data_dir)
    store = YearlyCountStore(spark, resolve_output_dir(spark, output), dataset.words)
    store.load(dataset.summed(by=["pub_year"]))
    revisions = dataset.table("ngram_revisions")
    batch_number = assign_batch_number(revisions, "arrived_at", batches)
    for batch in range(batches):
        store.merge(revisions.filter(batch_number == batch))
    return store.read()


def best_continuation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contexts that must be republished because revisions change their top-ranked next word."""
    dataset = Dataset(spark, data_dir)
    return find_best_word_changes(
        dataset.records(), dataset.table("ngram_revisions"), dataset.words
    )
