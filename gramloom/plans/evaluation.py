"""Queries that evaluate the model on held-out text and logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators import evaluation
from gramloom.operators.keystrokes import count_keystrokes
from gramloom.plans.dataset import Dataset
from gramloom.sources.files import write_report
from gramloom.sources.scratch import materialize, resolve_output_dir


def passage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log probability of each passage, including unseen trigrams."""
    dataset = Dataset(spark, data_dir)
    return evaluation.score_passages(dataset.counts(), dataset.texts(), dataset.words)


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unigram, bigram and trigram perplexity on the passages of each decade."""
    dataset = Dataset(spark, data_dir)
    return evaluation.perplexity_by_decade(
        dataset.counts(), dataset.texts(), dataset.words
    )


def heldout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each book's unigrams, bigrams and trigrams appear in the corpus."""
    dataset = Dataset(spark, data_dir)
    return evaluation.coverage_by_book(dataset.counts(), dataset.texts(), dataset.words)


def decade_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trigram model with leave-one-decade-out cross-validation."""
    return evaluation.leave_one_decade_out(
        Dataset(spark, data_dir).counts(by=["decade"])
    )


def suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against the model and return daily hit counts and mean reciprocal rank."""
    dataset = Dataset(spark, data_dir)
    return evaluation.daily_accuracy(
        dataset.counts(), dataset.table("suggest_requests")
    )


def keystroke_savings(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Count keystrokes per passage with suggestions shown before every letter, and report the savings rate."""
    dataset = Dataset(spark, data_dir)
    keystrokes = materialize(
        count_keystrokes(dataset.model(), dataset.texts(), dataset.words, k)
    )
    totals = keystrokes.selectExpr(
        "coalesce(sum(letters), 0) AS letters",
        "coalesce(sum(keystrokes), 0) AS keystrokes",
    )
    metrics = totals.selectExpr(
        "*", "1 - try_divide(keystrokes, letters) AS share_saved"
    ).first()
    write_report(spark, resolve_output_dir(spark, output), metrics.asDict())
    return keystrokes
