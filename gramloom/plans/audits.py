"""Data quality queries for the raw lines, n-gram counts, stop word list and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.jobs.importing import check_counts
from gramloom.operators import count_audits, line_audits, model_audits
from gramloom.operators.records import validate_records
from gramloom.operators.stored_counts import CountLines
from gramloom.operators.vocabulary import most_connected_words
from gramloom.plans.dataset import Dataset
from gramloom.sources.scratch import resolve_output_dir


def strict_count_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return lines with a non-integer count, write a pass/fail status, and report negative counts."""
    fatal_errors, _ = check_counts(
        Dataset(spark, data_dir).table("ngram_lines"), resolve_output_dir(spark, output)
    )
    return fatal_errors


def line_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected raw lines per file, broken down by rejection reason."""
    dataset = Dataset(spark, data_dir)
    return line_audits.count_verdicts_per_file(dataset.records(), dataset.words)


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's parsed fields and validation result, to drill into the rejection report."""
    dataset = Dataset(spark, data_dir)
    validated = validate_records(dataset.records(), dataset.words)
    return validated.select(
        "source_file", "record_no", "ngram", "n", "pub_year", "ngram_count", "verdict"
    )


def local_aggregation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's reduction factor from local aggregation: accepted lines per distinct n-gram."""
    dataset = Dataset(spark, data_dir)
    return line_audits.aggregation_ratio_per_file(dataset.records(), dataset.words)


def repeated_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (n-gram, year) keys and measure how much redelivered records inflate their counts."""
    dataset = Dataset(spark, data_dir)
    return line_audits.find_duplicate_ngram_years(dataset.records(), dataset.words)


def pointed_word_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that are rejected only because words contain vowel points or invisible characters."""
    dataset = Dataset(spark, data_dir)
    return line_audits.find_recoverable_pointed_ngrams(dataset.records(), dataset.words)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the counts each stop word filters out, and how much removing it from the list would recover."""
    dataset = Dataset(spark, data_dir)
    return line_audits.stop_list_impact(
        dataset.records(), dataset.table("stop_words"), dataset.words
    )


def stop_word_candidates(spark: SparkSession, data_dir: str, k: int = 150) -> DataFrame:
    """Return the ``k`` words with the most distinct neighbours as stop word candidates."""
    return most_connected_words(Dataset(spark, data_dir).counts(1, 2), k)


def missing_subgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams that are required by trigrams but missing from the corpus."""
    return count_audits.find_missing_subgrams(Dataset(spark, data_dir).counts())


def count_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams whose count exceeds that of a subgram, which causes probabilities above 1."""
    return count_audits.find_count_order_violations(Dataset(spark, data_dir).counts())


def count_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting unigram and bigram counts in the stored count lines, before computing probabilities."""
    return CountLines(Dataset(spark, data_dir).texts("count_lines")).conflicts()


def context_probability_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total probability mass and next-word uncertainty of each context."""
    return model_audits.context_mass(Dataset(spark, data_dir).model())


def sparse_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per context, the continuations and probability mass the sparse model drops from the full model."""
    return model_audits.suffix_dedup_loss(Dataset(spark, data_dir).counts())


def hot_key_report(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """List hot keys (words, contexts, suffixes) in the bigrams and trigrams, to check for skew before sharding."""
    return count_audits.find_hot_keys(Dataset(spark, data_dir).summed(2, 3), min_share)
