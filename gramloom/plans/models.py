"""Queries that build language models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gramloom.jobs import publishing, releasing, selecting
from gramloom.jobs.counting import RawCorpus
from gramloom.operators import backoff, model, smoothing
from gramloom.operators.counts import NgramCounts
from gramloom.operators.records import LineFormat
from gramloom.operators.running_text import count_prose
from gramloom.plans.dataset import Dataset
from gramloom.sources.arpa import write_arpa
from gramloom.sources.files import write_report
from gramloom.sources.scratch import materialize, resolve_output_dir
from gramloom.sources.tables import table_path, write_table


def trigram_model(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Publish the interpolated trigram model and read it back, ranked within each context."""
    corpus = RawCorpus(
        [table_path(data_dir, "ngram_lines")], "parquet", Dataset(spark, data_dir).words
    )
    return publishing.read_model(
        spark,
        publishing.publish_model(
            spark, corpus, resolve_output_dir(spark, output), resume
        ),
    )


def gated_model_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the passages to the corpus and publish the new model only if it does not regress on logged requests."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    corpus = RawCorpus([table_path(data_dir, "ngram_lines")], "parquet", dataset.words)
    report = releasing.release_model(
        corpus, dataset.texts(), dataset.table("suggest_requests"), output_dir
    )
    hit_columns = {
        name: lit(report[name]).cast("bigint") for name in ("old_hits", "new_hits")
    }
    return (
        releasing.get_release_table(spark, output_dir).read().withColumns(hit_columns)
    )


def model_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_entries: int | None = None,
    keep_share: float = 0.9,
) -> DataFrame:
    """Evaluate four normalised models on the passages and publish the best with at most ``max_entries`` n-grams.

    ``max_entries`` defaults to all unigrams plus the ``keep_share`` fraction of observed bigrams and trigrams.
    """
    dataset = Dataset(spark, data_dir)
    counts = dataset.counts()
    if max_entries is None:
        num_unigrams, num_higher_order = (
            counts.table.filter("total > 0")
            .selectExpr("count_if(n = 1)", "count_if(n > 1)")
            .first()
        )
        max_entries = num_unigrams + int(keep_share * num_higher_order)
    return selecting.select_model(
        counts,
        dataset.texts(),
        dataset.words,
        max_entries,
        resolve_output_dir(spark, output),
    )


def ranked_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked trigram model for further analysis, without publishing any files."""
    return model.ranked_model(Dataset(spark, data_dir).counts())


def trigram_model_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked model, dropping trigrams whose middle word or context is missing from the counts."""
    return model.ranked_model(Dataset(spark, data_dir).counts(), drop_missing=True)


def trigram_model_by_occurrences(
    spark: SparkSession, data_dir: str, count_field: int = 3, field_count: int = 5
) -> DataFrame:
    """Build the ranked model from ``count_field`` of the raw lines (by default, occurrence rather than book counts)."""
    return model.ranked_model(
        Dataset(spark, data_dir, LineFormat(count_field, field_count)).counts()
    )


def one_trigram_per_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the first sparse-model rule: deduplicate trigrams by suffix, keeping the first in byte order."""
    return model.deduplicate_by_suffix(Dataset(spark, data_dir).model())


def one_trigram_per_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the second sparse-model rule: keep the first word in byte order per context and probability."""
    return model.deduplicate_ties(Dataset(spark, data_dir).model())


def trigram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each probability into its six counts, two weights and three relative frequencies."""
    return model.explain_probabilities(Dataset(spark, data_dir).counts())


def document_trigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked model from document text instead of precomputed n-gram counts."""
    return model.ranked_model(
        NgramCounts.store(count_prose(Dataset(spark, data_dir).texts("documents")))
    )


def bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked bigram model for single-word contexts."""
    return model.ranked_bigram_model(Dataset(spark, data_dir).counts(1, 2))


def decade_trigram_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decade: int | None = None,
) -> DataFrame:
    """Write one ranked model per decade, or rebuild only the model for ``decade`` if given."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    if decade is not None:
        return publishing.rebuild_decade_model(
            dataset.records(), dataset.words, output_dir, decade
        )
    return publishing.publish_decade_models(
        dataset.records(), dataset.words, output_dir
    )


def good_turing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts of counts and their Good-Turing adjustments, for choosing discounts and cut-offs."""
    return smoothing.good_turing(Dataset(spark, data_dir).summed())


def kneser_ney_model(
    spark: SparkSession, data_dir: str, discount: float = 0.75
) -> DataFrame:
    """Build an interpolated Kneser-Ney model, the standard alternative to log-count weights."""
    return smoothing.kneser_ney(Dataset(spark, data_dir).counts(3), discount)


def pruned_trigram_model(
    spark: SparkSession, data_dir: str, output: str | None = None, min_gain: float = 5.0
) -> DataFrame:
    """Write the trigrams that gain at least ``min_gain`` over the bigram estimate, and report before/after counts."""
    output_dir = resolve_output_dir(spark, output)
    gains = materialize(smoothing.gain_over_bigrams(Dataset(spark, data_dir).counts()))
    pruned = write_table(
        gains.filter(col("gain") >= min_gain), f"{output_dir}/pruned_model"
    )
    write_report(
        spark,
        output_dir,
        {"trigrams_before": gains.count(), "trigrams_after": pruned.count()},
    )
    return pruned


def backoff_model_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a normalised back-off model in ARPA format."""
    return _export_model(
        backoff.discounted_entries(Dataset(spark, data_dir).counts()),
        resolve_output_dir(spark, output),
    )


def entropy_pruned_backoff_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_share: float = 0.5,
) -> DataFrame:
    """Export an entropy-pruned ARPA back-off model with all unigrams and ``keep_share`` of the higher-order n-grams."""
    output_dir = resolve_output_dir(spark, output)
    entries = backoff.discounted_entries(Dataset(spark, data_dir).counts())
    num_higher_order = entries.filter("n > 1").count()
    budget = int(keep_share * num_higher_order)
    pruned = _export_model(backoff.prune_by_entropy(entries, budget), output_dir)
    write_report(
        spark, output_dir, {"bigrams_and_trigrams": num_higher_order, "budget": budget}
    )
    return pruned


def _export_model(entries: DataFrame, output_dir: str) -> DataFrame:
    backoff_model = write_table(
        backoff.with_backoff_weights(entries), f"{output_dir}/backoff_model"
    )
    write_arpa(backoff_model, f"{output_dir}/arpa")
    return backoff_model
