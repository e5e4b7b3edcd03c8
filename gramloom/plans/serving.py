"""Model serving queries: suggestions, completions and phrase generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators import generation, model, personal, suggestions
from gramloom.plans.dataset import Dataset
from gramloom.sources.scratch import materialize, resolve_output_dir
from gramloom.sources.tables import write_table


def top_continuations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most likely next words for each context."""
    return model.top_k_continuations(Dataset(spark, data_dir).counts(), k)


def word_pair_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most likely next words for each pair in the analyst-provided ``word_pairs`` table."""
    dataset = Dataset(spark, data_dir)
    return model.continuations_from_records(
        dataset.records(), dataset.words, dataset.table("word_pairs"), k
    )


def completion_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    max_prefix: int = 3,
) -> DataFrame:
    """Write the top ``k`` words per context and typed prefix, sorted so lookups by context can skip row groups."""
    index = materialize(
        suggestions.build_prefix_index(Dataset(spark, data_dir).model(), k, max_prefix)
    )
    return write_table(
        index.orderBy(*model.CONTEXT_COLUMNS, "prefix"),
        f"{resolve_output_dir(spark, output)}/completion_index",
    )


def backoff_suggestions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Suggest words for all logged requests, backing off to shorter contexts when there are too few candidates."""
    dataset = Dataset(spark, data_dir)
    return suggestions.suggestions_with_fallback(
        dataset.counts(), dataset.table("suggest_requests"), k
    )


def personalised_suggestions(
    spark: SparkSession, data_dir: str, corpus_weight: float = personal.CORPUS_WEIGHT
) -> DataFrame:
    """Suggest a word for each request using the model and the device's prior history, with no lookahead."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("suggest_requests")
    return personal.personal_suggestions(
        materialize(dataset.model()), requests, dataset.words, corpus_weight
    )


def middle_word_fillers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent middle words for each ``w1 * w3`` pattern."""
    return suggestions.top_middle_words(Dataset(spark, data_dir).summed(3), k)


def greedy_phrase_completion(
    spark: SparkSession, data_dir: str, length: int = 8
) -> DataFrame:
    """Complete each context with greedy decoding, appending the most likely word at each step."""
    return generation.generate_greedy_phrases(Dataset(spark, data_dir).model(), length)


def beam_phrase_completion(
    spark: SparkSession, data_dir: str, length: int = 4, width: int = 5
) -> DataFrame:
    """Return the top completions for each pair in ``word_pairs`` using beam search."""
    dataset = Dataset(spark, data_dir)
    return generation.beam_search(
        dataset.model(), dataset.table("word_pairs"), length, width
    )


def sampled_phrases(
    spark: SparkSession, data_dir: str, length: int = 5, seed: int = 0
) -> DataFrame:
    """Sample a phrase from the model for each context. Results are deterministic for a given ``seed``."""
    return generation.sample_phrases(Dataset(spark, data_dir).model(), length, seed)
