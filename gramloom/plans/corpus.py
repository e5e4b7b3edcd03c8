"""Queries for corpus ingestion and n-gram counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.text import join_words
from gramloom.jobs.exporting import (
    export_by_source,
    export_yearly_records,
    read_by_source,
)
from gramloom.jobs.importing import import_lines
from gramloom.jobs.repacking import repack_corpus
from gramloom.jobs.repairing import publish_repaired_counts
from gramloom.operators import running_text, vocabulary
from gramloom.operators.count_audits import profile_ngram_orders
from gramloom.operators.counts import NgramCounts
from gramloom.plans.dataset import Dataset
from gramloom.sources.scratch import resolve_output_dir, new_scratch_path
from gramloom.sources.tables import write_table


def ngram_file_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw SequenceFiles into a typed, validated table partitioned by n-gram order."""
    dataset = Dataset(spark, data_dir)
    staging_dir = new_scratch_path(spark)
    export_by_source(dataset.table("ngram_lines"), staging_dir)
    return import_lines(
        read_by_source(spark, staging_dir),
        dataset.words,
        resolve_output_dir(spark, output),
    ).accepted


def repacked_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    codec: str | None = "deflate",
) -> DataFrame:
    """Rewrite raw lines as sorted, compressed SequenceFiles per n-gram order, then read back and summarise them."""
    return repack_corpus(
        Dataset(spark, data_dir).table("ngram_lines"),
        resolve_output_dir(spark, output),
        codec,
    )


def ngram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each accepted n-gram with its count aggregated over all years and files."""
    counts = (
        Dataset(spark, data_dir).summed().select("ngram", "n", "total", "line_count")
    )
    return write_table(counts, f"{resolve_output_dir(spark, output)}/ngram_counts")


def ngram_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the filtered corpus by n-gram order; the unigram total is the model's corpus total."""
    return profile_ngram_orders(Dataset(spark, data_dir).summed())


def corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of the accepted unigram counts, for validating a side file."""
    return (
        NgramCounts(Dataset(spark, data_dir).summed(1))
        .corpus_totals()
        .toDF("corpus_total")
    )


def text_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count n-grams over documents, conversations and benchmark items as one corpus."""
    dataset = Dataset(spark, data_dir)
    return running_text.count_collections(
        [dataset.texts(name) for name in ("documents", "conversations", "benchmark")]
    )


def passage_ngram_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export dated passages as raw yearly n-gram files, so that new books can be used as model input."""
    records = running_text.yearly_records(Dataset(spark, data_dir).texts())
    return export_yearly_records(records, resolve_output_dir(spark, output))


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign word IDs by frequency rank, with the cumulative corpus coverage at each vocabulary size."""
    return vocabulary.build_vocabulary(Dataset(spark, data_dir).counts(1))


def encoded_ngram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, min_count: int = 20
) -> DataFrame:
    """Re-aggregate n-gram counts by word ID over a closed vocabulary, and write both vocabulary and counts."""
    counts = Dataset(spark, data_dir).counts()
    output_dir = resolve_output_dir(spark, output)
    vocab = write_table(
        vocabulary.build_vocabulary(counts, min_count), f"{output_dir}/vocabulary"
    )
    return write_table(
        vocabulary.encode_counts(counts, vocab), f"{output_dir}/encoded_counts"
    )


def repaired_ngram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Increase missing or low subgram counts just enough that no trigram is dropped and no probability exceeds 1."""
    repaired = publish_repaired_counts(
        Dataset(spark, data_dir).counts(), resolve_output_dir(spark, output)
    )
    return repaired.select(
        join_words("w1", "w2", "w3").alias("ngram"), "n", "total", "repaired", "added"
    )
