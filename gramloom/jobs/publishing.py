"""Build and publish the complete model, for the whole corpus or per decade."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gramloom.jobs.counting import RawCorpus, count_corpus
from gramloom.jobs.progress import Figures, JobFolders, run_stages_sequentially
from gramloom.jobs.stages import publication_order, read_probability_lines
from gramloom.operators.counts import COUNTS_SCHEMA, NgramCounts, count_ngrams
from gramloom.operators.groups import rank_within_groups
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    continuation_sort_order,
    probabilities,
    ranked_model,
)
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize, scratch_scope
from gramloom.sources.stage_lines import format_probability_line, write_corpus_total
from gramloom.sources.tables import write_table
from gramloom.sources.text_files import write_lines


@dataclass(frozen=True)
class ModelFolders(JobFolders):
    """Output paths of :func:`publish_model`."""

    counts: str
    corpus_total: str
    quarantine: str
    model: str


def publish_model(
    spark: SparkSession, corpus: RawCorpus, output: str, resume: bool = False
) -> ModelFolders:
    """Build a Parquet count table from raw files and write the model as sorted ``w1 w2 w3<TAB>p`` text.

    The second stage reads only the first stage's output, so ``resume`` lets an interrupted run skip the raw scan.
    """
    folders = ModelFolders.below(output)
    stages = {
        "counts": lambda: store_counts(spark, corpus, folders),
        "model": lambda: store_model(spark, folders),
    }
    run_stages_sequentially(spark, output, stages, corpus.fingerprint(spark), resume)
    return folders


def store_counts(
    spark: SparkSession, corpus: RawCorpus, folders: ModelFolders
) -> Figures:
    """Write the quarantine table, the count table and the corpus total."""
    count_result = count_corpus(spark, corpus, folders.quarantine)
    write_table(count_result.counts, folders.counts, partition_by=["n"])
    write_corpus_total(spark, folders.corpus_total, count_result.corpus_total)
    return count_result.line_figures | {"records_out": count_result.ngrams}


def store_model(spark: SparkSession, folders: ModelFolders) -> Figures:
    """Build the model from the stored counts and write it with enough precision for probabilities to round-trip.

    A global sort reads its input twice, first to sample range boundaries, so the join result is materialized first.
    """
    line = format_probability_line(col("p").cast("string"))
    with scratch_scope(spark):
        model = materialize(probabilities(read_counts(spark, folders)))
        return {
            "records_out": write_lines(model, line, folders.model, publication_order())
        }


def read_counts(spark: SparkSession, folders: ModelFolders) -> NgramCounts:
    """Read the published count table as :class:`NgramCounts` for use with the operators."""
    return NgramCounts(spark.read.schema(COUNTS_SCHEMA).parquet(folders.counts))


def read_model(spark: SparkSession, folders: ModelFolders) -> DataFrame:
    """Read the published text model into columns ``w1``, ``w2``, ``w3``, ``p`` and ``rank``."""
    model = read_probability_lines(spark, folders.model).select(*WORD_COLUMNS, "p")
    return rank_within_groups(
        model,
        CONTEXT_COLUMNS,
        continuation_sort_order(),
        census=read_counts(spark, folders).of(*WORD_COLUMNS),
    )


def publish_decade_models(
    records: DataFrame, words: WordFilter, output: str
) -> DataFrame:
    """Build a ranked model from each decade's records and write the models partitioned by ``decade``."""
    counts = NgramCounts.store(count_ngrams(records, words, ["decade"]), ["decade"])
    return write_table(
        ranked_model(counts), f"{output}/decade_models", partition_by=["decade"]
    )


def rebuild_decade_model(
    records: DataFrame, words: WordFilter, output: str, decade: int
) -> DataFrame:
    """Overwrite one decade's partition and return its rows. The partition is empty if no continuations remain."""
    counts = NgramCounts.store(
        count_ngrams(records.filter(col("decade") == decade), words)
    )
    decade_model = write_table(
        ranked_model(counts), f"{output}/decade_models/decade={decade:d}"
    )
    return decade_model.select(lit(decade).alias("decade"), "*")
