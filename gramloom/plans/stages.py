"""Queries that run the three text pipeline stages on the tables in a data directory.

The stages are file-based, so each query exports its table in the stage's input format, runs the stage, and reads
back the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gramloom.functions.text import first_field, last_field
from gramloom.jobs import stages
from gramloom.jobs.counting import RawCorpus
from gramloom.jobs.exporting import export_by_folder
from gramloom.operators.groups import rank_within_groups
from gramloom.operators.model import CONTEXT_COLUMNS, continuation_sort_order
from gramloom.operators.model_audits import count_records_per_stage
from gramloom.operators.stored_counts import CountLines
from gramloom.operators.words import WORD_COLUMNS
from gramloom.plans.dataset import Dataset
from gramloom.sources.scratch import resolve_output_dir, new_scratch_path
from gramloom.sources.stage_lines import (
    parse_corpus_total,
    parse_probability_lines,
    read_corpus_total,
)
from gramloom.sources.text_files import read_lines, read_numbered_lines, write_lines


def _stage_sequence_files(dataset: Dataset, strict: bool) -> RawCorpus:
    paths = export_by_folder(
        dataset.table("ngram_lines"), new_scratch_path(dataset.spark)
    )
    return RawCorpus(paths, "sequence", dataset.words, strict=strict)


def _stage_text_files(dataset: Dataset, table_name: str, *order: str) -> str:
    path = new_scratch_path(dataset.spark)
    write_lines(
        dataset.texts(table_name).filter("line IS NOT NULL"), col("line"), path, order
    )
    return path


def sparse_trigram_model(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run all three stages, deduplicating trigrams by two-word suffix and then by context and probability."""
    corpus = _stage_sequence_files(Dataset(spark, data_dir), strict)
    stage_dirs = stages.run_all_stages(spark, corpus, resolve_output_dir(spark, output))
    model = stages.read_probability_lines(spark, stage_dirs.ordered).select(
        *WORD_COLUMNS, "p"
    )
    return rank_within_groups(model, CONTEXT_COLUMNS, continuation_sort_order())


def count_stage(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Filter and aggregate the raw n-grams, then write the count lines and the corpus total."""
    stage_dirs = stages.StageFolders.below(output := resolve_output_dir(spark, output))
    stages.run_count_stage(
        spark, _stage_sequence_files(Dataset(spark, data_dir), strict), output
    )
    return read_lines(spark, stage_dirs.count_lines).select(
        first_field(col("line")).alias("line_key"),
        last_field(col("line")).alias("line_value"),
        lit(read_corpus_total(spark, stage_dirs.corpus_total))
        .cast("bigint")
        .alias("corpus_total"),
    )


def probability_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute probabilities from stored count lines, keeping one trigram per two-word suffix."""
    dataset = Dataset(spark, data_dir)
    counts_path = _stage_text_files(dataset, "count_lines")
    total_path = _stage_text_files(dataset, "total_lines", "line_no")
    stage_dirs = stages.StageFolders.below(output := resolve_output_dir(spark, output))
    stages.run_probability_stage(spark, counts_path, total_path, output)
    return stages.read_probability_lines(spark, stage_dirs.probabilities).select(
        *WORD_COLUMNS, "p"
    )


def probability_stage_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trigram in the stored count lines, capping the unigram ratio in case the corpus total is stale."""
    dataset = Dataset(spark, data_dir)
    first_row = dataset.table("total_lines").orderBy("line_no").first()
    corpus_total = parse_corpus_total(first_row.line if first_row else None)
    model = CountLines(dataset.texts("count_lines")).probabilities(
        corpus_total, cap_unigram=True
    )
    return model.selectExpr(*WORD_COLUMNS, "p", "n1 > c0 AS capped")


def order_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sort stored probability lines by context and descending probability, and add row numbers."""
    stage_dirs = stages.StageFolders.below(output := resolve_output_dir(spark, output))
    stages.run_order_stage(
        spark, _stage_text_files(Dataset(spark, data_dir), "probability_lines"), output
    )
    return parse_probability_lines(
        read_numbered_lines(spark, stage_dirs.ordered), "position"
    ).drop("p_text")


def stage_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output records of each of the three stages."""
    dataset = Dataset(spark, data_dir)
    return count_records_per_stage(dataset.table("ngram_lines"), dataset.counts())
