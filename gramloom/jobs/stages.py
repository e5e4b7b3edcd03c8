"""Build the model in three stages that exchange text files, so each can be run, inspected or rerun independently.

By default the stages produce the *sparse* model: one trigram per two-word suffix, and one row per context and
probability. ``complete=True`` keeps every trigram.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gramloom.functions.text import join_words
from gramloom.jobs.counting import RawCorpus, count_corpus
from gramloom.jobs.progress import Figures, JobFolders, run_stages_sequentially
from gramloom.operators.counts import NgramCounts
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    deduplicate_ties,
    continuation_sort_order,
)
from gramloom.operators.stored_counts import CountLines, count_lines
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.sources.stage_lines import (
    parse_probability_lines,
    format_probability_line,
    read_corpus_total,
    write_corpus_total,
)
from gramloom.sources.tables import write_table
from gramloom.sources.text_files import read_lines, write_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageFolders(JobFolders):
    """Output paths of the three stages under a common base directory."""

    count_lines: str
    corpus_total: str
    quarantine: str
    probabilities: str
    malformed: str
    ordered: str


def run_count_stage(spark: SparkSession, corpus: RawCorpus, output_dir: str) -> Figures:
    """Filter and aggregate the raw n-grams, then write the count lines and the corpus total."""
    paths = StageFolders.below(output_dir)
    count_result = count_corpus(spark, corpus, paths.quarantine)
    num_written = write_lines(
        count_lines(NgramCounts(count_result.counts)), col("line"), paths.count_lines
    )
    write_corpus_total(spark, paths.corpus_total, count_result.corpus_total)
    return count_result.line_figures | {"records_out": num_written}


def run_probability_stage(
    spark: SparkSession,
    lines_path: str,
    total_path: str,
    output_dir: str,
    complete: bool = False,
    cap_unigram: bool = False,
) -> Figures:
    """Join each trigram's count line to that of its suffix, write the probabilities, and report malformed lines."""
    paths = StageFolders.below(output_dir)
    corpus_total = read_corpus_total(spark, total_path)
    lines = CountLines(read_lines(spark, lines_path))
    if num_malformed := write_table(lines.malformed(), paths.malformed).count():
        logger.warning(
            "%d different count lines are malformed; see %s",
            num_malformed,
            paths.malformed,
        )
    model_df = lines.probabilities(
        corpus_total, one_per_suffix=not complete, cap_unigram=cap_unigram
    )
    return {
        "records_out": write_lines(
            model_df,
            format_probability_line(col("p").cast("string")),
            paths.probabilities,
        )
    }


def run_order_stage(
    spark: SparkSession, lines_path: str, output_dir: str, complete: bool = False
) -> Figures:
    """Write probability lines sorted by :func:`publication_order`, preserving each probability's formatting."""
    paths = StageFolders.below(output_dir)
    model_df = read_probability_lines(spark, lines_path)
    output_df = model_df if complete else deduplicate_ties(model_df)
    return {
        "records_out": write_lines(
            output_df,
            format_probability_line(col("p_text")),
            paths.ordered,
            publication_order(),
        )
    }


def run_all_stages(
    spark: SparkSession,
    corpus: RawCorpus,
    output_dir: str,
    complete: bool = False,
    resume: bool = False,
) -> StageFolders:
    """Run the count, probability and order stages, overwriting earlier output and stopping at the first failure."""
    paths = StageFolders.below(output_dir)
    stages = {
        "count": lambda: run_count_stage(spark, corpus, output_dir),
        "probability": lambda: run_probability_stage(
            spark, paths.count_lines, paths.corpus_total, output_dir, complete
        ),
        "order": lambda: run_order_stage(
            spark, paths.probabilities, output_dir, complete
        ),
    }
    run_stages_sequentially(
        spark, output_dir, stages, (corpus.fingerprint(spark), complete), resume
    )
    return paths


def publication_order() -> list[Column]:
    """Return the output sort keys: the text ``w1 w2`` in byte order, then descending probability."""
    return [join_words(*CONTEXT_COLUMNS), *continuation_sort_order()]


def read_probability_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed probability lines in ``path`` as ``w1``, ``w2``, ``w3``, ``p_text`` and ``p``."""
    return filter_without_pushdown(
        parse_probability_lines(read_lines(spark, path)), isnotnull("p")
    )
