"""Repair n-gram counts, validate the resulting model and publish the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gramloom.operators.counts import NgramCounts
from gramloom.operators.model import probabilities
from gramloom.operators.model_audits import MAX_PROBABILITY_MASS
from gramloom.operators.repair import repair_counts
from gramloom.operators.words import WORD_COLUMNS
from gramloom.sources.stage_lines import write_corpus_total
from gramloom.sources.tables import write_table


def publish_repaired_counts(counts: NgramCounts, output_dir: str) -> DataFrame:
    """Overwrite ``repaired_counts`` and ``corpus_total`` in ``output_dir``, and return the written counts table."""
    repairs_df = repair_counts(counts)
    repaired_counts = NgramCounts(
        repairs_df.selectExpr("n", *WORD_COLUMNS, "repaired AS total")
    )
    validate_counts(repaired_counts)
    write_corpus_total(
        repairs_df.sparkSession,
        f"{output_dir}/corpus_total",
        repaired_counts.corpus_totals().first().c0,
    )
    return write_table(repairs_df, f"{output_dir}/repaired_counts", partition_by=["n"])


def validate_counts(counts: NgramCounts) -> None:
    """Raise ``ValueError`` if the model built from ``counts`` drops a trigram or has a probability above 1."""
    num_scored, num_above_one = (
        probabilities(counts)
        .selectExpr("count(*)", f"count_if(p > {MAX_PROBABILITY_MASS})")
        .first()
    )
    num_dropped = counts.of(*WORD_COLUMNS).count() - num_scored
    if num_dropped or num_above_one:
        raise ValueError(
            f"the model loses {num_dropped} trigrams and has {num_above_one} probabilities above 1"
        )
