"""Model audits: the distribution of probability mass, and what is lost in the sparse model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from gramloom.operators.counts import NgramCounts
from gramloom.operators.groups import aggregate_groups, argmax
from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    SUFFIX_COLUMNS,
    deduplicate_by_suffix,
    probabilities,
)
from gramloom.operators.words import WORD_COLUMNS

# Rounding error alone cannot push a probability above this threshold.
MAX_PROBABILITY_MASS = 1.000001


def context_mass(model: DataFrame) -> DataFrame:
    """Compute each context's probability ``mass`` and ``branching`` factor, the exponential of its entropy.

    The entropy of ``p / mass`` is ``ln(mass) - sum(p ln p) / mass``, so one aggregation is enough.
    """
    context_stats = aggregate_groups(
        model,
        CONTEXT_COLUMNS,
        count("*").alias("continuations"),
        F.sum("p").alias("mass"),
        F.max("p").alias("top_p"),
        count_if(col("p") > MAX_PROBABILITY_MASS).alias("over_one"),
        expr("sum(p * ln(p)) FILTER (WHERE p > 0) AS weighted_logs"),
    )
    branching = expr(
        "greatest(1D, least(continuations, exp(ln(mass) - weighted_logs / mass)))"
    )
    return context_stats.withColumn("branching", when(col("mass") > 0, branching)).drop(
        "weighted_logs"
    )


def suffix_dedup_loss(counts: NgramCounts) -> DataFrame:
    """Return loss metrics for each context that loses continuations when trigrams are deduplicated by suffix."""
    retained_df = aggregate_groups(
        counts.of(*WORD_COLUMNS), SUFFIX_COLUMNS, F.min("w1").alias("kept_w1")
    )
    is_dropped = col("w1") != col("kept_w1")
    return aggregate_groups(
        SkewAwareJoiner(counts.of(*WORD_COLUMNS), SUFFIX_COLUMNS).join(
            probabilities(counts), retained_df, SUFFIX_COLUMNS
        ),
        CONTEXT_COLUMNS,
        count("*").alias("continuations"),
        count_if(is_dropped).alias("lost"),
        F.sum(when(is_dropped, col("p"))).alias("lost_mass"),
        argmax("w3", col("p")).alias("best_w3"),
        argmax("w3", when(~is_dropped, col("p"))).alias("kept_best_w3"),
    ).filter("lost > 0")


def count_records_per_stage(lines: DataFrame, counts: NgramCounts) -> DataFrame:
    """Count the input and output records of each pipeline stage, from ``lines`` to the sparse model."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    tie_groups = (
        deduplicate_by_suffix(probabilities(counts))
        .groupBy(*CONTEXT_COLUMNS, "p")
        .count()
    )
    stage_counts = tie_groups.agg(
        expr("coalesce(sum(count), 0) AS scored"), count("*").alias("ordered")
    )
    return stage_counts.withColumns(
        {"raw": count_rows(lines), "counted": count_rows(counts.table.filter("n > 1"))}
    ).selectExpr(
        """stack(3, 'count', raw, counted, 'probability', counted, scored, 'order', scored, ordered)
           AS (stage, records_in, records_out)"""
    )
