"""Fit three fixed interpolation weights to held-out text using expectation-maximisation (EM)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from gramloom.functions.interpolation import safe_divide
from gramloom.operators.counts import NgramCounts
from gramloom.operators.running_text import good_windows
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df

_RATIOS = {"r1": ("n1", "c0"), "r2": ("n2", "c1"), "r3": ("n3", "c2")}
_HISTORY_SCHEMA = (
    "round_no INT, weight_1 DOUBLE, weight_2 DOUBLE, weight_3 DOUBLE, perplexity DOUBLE"
)


def fit_interpolation_weights(
    counts: NgramCounts,
    passages_df: DataFrame,
    word_filter: WordFilter,
    iterations: int,
) -> DataFrame:
    """Return the unigram, bigram and trigram weights and the resulting ``perplexity`` after each iteration.

    Relative frequencies are materialized once. Each iteration then needs a single scan, with no joins, to both
    evaluate the current weights and compute the next ones.
    """
    trigrams_df = (
        good_windows(passages_df, word_filter)
        .groupBy(*WORD_COLUMNS)
        .agg(count("*").alias("repeats"))
    )
    ratios = (
        least(safe_divide(*operands), lit(1.0)).alias(name)
        for name, operands in _RATIOS.items()
    )
    frequencies_df = materialize(
        counts.attach_all_counts(trigrams_df).select("repeats", *ratios)
    ).filter("r1 + r2 + r3 > 0")
    history = []
    if not frequencies_df.isEmpty():
        weights, _ = _em_step(frequencies_df, [1 / 3] * 3)
        for iteration in range(1, iterations + 1):
            next_weights, perplexity = _em_step(frequencies_df, weights)
            history.append((iteration, *weights, perplexity))
            weights = next_weights
    return create_literal_df(passages_df.sparkSession, history, _HISTORY_SCHEMA)


def _em_step(
    frequencies_df: DataFrame, weights: list[float]
) -> tuple[list[float], float]:
    """Run one EM step and return the updated weights and the perplexity under the input weights."""
    components = (
        (weight * col(name)).alias(name)
        for name, weight in zip(_RATIOS, weights, strict=True)
    )
    weighted_df = frequencies_df.select("repeats", *components)
    weight_exprs = (
        f"sum(repeats * {name} / (r1 + r2 + r3)) / sum(repeats)" for name in _RATIOS
    )
    *next_weights, mean_log_prob = weighted_df.selectExpr(
        *weight_exprs, "sum(repeats * ln(r1 + r2 + r3)) / sum(repeats)"
    ).first()
    return next_weights, math.exp(-mean_log_prob)
