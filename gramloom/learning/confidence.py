"""Estimate the probability that a user accepts the model's top suggestion.

Calibration uses histogram binning (Zadrozny and Elkan, 2001). Requests are grouped into a few dozen bins by features
known before the user chooses, and each bin's hit rate is shrunk towards that of the next coarser level.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from gramloom.operators.lookups import SkewAwareJoiner, look_up
from gramloom.operators.model import CONTEXT_COLUMNS, best_continuations
from gramloom.sources.tables import create_literal_df

# ``agreement`` is the capped length of the typed prefix, or CONTRADICTED if it does not match the suggestion.
CONTRADICTED = -1
MAX_AGREEMENT = 3

# ``strength`` is the suggestion's probability, discretized into this many equal-width buckets.
STRENGTH_LEVELS = 8

# Weight of the prior (the next coarser level's hit rate), expressed as a number of requests.
PRIOR_REQUESTS = 10.0

CELL_COLUMNS = ["agreement", "strength"]


def label_suggestions(model_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the ``suggestion``, ``hit`` label and bin for each completed request with a known context."""
    completed_df = requests_df.filter("chosen IS NOT NULL")
    deduplicated_df = completed_df.selectExpr(
        "request_id", *CONTEXT_COLUMNS, "coalesce(typed, '') AS typed", "chosen"
    ).distinct()
    return (
        SkewAwareJoiner(completed_df, CONTEXT_COLUMNS)
        .join(deduplicated_df, best_continuations(model_df), CONTEXT_COLUMNS)
        .selectExpr(
            "request_id",
            "w3 AS suggestion",
            "w3 = chosen AS hit",
            f"IF(startswith(w3, typed), least(length(typed), {MAX_AGREEMENT}), {CONTRADICTED}) AS agreement",
            f"int(least(p * {STRENGTH_LEVELS}, {STRENGTH_LEVELS - 1})) AS strength",
        )
    )


def fit_confidence(train_df: DataFrame) -> DataFrame:
    """Estimate the ``confidence`` of every possible bin, including bins with no training requests."""
    grid = list(product(range(CONTRADICTED, MAX_AGREEMENT + 1), range(STRENGTH_LEVELS)))
    observed_df = train_df.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("requests"), count_if("hit").alias("hits")
    )
    grid_df = create_literal_df(
        train_df.sparkSession, grid, "agreement INT, strength INT"
    )
    bins_df = grid_df.join(observed_df, CELL_COLUMNS, "left").fillna(0)
    bins_df = bins_df.withColumn(
        "confidence",
        train_df.agg(expr("(count_if(hit) + 1) / (count(*) + 2)")).scalar(),
    )
    for depth in range(1, len(CELL_COLUMNS) + 1):
        window = Window.partitionBy(*CELL_COLUMNS[:depth])
        smoothed_hits = F.sum("hits").over(window) + PRIOR_REQUESTS * col("confidence")
        bins_df = bins_df.withColumn(
            "confidence",
            smoothed_hits / (F.sum("requests").over(window) + PRIOR_REQUESTS),
        )
    return bins_df.select(*CELL_COLUMNS, "confidence")


def predict_confidence(suggestions_df: DataFrame, bins_df: DataFrame) -> DataFrame:
    """Join each suggestion to its bin's ``confidence``."""
    return look_up(
        suggestions_df, bins_df, CELL_COLUMNS, "inner", spread_by=["request_id"]
    )


def confidence_error(train_df: DataFrame, held_out_df: DataFrame) -> DataFrame:
    """Return one row with the held-out mean squared ``error`` and that of a training-hit-rate baseline."""
    eval_df = held_out_df.withColumn(
        "hit_rate", train_df.agg(expr("avg(int(hit))")).scalar()
    )
    return eval_df.selectExpr(
        "count(*) AS requests",
        "avg(pow(confidence - int(hit), 2)) AS error",
        "avg(pow(hit_rate - int(hit), 2)) AS baseline_error",
    )
