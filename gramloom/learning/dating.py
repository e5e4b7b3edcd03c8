"""Predict a text's publication year from its words.

The model is naive Bayes over evenly spaced *anchor* years. A Gaussian kernel distributes each dated word occurrence
over nearby anchors, and the prediction is the posterior mean of the anchor years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    median,
    transform,
    zip_with,
)

from gramloom.functions.text import tokens
from gramloom.functions.vectors import vector_sum
from gramloom.operators.groups import global_running_totals
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import WordFilter
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df, write_table

NUM_ANCHORS = 16

# Kernel bandwidth in years, and the pseudo-count that smooths each word towards the corpus-wide distribution.
BANDWIDTH = 20.0
PSEUDO_COUNT = 10.0

# Predicted when the model was trained without any dated text.
FALLBACK_YEAR = 1900

# Evidence is stored in fixed point (millionths of a nat), so sums are deterministic regardless of addition order.
_UNITS_PER_NAT = 1e6

_WORDS_SCHEMA = "word STRING, evidence ARRAY<BIGINT>"
_ANCHORS_SCHEMA = "years ARRAY<DOUBLE>, log_priors ARRAY<DOUBLE>"


def train_dating_model(
    yearly_words_df: DataFrame,
    passages_df: DataFrame,
    word_filter: WordFilter,
    model_dir: str,
) -> None:
    """Train on yearly counts (``word``, ``pub_year``, ``total``) and passages of any year, and save the model."""
    spark = passages_df.sparkSession
    dated_df = passages_df.filter("pub_year IS NOT NULL")
    tokens_df = dated_df.select(explode(tokens(col("text"))).alias("word"), "pub_year")
    token_counts_df = filter_without_pushdown(
        tokens_df.groupBy("word", "pub_year").count(), word_filter.is_good("word")
    )
    word_counts_df = materialize(
        yearly_words_df.select("word", "pub_year", "total")
        .union(token_counts_df)
        .filter("total > 0")
    )
    yearly_totals_df = materialize(
        word_counts_df.groupBy("pub_year").agg(F.sum("total").alias("total"))
    )
    prior_counts_df = (
        yearly_totals_df
        if dated_df.isEmpty()
        else dated_df.groupBy("pub_year").agg(F.count("*").alias("total"))
    )

    anchors = _compute_anchors(yearly_totals_df)
    kernel_df = materialize(
        _with_anchor_weights(yearly_totals_df, anchors).drop("total")
    )
    anchor_counts_df = (
        look_up(word_counts_df, kernel_df, ["pub_year"], "inner", spread_by=["word"])
        .groupBy("word")
        .agg(
            vector_sum("nearness", NUM_ANCHORS, "total").alias("near"),
            F.sum("total").alias("total"),
        )
    )
    evidence = zip_with(
        "near",
        lit(_anchor_priors(yearly_totals_df, anchors).tolist()),
        lambda count, prior: log(
            (count / prior + PSEUDO_COUNT) / (col("total") + PSEUDO_COUNT)
        )
        * _UNITS_PER_NAT,
    )
    write_table(
        anchor_counts_df.select(
            "word", evidence.cast("array<bigint>").alias("evidence")
        ),
        f"{model_dir}/words",
    )
    prior_rows = [(anchors, np.log(_anchor_priors(prior_counts_df, anchors)).tolist())]
    write_table(
        create_literal_df(spark, prior_rows, _ANCHORS_SCHEMA), f"{model_dir}/anchors"
    )


def predict_years(passages_df: DataFrame, model_dir: str) -> DataFrame:
    """Return a ``predicted_year`` per ``passage_id`` using the saved model.

    Passages with no in-vocabulary words get the prior mean.
    """
    spark = passages_df.sparkSession
    years, log_priors = (
        spark.read.schema(_ANCHORS_SCHEMA).parquet(f"{model_dir}/anchors").first()
    )
    tokens_df = passages_df.select(
        "passage_id", explode(tokens(col("text"))).alias("word")
    )
    vocabulary_df = spark.read.schema(_WORDS_SCHEMA).parquet(f"{model_dir}/words")
    evidence_df = (
        look_up(tokens_df, vocabulary_df, ["word"], "inner", spread_by=["passage_id"])
        .groupBy("passage_id")
        .agg(vector_sum("evidence", len(years)).alias("evidence"))
    )
    evidence_or_zeros = coalesce("evidence", array_repeat(lit(0), len(years)))
    log_odds = zip_with(
        evidence_or_zeros,
        lit(log_priors),
        lambda score, log_prior: score / _UNITS_PER_NAT + log_prior,
    )
    return (
        passages_df.select("passage_id")
        .join(evidence_df, "passage_id", "left")
        .withColumns({"log_odds": log_odds, "years": lit(years)})
        .withColumn(
            "odds", expr("transform(log_odds, x -> exp(x - array_max(log_odds)))")
        )
        .selectExpr(
            "passage_id",
            """aggregate(zip_with(odds, years, (x, year) -> x * year), 0D, (a, x) -> a + x)
               / aggregate(odds, 0D, (a, x) -> a + x) AS predicted_year""",
        )
    )


def dating_error(
    predictions_df: DataFrame, train_df: DataFrame, held_out_df: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute ``error`` on dated held-out passages.

    ``baseline_error`` is the error of always predicting the median year of the training passages.
    """
    median_year = train_df.agg(median("pub_year")).scalar()
    eval_df = predictions_df.join(
        held_out_df.filter("pub_year IS NOT NULL"), "passage_id"
    )
    return eval_df.withColumn("median_year", median_year).selectExpr(
        "count(*) AS passages",
        "avg(abs(predicted_year - pub_year)) AS error",
        "avg(abs(median_year - pub_year)) AS baseline_error",
    )


def _compute_anchors(yearly_totals_df: DataFrame) -> list[float]:
    """Space anchors evenly between the 0.1% and 99.9% year quantiles, weighted by ``total``.

    Trimming the tails keeps a few erroneous years from stretching the range.
    """
    cumulative_df = global_running_totals(
        yearly_totals_df, ["pub_year"], {"reached": col("total")}
    )
    cdf_df = cumulative_df.withColumn(
        "share", col("reached") / yearly_totals_df.agg(F.sum("total")).scalar()
    )
    bound_exprs = (
        f"coalesce(min(pub_year) FILTER (WHERE share >= {quantile}), {FALLBACK_YEAR})"
        for quantile in (0.001, 0.999)
    )
    return np.linspace(*cdf_df.selectExpr(*bound_exprs).first(), NUM_ANCHORS).tolist()


def _with_anchor_weights(
    yearly_totals_df: DataFrame, anchors: list[float]
) -> DataFrame:
    """Add normalized anchor weights for each ``pub_year``. A year far from all anchors is assigned to the nearest."""
    exponents = transform(
        lit(anchors),
        lambda anchor: -0.5 * ((anchor - col("pub_year")) / BANDWIDTH) ** 2,
    )
    return (
        yearly_totals_df.withColumn("exponents", exponents)
        .withColumn(
            "weights", expr("transform(exponents, x -> exp(x - array_max(exponents)))")
        )
        .withColumn(
            "nearness",
            expr(
                "transform(weights, x -> x / aggregate(weights, 0D, (a, b) -> a + b))"
            ),
        )
        .drop("exponents", "weights")
    )


def _anchor_priors(yearly_totals_df: DataFrame, anchors: list[float]) -> np.ndarray:
    """Return each anchor's fraction of the ``total``, smoothed so that none is 0."""
    (sums,) = (
        _with_anchor_weights(yearly_totals_df, anchors)
        .agg(vector_sum("nearness", NUM_ANCHORS, "total"))
        .first()
    )
    mass = np.array([weight or 0.0 for weight in sums]) + 1 / NUM_ANCHORS
    return mass / mass.sum()
