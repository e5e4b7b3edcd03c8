"""Learn word embeddings from a low-rank approximation of the log bigram count matrix.

Randomised subspace iteration (Halko, Martinsson and Tropp, 2011) needs only products of that sparse matrix with
tall-and-skinny ones, implemented as joins and aggregations, and the eigenvectors of one small square matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    log1p,
    pandas_udf,
    when,
)

from gramloom.functions.text import tokens
from gramloom.functions.vectors import dot, vector_sum
from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.operators.running_text import positions
from gramloom.sources.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-12


def learn_vectors(
    counts: NgramCounts, dim: int, iterations: int = 2, seed: int = 0
) -> DataFrame:
    """Learn ``as_first`` and ``as_second`` vectors per ``word``; a pair's dot product estimates ``ln(1 + count)``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    matrix_df = (
        counts.of("first", "second")
        .where("total > 0")
        .withColumn("value", log1p("total"))
    )
    joiner = SkewAwareJoiner(matrix_df, ["first"], ["second"])

    def sum_vectors_by(key_column: str, vectors_df: DataFrame) -> DataFrame:
        grouped = vectors_df.groupBy(key_column)
        return materialize(
            grouped.agg(vector_sum("vector", dim, "value").alias("vector"))
        )

    def run_iteration(with_second_vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        basis_df = _orthonormalise(sum_vectors_by("first", with_second_vectors_df), dim)
        return basis_df, sum_vectors_by(
            "second", joiner.look_up(matrix_df, basis_df, ["first"])
        )

    random_vector = array(
        *(
            expr(f"xxhash64({seed}, {index}, second) / pow(2, 63)")
            for index in range(dim)
        )
    )
    as_first_df, as_second_df = run_iteration(
        matrix_df.withColumn("vector", random_vector)
    )
    for _ in range(iterations - 1):
        as_first_df, as_second_df = run_iteration(
            joiner.look_up(matrix_df, _orthonormalise(as_second_df, dim), ["second"])
        )
    zeros = array_repeat(lit(0.0), dim)
    joined_df = as_first_df.toDF("word", "as_first").join(
        as_second_df.toDF("word", "as_second"), "word", "full"
    )
    return joined_df.select(
        "word",
        *(
            coalesce(column, zeros).alias(column)
            for column in ("as_first", "as_second")
        ),
    )


def _orthonormalise(vectors_df: DataFrame, dim: int) -> DataFrame:
    """Rotate and scale the vectors so that the matrix with these rows has orthonormal columns."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (np.stack(batch["vector"]) for batch in batches if len(batch))
        gram = sum((block.T @ block for block in blocks), np.zeros((dim, dim)))
        yield pd.DataFrame({"cell": range(dim * dim), "value": gram.ravel()})

    gram_df = (
        vectors_df.select("vector")
        .mapInPandas(compute_partial_gram, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    gram = np.zeros((dim, dim))
    for flat_index, value in gram_df.collect():
        gram.flat[flat_index] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > _NOISE_FLOOR * eigenvalues[-1], eigenvalues, np.inf)
    )

    @pandas_udf("ARRAY<DOUBLE>")
    def whiten(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ whitening))

    return materialize(vectors_df.withColumn("vector", whiten("vector")))


def word_order_accuracy(
    vectors_df: DataFrame, passages_df: DataFrame, dim: int
) -> DataFrame:
    """Return one row with the ``share`` of bigrams that score higher in their original order than reversed.

    Only ``positions`` where the two words differ and both have vectors are evaluated.
    """
    bigrams_df = materialize(
        positions(passages_df, tokens(col("text")))
        .where("w1 != w2")
        .groupBy("w1", "w2")
        .count()
    )
    joiner = SkewAwareJoiner(bigrams_df, ["w1"], ["w2"])
    w1_vectors_df = vectors_df.selectExpr(
        "word AS w1", "as_first AS first_1", "as_second AS second_1"
    )
    w2_vectors_df = vectors_df.selectExpr(
        "word AS w2", "as_first AS first_2", "as_second AS second_2"
    )
    joined_df = joiner.look_up(
        joiner.look_up(bigrams_df, w1_vectors_df, ["w1"]), w2_vectors_df, ["w2"]
    )
    is_correct = dot("first_1", "second_2", dim) > dot("first_2", "second_1", dim)
    return joined_df.agg(
        expr("coalesce(sum(count), 0) AS positions"),
        (F.sum(when(is_correct, col("count")).otherwise(0)) / F.sum("count")).alias(
            "share"
        ),
    )
