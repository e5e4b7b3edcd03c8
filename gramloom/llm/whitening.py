"""PCA whitening: centre embeddings and scale their principal components to unit variance.

A few directions account for most of the variance in raw embeddings and therefore dominate distances. Whitening gives
all directions equal weight.

The mean is computed first and the vectors are centred before they are multiplied, which avoids losing precision to a
large common offset. Each task accumulates a partial scatter matrix. Only their sum is collected to the driver,
regardless of the row count.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, posexplode, struct
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from gramloom.llm.batches import map_rows, share
from gramloom.llm.jacobi import eigenpairs
from gramloom.llm.keyed import select_and_spread
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.sources import files
from gramloom.sources.scratch import materialize

# Larger entries are treated as infinite because their sums of squares could overflow.
MAX_ABS_ENTRY = 1e100

_MATRIX_ROW_SCHEMA = "number BIGINT, entries BINARY"


@dataclass(frozen=True)
class Centroid:
    """A mean vector stored as a ``count`` and per-dimension ``sums``, which are exact for integer vectors."""

    count: int
    sums: tuple[Fraction, ...]

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each vector."""
        rounded_mean, residual = self._mean
        return vectors - rounded_mean - residual

    @cached_property
    def _mean(self) -> np.ndarray:
        """The mean rounded to doubles and its rounding residual, which is significant when the offset is large."""
        means = [total / self.count for total in self.sums]
        return np.array(
            [
                [float(mean) for mean in means],
                [float(mean - Fraction(float(mean))) for mean in means],
            ]
        )


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted PCA whitening transform.

    ``components`` holds unit vectors as columns, and ``variances`` holds their variances in descending order.
    ``total_variance`` is summed over all dimensions. ``identity_error`` is the maximum absolute difference between the
    covariance of the whitened training vectors, measured in a separate pass, and the identity matrix.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project each row of ``vectors`` into the whitened space."""
        return (
            self.centre.subtract_from(vectors)
            @ self.components
            / np.sqrt(self.variances)
        )


def fit_whitening(
    embeddings: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    distinct: bool = True,
) -> WhiteningModel:
    """Fit a whitening model on ``column``, keeping the top ``components`` principal components, or all if None.

    Uses the population covariance (divisor n). If ``distinct`` is set, vectors are deduplicated so that duplicates do
    not bias the components. Vectors that are null, empty or contain a null or non-finite entry are ignored, as are
    those whose length differs from the most common one (ties go to the longest). Ids and other columns are ignored.

    Zero-variance directions cannot be whitened, so the number of components is capped at the rank of the centred
    vectors, and is zero for fewer than two vectors. Components with equal variance form an arbitrary orthonormal basis
    of their subspace.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1, or None for all")
    valid_df = _filter_valid_vectors(
        select_and_spread(embeddings, column).toDF("vector")
    )
    materialized_df = materialize(valid_df.distinct() if distinct else valid_df)
    length_counts = materialized_df.groupBy(F.size("vector").alias("length")).count()
    count, dimensions = length_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 0)
    vectors = materialized_df.filter(F.size("vector") == dimensions)

    centroid = Centroid(count, _sum_by_dimension(vectors))
    scatter = _sum_of_outer_products(vectors, centroid.subtract_from, dimensions)
    eigvals, eigvecs = eigenpairs(scatter)
    if not len(eigvals):
        return WhiteningModel(centroid, eigvecs, eigvals, 0.0)
    model = WhiteningModel(
        centroid,
        eigvecs[:, :components],
        eigvals[:components] / count,
        scatter.trace() / count,
    )
    return replace(model, identity_error=_identity_error(vectors, model))


def apply_whitening(
    embeddings: DataFrame,
    model: WhiteningModel,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Return the id, vector and ``whitened`` vector of each row whose vector is finite and of the model's input size.

    Null ids and duplicate rows are preserved, and an empty input gives an empty result. Other columns are dropped.
    """
    broadcast_model = share(embeddings.sparkSession, model)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            whitened = broadcast_model.value.project(_as_matrix(batch["vector"]))
            offsets = np.arange(len(batch) + 1) * whitened.shape[1]
            yield batch.append_column(
                "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
            )

    valid_df = _filter_valid_vectors(
        select_and_spread(embeddings, id_column, column).toDF("id", "vector"),
        len(model.centre.sums),
    )
    schema = StructType(
        [*valid_df.schema, StructField("whitened", ArrayType(DoubleType()))]
    )
    return valid_df.mapInArrow(whiten_batches, schema).toDF(
        id_column, column, "whitened"
    )


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly as a single JSON file, so new vectors can be projected into exactly the same space."""
    payload = {
        "count": model.centre.count,
        "sums": [str(total) for total in model.centre.sums],
        "components": model.components.tolist(),
        "variances": model.variances.tolist(),
        "total_variance": model.total_variance,
        "identity_error": model.identity_error,
    }
    files.write_side_file(spark, path, json.dumps(payload))


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by :func:`write_whitening`."""
    payload = json.loads(files.read_first_line(spark, path))
    centroid = Centroid(payload["count"], tuple(map(Fraction, payload["sums"])))
    variances = np.array(payload["variances"])
    components = np.array(payload["components"]).reshape(
        len(centroid.sums), len(variances)
    )
    return WhiteningModel(
        centroid,
        components,
        variances,
        payload["total_variance"],
        payload["identity_error"],
    )


def _filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Keep rows whose ``vector`` is non-empty, has only finite entries and, if given, has length ``dimensions``."""
    length = array_size("vector")
    is_finite = forall(
        "vector", lambda entry: F.abs(entry.cast("double")) <= MAX_ABS_ENTRY
    )
    return filter_without_pushdown(
        df, (length > 0) & (dimensions is None or length == dimensions) & is_finite
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().astype(float, copy=False).reshape(len(vectors), -1)
    )


def _sum_by_dimension(vectors: DataFrame) -> tuple[Fraction, ...]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.select(posexplode("vector").alias("dimension", "entry"))
    totals = entries.groupBy("dimension").agg(
        F.sum(col("entry").cast("decimal(38, 0)" if is_integral else "double"))
    )
    return tuple(Fraction(total) for _, total in sorted(totals.collect()))


def _sum_of_outer_products(
    vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``y y'`` over the transformed vectors ``y``. Per-task matrices are shuffled by row index and merged."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            transform(_as_matrix(batch["vector"])) for batch in filter(len, batches)
        )
        products = sum((block.T @ block for block in blocks), np.zeros((size, size)))
        if products.any():
            yield pa.record_batch(
                {
                    "number": np.arange(size),
                    "entries": [row.tobytes() for row in products],
                }
            )

    def merge_partial_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals = defaultdict(float)
        for row_idx, entries in rows:
            totals[row_idx] += np.frombuffer(entries)
        return ((row_idx, total.tobytes()) for row_idx, total in totals.items())

    matrix = np.zeros((size, size))
    partial_sums = vectors.mapInArrow(compute_partial_sums, _MATRIX_ROW_SCHEMA)
    for row_idx, entries in map_rows(
        partial_sums.repartition("number"), merge_partial_sums, _MATRIX_ROW_SCHEMA
    ).collect():
        matrix[row_idx] = np.frombuffer(entries)
    return matrix


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Prepending a constant 1 to each whitened vector lets the same pass compute the mean, which should be 0.
    """
    size = len(model.variances)
    moments = _sum_of_outer_products(
        vectors, lambda block: np.insert(model.project(block), 0, 1, axis=1), size + 1
    )
    mean = moments[0, 1:] / model.centre.count
    second_moments = moments[1:, 1:] / model.centre.count
    return float(np.abs(second_moments - np.outer(mean, mean) - np.eye(size)).max())
