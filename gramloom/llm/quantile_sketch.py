"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019), as DataFrame rows.

A sketch is a histogram of a group's values over logarithmically spaced buckets. Merging sums the counts, so it is
lossless, and a sketch does not depend on input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01

# Values at or below this are treated as zero. The range from here to one billion needs fewer than 1,800 buckets.
MIN_POSITIVE_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_POSITIVE_VALUE, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-negative ``value`` per group, as rows of ``keys``, ``bucket`` and ``count``."""
    bucket = when(value > MIN_POSITIVE_VALUE, ceil(log(_GAMMA, value))).otherwise(
        _ZERO_BUCKET
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and one quantile column per name in ``probabilities``.

    A quantile is the smallest value whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy("bucket")),
            "_total": F.sum("count").over(window),
        }
    )
    estimate = when(
        col("bucket") > _ZERO_BUCKET, 2 * F.pow(lit(_GAMMA), "bucket") / (1 + _GAMMA)
    ).otherwise(0.0)
    quantiles = [
        F.min(when(col("_reached") >= probability * col("_total"), estimate)).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
