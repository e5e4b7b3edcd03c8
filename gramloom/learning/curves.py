"""Cluster words by their normalized frequency curves across decades."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    lit,
    map_values,
    sort_array,
)

from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import look_up
from gramloom.sources.scratch import materialize


def decade_curves(decade_counts: NgramCounts, min_count: int) -> DataFrame:
    """Compute a ``curve`` for each word with at least ``min_count`` occurrences.

    A curve maps every decade to the word's relative frequency in that decade, normalized to sum to 1.
    """
    totals_df = materialize(decade_counts.corpus_totals().filter("c0 > 0"))
    word_stats_df = (
        look_up(
            decade_counts.of("word"), totals_df, ["decade"], "inner", spread_by=["word"]
        )
        .groupBy("word")
        .agg(
            F.sum("total").alias("total"),
            expr("sum(total / c0) AS mass"),
            expr(
                "map_from_entries(collect_list(struct(decade, total / c0))) AS shares"
            ),
        )
        .filter(col("total") >= max(min_count, 1))
    )
    return word_stats_df.withColumn(
        "decades", totals_df.agg(sort_array(collect_list("decade"))).scalar()
    ).selectExpr(
        "word",
        "total",
        "map_from_arrays(decades, transform(decades, d -> coalesce(shares[d], 0) / mass)) AS curve",
    )


def cluster_curves(
    curves_df: DataFrame, num_clusters: int, seed: int = 0, max_iterations: int = 100
) -> DataFrame:
    """Run k-means on the curves and add the assigned ``cluster`` column."""
    curves_df = materialize(curves_df)
    if curves_df.isEmpty():
        return curves_df.withColumn("cluster", lit(0))
    features_df = curves_df.withColumn("features", array_to_vector(map_values("curve")))
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=max_iterations, predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def mean_curves(clustered_df: DataFrame) -> DataFrame:
    """Compute the mean ``share`` per ``cluster`` and ``decade``."""
    exploded_df = clustered_df.selectExpr(
        "cluster", "explode(curve) AS (decade, share)"
    )
    return exploded_df.groupBy("cluster", "decade").agg(avg("share").alias("share"))
