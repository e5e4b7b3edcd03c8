"""Fixed-size sketches for approximate corpus queries without the full count table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from gramloom.operators.tuning import broadcast_if_small
from gramloom.operators.words import WORD_COLUMNS
from gramloom.sources.scratch import materialize

# 2^14 registers take 8 KiB and have a standard error of 0.8%.
HLL_PRECISION = 14


def build_hll_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the n-grams and an exact ``line_count`` per order ``n`` and ``decade``."""
    return records.groupBy("n", "decade").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("ngram", HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the per-decade and cumulative number of distinct n-grams."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("n").orderBy("decade")
    )
    return sketches.select(
        "n",
        "decade",
        "line_count",
        hll_sketch_estimate("sketch").alias("distinct_ngrams"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_ngrams"),
    )


def estimate_distinct_between(
    sketches: DataFrame, first_decade: int, last_decade: int
) -> DataFrame:
    """Estimate the number of distinct n-grams per order over an inclusive range of decades."""
    in_range = sketches.filter(col("decade").between(first_decade, last_decade))
    return in_range.groupBy("n").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ngrams")
    )


def heavy_hitters(records: DataFrame, min_share: float) -> DataFrame:
    """Return every n-gram with at least ``min_share`` of its order's total, and none below 75% of that threshold.

    Each task keeps a weighted Misra-Gries summary of ``4 / min_share`` counters per order. A counter never overcounts,
    and undercounts by less than the task's total divided by the number of counters, so summaries merge by addition.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    capacity = math.ceil(4 / min_share)

    def compact_counters(rows: pa.Table) -> pa.Table:
        summed = rows.group_by(["n", "ngram"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = summed["weight_sum"].to_numpy()
        if len(weights) > capacity:
            weights = weights - np.partition(weights, -capacity - 1)[-capacity - 1]
        return pa.table(
            [summed["n"], summed["ngram"], weights], schema=rows.schema
        ).filter(weights > 0)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, plus one row per order with a null n-gram and the exact total."""
        counters, totals = {}, {}
        for batch in batches:
            for n in pc.unique(batch["n"]).to_pylist():
                rows = pa.table(batch.filter(pc.equal(batch["n"], n)))
                totals[n] = totals.get(n, 0) + pc.sum(rows["weight"]).as_py()
                counters[n] = compact_counters(
                    pa.concat_tables([counters[n], rows]) if n in counters else rows
                )
        for n, summary in counters.items():
            yield from summary.to_batches()
            yield pa.record_batch([[n], [None], [totals[n]]], schema=summary.schema)

    weighted = records.selectExpr("n", "ngram", "ngram_count AS weight")
    summaries = weighted.mapInArrow(
        summarise_partition, "n INT, ngram STRING, weight BIGINT"
    )
    merged = materialize(
        summaries.groupBy("ngram", "n").agg(F.sum("weight").alias("estimate"))
    )
    order_totals = merged.filter("ngram IS NULL").selectExpr(
        "n", "estimate AS order_total"
    )
    candidates = merged.filter("ngram IS NOT NULL").join(
        broadcast_if_small(order_totals), "n"
    )
    frequent = candidates.filter(
        col("estimate") >= 0.75 * min_share * col("order_total")
    )
    return frequent.select("ngram", "n", "estimate", "order_total")


def probability_quantiles(
    continuations: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of ``p`` per ``band`` (digits in the trigram count), with a rank error of 1/accuracy."""
    estimates = percentile_approx(
        "p", [percent / 100 for percent in percents], accuracy
    )
    bands = continuations.groupBy(length(col("n3").cast("string")).alias("band")).agg(
        count("*").alias("trigrams"), estimates.alias("estimate")
    )
    with_percents = bands.withColumn("percent", lit(list(percents)))
    exploded = with_percents.select(
        "band", "trigrams", inline(arrays_zip("percent", "estimate"))
    )
    return exploded.select("band", "percent", "trigrams", "estimate")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of trigram counts, stored as a table of ``depth * width`` cells that contains no words.

    It never underestimates. It overestimates by more than a fraction ``f`` of the total with probability at most
    ``(f * width) ** -depth``: 0.13% for the defaults and ``f`` = 0.00001.
    """

    width: int = 2**19
    depth: int = 4

    def _cells(self) -> Column:
        cells = (
            row * self.width + pmod(xxhash64(lit(row), *WORD_COLUMNS), self.width)
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")

    def summarise(self, trigrams: DataFrame) -> DataFrame:
        """Build a dense sketch from rows of ``w1``, ``w2``, ``w3`` and ``total``. Sketches merge by cell-wise addition."""
        cell_totals = (
            trigrams.select(self._cells(), "total")
            .groupBy("cell")
            .agg(F.sum("total").alias("cell_total"))
        )
        return (
            trigrams.sparkSession.range(self.depth * self.width)
            .toDF("cell")
            .join(cell_totals, "cell", "left")
            .fillna(0)
        )

    def estimate(self, sketch: DataFrame, trigrams: DataFrame) -> DataFrame:
        """Add an ``estimate`` to distinct rows of ``w1``, ``w2``, ``w3``, using a sketch of the same width and depth."""
        probes = trigrams.select("*", self._cells()).join(
            sketch.filter("cell_total > 0"), "cell", "left"
        )
        return probes.groupBy(*trigrams.columns).agg(
            expr("min(coalesce(cell_total, 0)) AS estimate")
        )
