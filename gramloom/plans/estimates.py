"""Approximate queries that run in bounded memory with known error bounds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gramloom.operators import sketches
from gramloom.operators.model import continuations
from gramloom.operators.records import filter_accepted_records
from gramloom.operators.running_text import good_windows
from gramloom.operators.words import WORD_COLUMNS
from gramloom.plans.dataset import Dataset
from gramloom.sources.files import write_report
from gramloom.sources.scratch import resolve_output_dir
from gramloom.sources.tables import write_table

SERVING_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def approx_distinct_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct n-gram growth by decade from stored HyperLogLog sketches, mergeable over any range."""
    dataset = Dataset(spark, data_dir)
    hll_sketches = sketches.build_hll_sketches(
        filter_accepted_records(dataset.records(), dataset.words, dated=True)
    )
    return sketches.estimate_distinct_growth(
        write_table(
            hll_sketches, f"{resolve_output_dir(spark, output)}/distinct_sketches"
        )
    )


def approx_heavy_ngrams(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters of each n-gram order in a single pass, without building the count table."""
    dataset = Dataset(spark, data_dir)
    return sketches.heavy_hitters(
        filter_accepted_records(dataset.records(), dataset.words), share
    )


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability percentiles by order of magnitude of trigram count, for choosing serving thresholds."""
    return sketches.probability_quantiles(
        continuations(Dataset(spark, data_dir).counts()), SERVING_PERCENTS
    )


def compact_count_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trigram counts as a fixed-size count-min sketch and query it for the trigrams in the passages."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    sketch = sketches.CountMinSketch()
    sketch_table = write_table(
        sketch.summarise(dataset.summed(3)), f"{output_dir}/count_sketch"
    )
    write_report(spark, output_dir, asdict(sketch))
    lookups = (
        good_windows(dataset.texts(), dataset.words)
        .groupBy(*WORD_COLUMNS)
        .agg(count("*").alias("lookups"))
    )
    return sketch.estimate(sketch_table, lookups)
