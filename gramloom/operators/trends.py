"""Trends in word and n-gram usage over time.

Years have four digits, so a window partition over one n-gram's years has at most 10,000 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, least, when

from gramloom.functions.interpolation import safe_divide
from gramloom.functions.numbers import exact_fraction_key
from gramloom.operators.counts import NgramCounts, filter_accepted_counts
from gramloom.operators.groups import (
    aggregate_groups,
    argmax,
    top_k_per_group,
    with_group_aggregates,
)
from gramloom.operators.model import CONTEXT_COLUMNS
from gramloom.operators.records import of_order
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize


def usage_curves(yearly: DataFrame, radius: int = 3) -> DataFrame:
    """Compute each n-gram's yearly ``share`` of its order and a moving average over +/- ``radius`` calendar years."""
    yearly = materialize(yearly.select("ngram", "n", "pub_year", "total"))
    year_totals = yearly.groupBy("n", "pub_year").agg(
        F.sum("total").alias("year_total")
    )
    # Safe to broadcast: at most three orders times 10,000 years.
    shares = yearly.join(broadcast(year_totals), ["n", "pub_year"]).withColumn(
        "share", safe_divide("total", "year_total")
    )
    smoothing_window = (
        Window.partitionBy("ngram").orderBy("pub_year").rangeBetween(-radius, radius)
    )
    smoothed = F.sum("share").over(smoothing_window) / (2 * radius + 1)
    return shares.select(
        "ngram", "pub_year", "total", "share", smoothed.alias("smoothed")
    )


def compute_lifespans(yearly: DataFrame) -> DataFrame:
    """Compute each n-gram's first, last and peak year, number of active years and longest run of consecutive years."""
    year_window = Window.partitionBy("ngram").orderBy("pub_year")
    year = col("pub_year")
    is_run_start = ~lag(year).over(year_window).eqNullSafe(year - 1)
    return (
        yearly.filter("total > 0")
        .withColumn("opening_year", when(is_run_start, year))
        .withColumn("run_length", year - F.max("opening_year").over(year_window) + 1)
        .groupBy("ngram")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.count("*").cast("int").alias("active_years"),
            argmax(year, col("total")).alias("peak_year"),
            F.max("run_length").alias("longest_run"),
        )
    )


def top_rising_words(by_decade: NgramCounts, k: int, min_count: int) -> DataFrame:
    """Return the top ``k`` words per decade by growth in share over the previous decade, with add-one smoothing."""
    words = by_decade.of("word")
    totals = by_decade.corpus_totals()
    previous_words = words.selectExpr(
        "decade + 10 AS decade", "word", "total AS previous_total"
    )
    previous_totals = totals.filter("c0 > 0").selectExpr(
        "decade + 10 AS decade", "c0 AS previous_c0"
    )
    with_previous = (
        words.filter(col("total") >= min_count)
        .join(previous_words, ["decade", "word"], "left")
        .fillna(0)
    )
    growth_key = exact_fraction_key(col("total") + 1, col("previous_total") + 1)
    top = top_k_per_group(with_previous, ["decade"], [growth_key.desc(), "word"], k)
    return top.join(totals.join(previous_totals, "decade"), "decade").selectExpr(
        "decade",
        "rank",
        "word",
        "total",
        "previous_total",
        "try_divide((total + 1) / (previous_total + 1) * previous_c0, c0) AS growth",
    )


def top_collocations(by_decade: NgramCounts, k: int, min_count: int) -> DataFrame:
    """Return the top ``k`` bigrams per decade by normalised pointwise mutual information (NPMI).

    Bigrams with a higher count than either of their words are excluded, since their score would exceed 1.
    """
    bigrams = by_decade.of("w1", "w2", total="pair_total").filter(
        col("pair_total") >= max(min_count, 1)
    )
    unigram_lookups = {"first_total": ["w1"], "second_total": ["w2"]}
    bigrams = by_decade.attach_evenly(
        bigrams, unigram_lookups, required=list(unigram_lookups)
    )
    npmi = "ln(double(pair_total) * c0 / (double(first_total) * second_total)) / ln(c0 / pair_total) AS npmi"
    scored = (
        by_decade.attach_corpus_total(bigrams)
        .filter("pair_total < c0 AND pair_total <= least(first_total, second_total)")
        .selectExpr("decade", "w1", "w2", "pair_total", npmi)
    )
    return top_k_per_group(
        scored, ["decade"], [F.round("npmi", 9).desc(), "w1", "w2"], k
    )


def measure_context_drift(
    records: DataFrame, word_filter: WordFilter, cutoff_year: int, min_count: int
) -> DataFrame:
    """Compare each context's next-word distribution before ``cutoff_year`` and from that year onward.

    ``overlap`` is the probability mass the two distributions share: 1 if they are equal, 0 if disjoint.
    """
    count = col("ngram_count")
    is_new = col("pub_year") >= cutoff_year
    period_counts = (
        of_order(records, 3)
        .groupBy("ngram")
        .agg(
            F.sum(count).alias("total"),
            F.sum(when(~is_new, count)).alias("old"),
            F.sum(when(is_new, count)).alias("new"),
        )
    )
    trigrams = materialize(
        filter_accepted_counts(period_counts, word_filter)
        .select(*WORD_COLUMNS, "old", "new")
        .fillna(0)
    )
    with_totals = with_group_aggregates(
        trigrams,
        CONTEXT_COLUMNS,
        F.sum("old").alias("old_total"),
        F.sum("new").alias("new_total"),
    )
    return aggregate_groups(
        with_totals.filter(least("old_total", "new_total") >= max(min_count, 1)),
        [*CONTEXT_COLUMNS, "old_total", "new_total"],
        argmax("w3", col("old")).alias("old_best"),
        argmax("w3", col("new")).alias("new_best"),
        expr("sum(least(old / old_total, new / new_total)) AS overlap"),
    )
