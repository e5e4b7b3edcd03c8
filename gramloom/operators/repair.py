"""Count repair: raise unigram and bigram counts to be consistent with the higher-order n-grams that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramloom.operators.counts import NgramCounts
from gramloom.operators.words import MAX_ORDER, WORD_COLUMNS
from gramloom.sources.scratch import materialize


def repair_counts(counts: NgramCounts) -> DataFrame:
    """Return every n-gram and subgram with ``n``, its words, ``total``, ``repaired`` and whether it was ``added``.

    A bigram's count must be at least the sum of the trigrams that begin with it, and at least the sum of those that end
    with it; the same holds for a unigram and its bigrams. ``repaired`` is the maximum of these bounds and ``total``.
    """
    higher_order_df = repaired_df = counts.of(*WORD_COLUMNS).selectExpr(
        f"{MAX_ORDER} AS n", "*", "total AS repaired", "false AS added"
    )
    for n in range(MAX_ORDER - 1, 0, -1):
        higher_order_df = materialize(
            _raise_to_lower_bounds(counts.of(*WORD_COLUMNS[:n]), higher_order_df, n)
        )
        repaired_df = repaired_df.unionByName(higher_order_df, allowMissingColumns=True)
    return repaired_df


def _raise_to_lower_bounds(
    counts_df: DataFrame, higher_order_df: DataFrame, n: int
) -> DataFrame:
    """Combine each count and its two lower bounds in one aggregation, so frequent words are summed before the shuffle."""
    word_columns = WORD_COLUMNS[:n]
    contributions = (
        counts_df.selectExpr("*", "0L AS begins", "0L AS ends")
        .union(higher_order_df.selectExpr(*word_columns, "NULL", "repaired", "0"))
        .union(
            higher_order_df.selectExpr(
                *WORD_COLUMNS[1 : n + 1], "NULL", "0", "repaired"
            )
        )
    )
    sums = contributions.groupBy(*word_columns).agg(
        *(F.sum(name).alias(name) for name in ("total", "begins", "ends"))
    )
    return sums.selectExpr(
        f"{n} AS n",
        *word_columns,
        "coalesce(total, 0) AS total",
        "greatest(total, begins, ends) AS repaired",
        "total IS NULL AS added",
    )
