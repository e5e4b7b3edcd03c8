"""Interpolation with log-count weights (Thede and Harper, 1999).

The expressions read these count columns, which describe a trigram ``w1 w2 w3``:

====  ===============  ====  ======================
n1    c(w3)            c0    sum of unigram counts
n2    c(w2 w3)         c1    c(w2)
n3    c(w1 w2 w3)      c2    c(w1 w2)
====  ===============  ====  ======================

Values are not capped by default. If an n-gram has a higher count than its lower-order n-grams, the
probability can exceed 1, and the audits rely on this to detect inconsistent counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, least, lit, log, try_divide, when


def interpolation_weight(count: Column) -> Column:
    """Return the weight of an n-gram's relative frequency: 0.5 when unseen, approaching 1 as the count grows."""
    log_count = log(count + 1.0)
    return (log_count + 1) / (log_count + 2)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def interpolate(
    count: Column, history_count: Column, lower_order_estimate: Column
) -> Column:
    """Interpolate an n-gram's relative frequency with the next lower-order estimate."""
    weight = interpolation_weight(count)
    return (
        weight * safe_divide(count, history_count) + (1 - weight) * lower_order_estimate
    )


def unigram_score(capped: bool = False) -> Column:
    """Return the last word's relative frequency. ``capped`` limits it to 1 in case the corpus total is stale."""
    frequency = safe_divide("n1", "c0")
    return least(frequency, lit(1.0)) if capped else frequency


def bigram_score(cap_unigram: bool = False) -> Column:
    """Return the interpolated bigram estimate."""
    return interpolate(col("n2"), col("c1"), unigram_score(cap_unigram))


def trigram_score(cap_unigram: bool = False) -> Column:
    """Return the interpolated estimate for a seen or unseen trigram. Terms with a zero denominator contribute 0."""
    return interpolate(col("n3"), col("c2"), bigram_score(cap_unigram))


def trigram_probability(cap_unigram: bool = False) -> Column:
    """Return the probability used in the published model, which is 0 if any of the three denominators is 0."""
    return when(expr("c0 = 0 OR c1 = 0 OR c2 = 0"), 0.0).otherwise(
        trigram_score(cap_unigram)
    )
