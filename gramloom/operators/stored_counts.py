"""Serialize counts to count lines and compute probabilities from them, for pipeline stages that run separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from gramloom.functions.interpolation import trigram_probability
from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import look_up
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    SUFFIX_COLUMNS,
    deduplicate_by_suffix,
)
from gramloom.operators.words import WORD_COLUMNS
from gramloom.sources.scratch import materialize
from gramloom.sources.stage_lines import format_count_lines, parse_count_lines


def count_lines(counts: NgramCounts) -> DataFrame:
    """Format one ``line`` per bigram and trigram with its component counts. Missing counts default to 0."""
    bigrams = counts.attach_evenly(
        counts.of(*SUFFIX_COLUMNS, total="n2"), {"n1": ["w3"]}
    )
    trigrams = counts.attach_evenly(
        counts.of(*WORD_COLUMNS, total="n3"), {"c1": ["w2"], "c2": CONTEXT_COLUMNS}
    )
    return format_count_lines(bigrams, trigrams)


class CountLines:
    """Count lines, parsed and materialized in one pass.

    Lines for the same n-gram are deduplicated by keeping the greatest values, compared left to right, so the result
    does not depend on line or file order.
    """

    def __init__(self, lines: DataFrame) -> None:
        parsed = parse_count_lines(lines).withColumn(
            "malformed_line", when(isnull("values"), col("line"))
        )
        grouped = parsed.groupBy(*WORD_COLUMNS, "malformed_line")
        self._entries = materialize(
            grouped.agg(F.max("values").alias("values"), count("*").alias("copies"))
        )
        valid = self._entries.filter("values IS NOT NULL")
        self._pairs = valid.filter("w1 IS NULL").selectExpr(
            *SUFFIX_COLUMNS, "values.first AS n1", "values.second AS n2"
        )
        self._triples = valid.filter("w1 IS NOT NULL").selectExpr(
            *WORD_COLUMNS,
            "values.first AS n3",
            "values.second AS c1",
            "values.third AS c2",
        )

    def malformed(self) -> DataFrame:
        """Return each malformed ``line`` with its number of ``copies``."""
        return self._entries.filter("values IS NULL").selectExpr(
            "malformed_line AS line", "copies"
        )

    def probabilities(
        self, corpus_total: int, one_per_suffix: bool = False, cap_unigram: bool = False
    ) -> DataFrame:
        """Return ``p`` and its six input counts for each trigram whose suffix has a matching bigram line."""
        if one_per_suffix:
            joined = deduplicate_by_suffix(self._triples).join(
                self._pairs, SUFFIX_COLUMNS
            )
        else:
            joined = look_up(
                self._triples, self._pairs, SUFFIX_COLUMNS, "inner", spread_by=["w1"]
            )
        with_total = joined.withColumn("c0", lit(corpus_total).cast("bigint"))
        return with_total.withColumn("p", trigram_probability(cap_unigram))

    def conflicts(self) -> DataFrame:
        """Return unigrams and bigrams with inconsistent counts, e.g. when lines from different runs are mixed."""
        reported_counts = self._pairs.selectExpr(
            "stack(2, w3, n1, concat_ws(' ', w2, w3), n2) AS (ngram, claimed)"
        ).union(
            self._triples.selectExpr("stack(2, w2, c1, concat_ws(' ', w1, w2), c2)")
        )
        count_ranges = reported_counts.groupBy("ngram").agg(
            count("*").alias("mentions"),
            F.min("claimed").alias("smallest"),
            F.max("claimed").alias("largest"),
        )
        return count_ranges.filter("smallest < largest")
