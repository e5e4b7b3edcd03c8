"""Corrections to yearly counts.

A revision overwrites the count of an ``ngram`` in a ``pub_year``, or deletes it if ``new_count`` is null.
The latest issued revision wins, with ties broken by highest id, so arrival order and duplicates do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from gramloom.operators.counts import NgramCounts, aggregate_counts
from gramloom.operators.groups import aggregate_groups, argmax
from gramloom.operators.model import CONTEXT_COLUMNS, probabilities
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import WordFilter, split_words

REVISION_KEY_COLUMNS = ["ngram", "pub_year"]


def validate_revisions(revisions: DataFrame, word_filter: WordFilter) -> DataFrame:
    """Add each revision's rejection ``reason``, or null if valid. Unlike in raw lines, the n-gram is not trimmed."""
    reason = when(isnull("pub_year"), "no_year").when(
        ~word_filter.accepts_ngram(), "bad_ngram"
    )
    return split_words(revisions).select(*revisions.columns, reason.alias("reason"))


def filter_valid_revisions(revisions: DataFrame, word_filter: WordFilter) -> DataFrame:
    """Keep the revisions that have a year and an accepted n-gram."""
    return filter_without_pushdown(
        validate_revisions(revisions, word_filter), isnull("reason")
    ).drop("reason")


def latest_revisions(revisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest revision per n-gram and year, with any extra ``aggregates``. A null ``issued_at`` is oldest."""
    latest = F.max(struct("issued_at", "revision_id", "new_count")).alias("latest")
    grouped = revisions.groupBy(*REVISION_KEY_COLUMNS).agg(latest, *aggregates)
    extra_columns = grouped.columns[len(REVISION_KEY_COLUMNS) + 1 :]
    return grouped.select(
        *REVISION_KEY_COLUMNS,
        "latest.revision_id",
        "latest.issued_at",
        "latest.new_count",
        *extra_columns,
    )


def find_best_word_changes(
    records: DataFrame, revisions: DataFrame, word_filter: WordFilter
) -> DataFrame:
    """Find the contexts whose most likely word differs before (``old_w3``) and after (``new_w3``) the revisions.

    Both models are built together as two corpora in one count table. Undated lines are never revised. A negative
    count is treated as a delete, like a null one, since it would not be valid in a raw line.
    """
    latest_df = latest_revisions(filter_valid_revisions(revisions, word_filter))
    yearly_counts = aggregate_counts(records, ["pub_year"]).join(
        latest_df, REVISION_KEY_COLUMNS, "full"
    )
    totals = yearly_counts.groupBy("ngram").agg(
        F.sum("total").alias("before"),
        expr(
            "sum(CASE WHEN revision_id IS NULL THEN total WHEN new_count >= 0 THEN new_count END) AS after"
        ),
    )
    unpivot_expr = "stack(2, false, before, true, after) AS (revised, total)"
    versioned_counts = word_filter.keep_good_ngrams(totals).selectExpr(
        "*", unpivot_expr
    )
    model = probabilities(
        NgramCounts.store(versioned_counts.filter("total IS NOT NULL"), ["revised"])
    )
    is_revised, p = col("revised"), col("p")
    best_words = aggregate_groups(
        model,
        CONTEXT_COLUMNS,
        argmax("w3", when(~is_revised, p)).alias("old_w3"),
        argmax("w3", when(is_revised, p)).alias("new_w3"),
    )
    return best_words.filter("old_w3 IS DISTINCT FROM new_w3")
