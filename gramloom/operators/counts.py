"""Aggregate records into n-gram counts and join those counts onto other tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gramloom.functions.text import join_words
from gramloom.operators.lookups import SkewAwareJoiner, look_up
from gramloom.operators.words import MAX_ORDER, WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

COUNTS_SCHEMA = "n INT, w1 STRING, w2 STRING, w3 STRING, total BIGINT"

# Maps each lower-order count column used to score a trigram to its join keys.
TRIGRAM_SUBGRAM_KEYS = {
    "c1": ["w2"],
    "n1": ["w3"],
    "n2": ["w2", "w3"],
    "c2": ["w1", "w2"],
}


def aggregate_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate non-null counts into ``total`` and ``line_count`` per ``ngram`` and ``by``, without filtering words."""
    return records.groupBy("ngram", *by).agg(
        F.sum("ngram_count").alias("total"), count("ngram_count").alias("line_count")
    )


def filter_accepted_counts(
    counts: DataFrame, word_filter: WordFilter, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with non-null ``total`` and ``by`` values that pass ``word_filter``, splitting words into columns."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in ("total", *by))
    # Making the n-gram depend on the sum also prevents later word filters from being pushed below the aggregation.
    return word_filter.keep_good_ngrams(
        counts.withColumn("ngram", expr(f"IF({all_not_null}, ngram, NULL)"))
    )


def count_ngrams(
    records: DataFrame, word_filter: WordFilter, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per accepted n-gram and ``by``: ``ngram``, ``n``, ``w1`` to ``w3``, ``total`` and ``line_count``.

    An n-gram's yearly rows are adjacent in the raw files, so map-side aggregation greatly reduces the row count. Words
    are therefore validated after aggregation, once per n-gram instead of once per line.
    """
    return filter_accepted_counts(aggregate_counts(records, by), word_filter, by)


@dataclass(frozen=True, eq=False)
class NgramCounts:
    """A materialized table of ``n``, ``w1``, ``w2``, ``w3`` and ``total``, with one row per n-gram.

    ``by`` lists additional key columns, such as ``decade``, that split the table into independent corpora.
    Lookups are many-to-one joins against the stored files. An order is broadcast if its measured size is small enough.
    """

    table: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def store(cls, counts: DataFrame, by: Sequence[str] = ()) -> NgramCounts:
        """Materialize counts partitioned by order, so the raw input is read once and a lookup scans only its order."""
        return cls(
            materialize(
                counts.select(*by, "n", *WORD_COLUMNS, "total"), partition_by=["n"]
            ),
            by,
        )

    def of(self, *word_cols: str, total: str = "total") -> DataFrame:
        """Return the n-grams of order ``len(word_cols)``, with their word columns renamed to ``word_cols``."""
        alias_exprs = (
            f"{column} AS {alias}"
            for column, alias in zip(WORD_COLUMNS, word_cols, strict=False)
        )
        return self.table.filter(f"n = {len(word_cols)}").selectExpr(
            *self.by, *alias_exprs, f"total AS {total}"
        )

    def spelt_out(self, max_order: int = MAX_ORDER) -> DataFrame:
        """Return counts up to ``max_order`` keyed by an ``ngram`` string, so one join can look up several orders."""
        return self.table.filter(col("n") <= max_order).select(
            *self.by, join_words(*WORD_COLUMNS).alias("ngram"), "total"
        )

    def attach(
        self, df: DataFrame, count_col: str, *word_cols: str, required: bool = False
    ) -> DataFrame:
        """Join the count of the n-gram in ``word_cols`` onto ``df`` as ``count_col``.

        Unmatched rows get a count of 0, or are dropped if ``required`` is set.
        """
        joined_df = df.join(
            self.of(*word_cols, total=count_col),
            [*self.by, *word_cols],
            "inner" if required else "left",
        )
        return (
            joined_df
            if required
            else joined_df.withColumn(count_col, expr(f"coalesce({count_col}, 0)"))
        )

    def attach_evenly(
        self,
        df: DataFrame,
        subgram_keys: Mapping[str, Sequence[str]],
        required: Sequence[str] = (),
    ) -> DataFrame:
        """Add each count in ``subgram_keys`` to a materialized table, like :meth:`attach` but with skew-aware joins."""
        joined_df = df
        joiner = SkewAwareJoiner(
            df, *([*self.by, *word_cols] for word_cols in subgram_keys.values())
        )
        for count_col, word_cols in subgram_keys.items():
            join_keys = [*self.by, *word_cols]
            how = "inner" if count_col in required else "left"
            joined_df = joiner.look_up(
                joined_df, self.of(*word_cols, total=count_col), join_keys, how
            )
        return joined_df.fillna(0, list(subgram_keys))

    def corpus_totals(self) -> DataFrame:
        """Return the sum of the unigram counts as ``c0``, with one row per corpus."""
        return (
            self.of("w1").groupBy(*self.by).agg(expr("coalesce(sum(total), 0) AS c0"))
        )

    def attach_corpus_total(self, df: DataFrame) -> DataFrame:
        """Add the total unigram count of each row's corpus as ``c0``."""
        if not self.by:
            return df.withColumn("c0", self.corpus_totals().scalar())
        totals = materialize(self.corpus_totals())
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return look_up(
            df, totals, self.by, spread_by=[*self.by, *string_cols], census=self.table
        ).fillna(0, ["c0"])

    def attach_all_counts(self, df: DataFrame) -> DataFrame:
        """Add all six counts to distinct rows with columns ``w1``, ``w2`` and ``w3``, including unseen n-grams."""
        with_subgram_counts = self.attach_evenly(materialize(df), TRIGRAM_SUBGRAM_KEYS)
        return self.attach_corpus_total(
            self.attach(with_subgram_counts, "n3", *WORD_COLUMNS)
        )
