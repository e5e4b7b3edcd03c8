"""Filter the words and n-grams of a model by pattern and stop list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, split

from gramloom.functions.hebrew import HEBREW_STOP_WORDS, HEBREW_WORD
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.sources.tables import compute_checksum

WORD_COLUMNS = ("w1", "w2", "w3")
MAX_ORDER = len(WORD_COLUMNS)

# Stop lists up to this size are inlined into the plan as a hash set; larger ones are joined.
MAX_INLINE_STOP_WORDS = 5_000


def split_words(df: DataFrame) -> DataFrame:
    """Split ``ngram`` into ``w1``, ``w2``, ``w3`` and add its word count ``n``. Columns beyond ``n`` are null."""
    tokenized = df.withColumn("_words", split("ngram", " "))
    word_exprs = (
        f"get(_words, {index}) AS {name}" for index, name in enumerate(WORD_COLUMNS)
    )
    return tokenized.selectExpr("*", "array_size(_words) AS n", *word_exprs).drop(
        "_words"
    )


@dataclass(frozen=True, eq=False)
class WordFilter:
    """Filter for valid words: those that fully match ``pattern`` and are not stop words.

    An n-gram with any invalid word is dropped entirely, since removing just that word would create false adjacencies.
    The predicates take column names and never evaluate to null.
    """

    stop_words: Sequence[str] | DataFrame = HEBREW_STOP_WORDS
    pattern: str = HEBREW_WORD

    @classmethod
    def from_table(cls, table: DataFrame, pattern: str = HEBREW_WORD) -> WordFilter:
        """Create a filter from a single-column stop word table of any size."""
        head = table.limit(MAX_INLINE_STOP_WORDS + 1).collect()
        if len(head) > MAX_INLINE_STOP_WORDS:
            return cls(table.dropna(), pattern)
        return cls(sorted({word for (word,) in head if word is not None}), pattern)

    def fingerprint(self) -> tuple:
        """Return a value that changes with the pattern or any stop word, whether the list is inline or a DataFrame."""
        is_table = isinstance(self.stop_words, DataFrame)
        return self.pattern, (
            compute_checksum(self.stop_words) if is_table else sorted(self.stop_words)
        )

    @cached_property
    def _stop_list_sql(self) -> str:
        """The stop list as one SQL fragment with non-alphanumerics escaped. Avoids a JVM call per word and predicate."""
        escaped = (
            "".join(c if c.isalnum() else f"\\U{ord(c):08X}" for c in word)
            for word in self.stop_words
        )
        return ", ".join(f"'{word}'" for word in escaped)

    def is_stop_word(self, word_col: str) -> Column:
        """Check whether the word is in the stop list."""
        if isinstance(self.stop_words, DataFrame):
            return coalesce(col(word_col).isin(self.stop_words), lit(False))
        return expr(
            f"coalesce({word_col} IN ({self._stop_list_sql}), false)"
            if self.stop_words
            else "false"
        )

    def is_good(self, word_col: str) -> Column:
        """Check whether the word is valid: non-null, not a stop word and a full match of the pattern."""
        return (
            isnotnull(word_col)
            & ~self.is_stop_word(word_col)
            & col(word_col).rlike(rf"\A(?:{self.pattern})\z")
        )

    def are_good(self, *words: str) -> Column:
        """Check whether all the given columns hold valid words."""
        return reduce(and_, map(self.is_good, words))

    def has_stop_word(self) -> Column:
        """Check whether any of ``w1``, ``w2``, ``w3`` is a stop word."""
        return reduce(or_, map(self.is_stop_word, WORD_COLUMNS))

    def is_well_formed(self) -> Column:
        """Check whether ``ngram`` consists of one to three matches of the pattern, separated by single spaces."""
        word_regex = f"(?:{self.pattern})"
        return isnotnull("ngram") & col("ngram").rlike(
            rf"\A{word_regex}(?: {word_regex}){{0,{MAX_ORDER - 1}}}\z"
        )

    def accepts_ngram(self) -> Column:
        """Check whether a row produced by :func:`split_words` contains only valid words."""
        return ~self.has_stop_word() & self.is_well_formed()

    def keep_good_ngrams(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``ngram`` is accepted, with its words split into columns."""
        return filter_without_pushdown(split_words(df), self.accepts_ngram())
