"""Parsing and validation of raw n-gram lines.

A line is normally ``n-gram<TAB>year<TAB>occurrences<TAB>pages<TAB>books``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    try_element_at,
    when,
)

from gramloom.functions.numbers import parse_count, parse_signed_int
from gramloom.functions.periods import decade_of
from gramloom.functions.text import (
    first_field,
    last_field,
    split_tab_fields,
    trim_padding,
    word_count,
)
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import MAX_ORDER, WordFilter, split_words

ACCEPTED = "accepted"


@dataclass(frozen=True)
class LineFormat:
    """The position of the count field in a raw line.

    ``count_field`` is a 1-based index into the tab-separated fields; negative values count from the end. If
    ``field_count`` is set, a line with any other number of fields has no count. Trailing empty fields are ignored.
    """

    count_field: int = -1
    field_count: int | None = None

    def __post_init__(self) -> None:
        if self.count_field == 0:
            raise ValueError("fields are numbered from 1, or from -1 at the end")

    def count_text(self, line: Column) -> Column:
        """Extract the untrimmed count field from a line."""
        if self == DEFAULT_LINE_FORMAT:
            return last_field(line)
        fields = split_tab_fields(line)
        text = try_element_at(fields, lit(self.count_field))
        return (
            text
            if self.field_count is None
            else when(size(fields) == self.field_count, text)
        )


DEFAULT_LINE_FORMAT = LineFormat()


def parse_lines(
    lines: DataFrame, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> DataFrame:
    """Parse the ``line`` column into record fields, keeping every input row and column.

    Adds the trimmed ``ngram`` and ``count_text``, ``ngram_count`` (null unless a valid count below 2^31), and
    ``pub_year`` and ``decade`` (null unless the second field is four digits and another field follows).
    Spark prunes any of these columns that a job does not use.
    """
    line = col("line")
    fields = lines.withColumns(
        {
            "ngram": first_field(line),
            "count_text": line_format.count_text(line),
            "pub_year": regexp_extract(line, r"\A[^\t]*+\t([0-9]{4})\t++[^\t]", 1),
        }
    )
    trimmed = fields.withColumns(
        {
            "ngram": trim_padding(col("ngram")),
            "count_text": trim_padding(col("count_text")),
            "pub_year": expr("IF(pub_year = '', NULL, CAST(pub_year AS INT))"),
        }
    )
    return trimmed.withColumns(
        {
            "ngram_count": parse_count(col("count_text")).cast("bigint"),
            "decade": decade_of(col("pub_year")),
        }
    )


def of_order(records: DataFrame, *orders: int) -> DataFrame:
    """Filter records by n-gram order (number of words), regardless of their source directory."""
    return filter_without_pushdown(records, word_count(col("ngram")).isin(*orders))


def has_bad_count() -> Column:
    """Return whether a record lacks a valid count. Overlong n-grams are excluded, as they are dropped first."""
    return isnull("ngram_count") & (word_count(col("ngram")) <= MAX_ORDER)


def has_fatal_count() -> Column:
    """Return whether a record's count is unrecoverable because it does not parse as a signed 32-bit integer."""
    return isnull(parse_signed_int(col("count_text"))) & (
        word_count(col("ngram")) <= MAX_ORDER
    )


def validate_records(records: DataFrame, word_filter: WordFilter) -> DataFrame:
    """Split each record into words and add its ``verdict``: the first rejection reason, or ``accepted``."""
    verdict = (
        when(isnull("line"), "null_line")
        .when(col("n") > MAX_ORDER, "too_long")
        .when(isnull("ngram_count"), "bad_count")
        .when(word_filter.has_stop_word(), "stop_word")
        .when(~word_filter.is_well_formed(), "bad_word")
        .otherwise(ACCEPTED)
    )
    return split_words(records).withColumn("verdict", verdict)


def filter_accepted_records(
    records: DataFrame, word_filter: WordFilter, dated: bool = False
) -> DataFrame:
    """Keep records with a count and valid words, split into words but not aggregated; ``dated`` also requires a year."""
    has_required_fields = (
        isnotnull("ngram_count") & isnotnull("pub_year")
        if dated
        else isnotnull("ngram_count")
    )
    return filter_without_pushdown(
        split_words(records), has_required_fields & word_filter.accepts_ngram()
    )
