"""Data quality audits of raw input lines, measuring the impact of filters and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode_outer,
    expr,
    size,
    when,
)

from gramloom.functions.hebrew import strip_diacritics
from gramloom.operators.counts import (
    count_ngrams,
    filter_accepted_counts,
    aggregate_counts,
)
from gramloom.operators.records import has_bad_count, has_fatal_count, validate_records
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import WORD_COLUMNS, WordFilter


def find_bad_count_records(records: DataFrame) -> DataFrame:
    """Return records whose ``count_text`` would fail a strict run, with their number of ``copies``.

    An invalid count is flagged as ``fatal`` unless it is merely negative.
    """
    invalid_records = filter_without_pushdown(records, has_bad_count()).withColumn(
        "fatal", has_fatal_count()
    )
    return invalid_records.groupBy(
        "source_file", "record_no", "count_text", "fatal"
    ).agg(count("*").alias("copies"))


def count_verdicts_per_file(records: DataFrame, words: WordFilter) -> DataFrame:
    """Count lines by source file and validation result (``verdict``)."""
    return (
        validate_records(records, words)
        .groupBy("source_file", "verdict")
        .agg(count("*").alias("line_count"))
    )


def aggregation_ratio_per_file(records: DataFrame, words: WordFilter) -> DataFrame:
    """Count each file's accepted lines and distinct ``ngrams``, and add their ratio as ``reduction``."""
    per_file = count_ngrams(records, words, ["source_file"]).groupBy("source_file")
    file_counts = per_file.agg(
        F.sum("line_count").alias("line_count"), count("*").alias("ngrams")
    )
    return file_counts.withColumn("reduction", expr("line_count / ngrams"))


def find_duplicate_ngram_years(records: DataFrame, words: WordFilter) -> DataFrame:
    """Find (n-gram, year) keys that appear on multiple lines, with the ``excess`` count from redelivered records."""
    per_record = aggregate_counts(
        records, ["pub_year", "source_file", "record_no"]
    ).filter("line_count > 0")
    per_year = per_record.groupBy("ngram", "pub_year").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("records"),
        F.sum("total").alias("total"),
        expr("sum(total - total DIV line_count) AS excess"),
    )
    return filter_accepted_counts(
        per_year.filter("line_count > 1"), words, ["pub_year"]
    ).select(*per_year.columns)


def stop_list_impact(
    records: DataFrame, stop_list: DataFrame, words: WordFilter
) -> DataFrame:
    """Report the counts each stop ``word`` filters out and the counts regained by unlisting only that word.

    ``stop_list`` must be the stop list used by ``words``.
    """
    unfiltered = count_ngrams(records, WordFilter((), words.pattern))
    matched_stop_words = array_distinct(
        array_compact(
            array(*(when(words.is_stop_word(w), col(w)) for w in WORD_COLUMNS))
        )
    )
    impact = (
        unfiltered.select("total", matched_stop_words.alias("held"))
        .select(
            "total",
            size("held").alias("stop_words"),
            explode_outer("held").alias("word"),
        )
        .groupBy("word")
        .agg(
            count("*").alias("ngrams"),
            F.sum("total").alias("removed"),
            expr("sum(total) FILTER (WHERE stop_words = 1) AS regained"),
        )
    )
    return stop_list.select("word").distinct().join(impact, "word", "left").fillna(0)


def find_recoverable_pointed_ngrams(records: DataFrame, words: WordFilter) -> DataFrame:
    """Find n-grams that would gain lines if diacritics and invisible characters were stripped before filtering."""
    spellings = (
        aggregate_counts(records)
        .filter("line_count > 0")
        .withColumnRenamed("ngram", "written")
    )
    normalized_counts = (
        spellings.withColumn("ngram", strip_diacritics(col("written")))
        .groupBy("ngram")
        .agg(
            expr("count_if(written != ngram) AS spellings"),
            expr("sum(total) FILTER (WHERE written != ngram) AS recovered"),
            F.sum("total").alias("total"),
        )
    )
    return words.keep_good_ngrams(normalized_counts.filter("spellings > 0")).select(
        *normalized_counts.columns
    )
