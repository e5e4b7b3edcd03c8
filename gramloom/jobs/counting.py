"""First step of every job that reads raw lines: aggregate valid records and quarantine those with invalid counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, struct, when

from gramloom.operators.records import (
    DEFAULT_LINE_FORMAT,
    LineFormat,
    has_bad_count,
    has_fatal_count,
    parse_lines,
)
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import WORD_COLUMNS, WordFilter, split_words
from gramloom.sources.raw_files import files_fingerprint, read_raw_lines
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import get_observed_metric

QUARANTINE_SCHEMA = (
    "source_file STRING, record_no BIGINT, line STRING, fatal BOOLEAN, copies BIGINT"
)


class BadCountError(ValueError):
    """Raised in strict mode when a line has no valid count."""


@dataclass(frozen=True)
class RawCorpus:
    """Input paths and read options for raw n-gram files."""

    paths: Sequence[str]
    file_format: str = "sequence"
    words: WordFilter = field(default_factory=WordFilter)
    line_format: LineFormat = DEFAULT_LINE_FORMAT
    strict: bool = False

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all input files into one DataFrame."""
        return read_raw_lines(spark, self.paths, self.file_format)

    def fingerprint(self, spark: SparkSession) -> tuple:
        """Return a fingerprint of everything the counts depend on: the input files and read options."""
        read_options = (
            self.file_format,
            self.words.fingerprint(),
            self.line_format,
            self.strict,
        )
        return files_fingerprint(spark, self.paths), list(self.paths), *read_options


class CountedLines(NamedTuple):
    """The accepted ``counts`` (``n``, words, ``total``), the quarantined lines, and summary metrics."""

    counts: DataFrame
    quarantined: DataFrame
    line_figures: dict[str, int]
    ngrams: int
    corpus_total: int


def count_and_quarantine(
    lines: DataFrame,
    word_filter: WordFilter,
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> CountedLines:
    """Count n-grams and quarantine bad lines in a single scan by giving each bad line its own aggregation group.

    The result is materialized sorted by n-gram order, so lookups can skip the other orders. Output metrics are
    observed in the write tasks, where Spark counts only one attempt per task.
    """
    bad_line = when(
        has_bad_count(),
        struct("source_file", "record_no", "line", has_fatal_count().alias("fatal")),
    )
    aggregated = (
        parse_lines(lines, line_format)
        .groupBy("ngram", bad_line.alias("bad_line"))
        .agg(F.sum("ngram_count").alias("total"), count("*").alias("copies"))
        .observe(input_metrics := Observation(), F.sum("copies").alias("lines"))
    )
    filtered = filter_without_pushdown(
        split_words(aggregated), isnotnull("bad_line") | word_filter.accepts_ngram()
    ).observe(
        output_metrics := Observation(),
        expr("sum(IF(total IS NULL, copies, 0)) AS quarantined"),
        expr("count(total) AS ngrams"),
        expr("sum(IF(n = 1, total, 0)) AS corpus_total"),
    )
    materialized = materialize(filtered.drop("ngram").sortWithinPartitions("n"))
    return CountedLines(
        materialized.filter("total IS NOT NULL").select("n", *WORD_COLUMNS, "total"),
        materialized.filter("total IS NULL").select("bad_line.*", "copies"),
        {
            "records_in": get_observed_metric(input_metrics, "lines"),
            "quarantined": get_observed_metric(output_metrics, "quarantined"),
        },
        get_observed_metric(output_metrics, "ngrams"),
        get_observed_metric(output_metrics, "corpus_total"),
    )


def count_corpus(
    spark: SparkSession, corpus: RawCorpus, quarantine_path: str
) -> CountedLines:
    """Count a corpus and write its quarantine table. In strict mode, raise afterwards if any line was quarantined."""
    count_result = count_and_quarantine(
        corpus.lines(spark), corpus.words, corpus.line_format
    )
    count_result.quarantined.write.mode("overwrite").parquet(quarantine_path)
    if corpus.strict and (bad_record := count_result.quarantined.first()):
        raise BadCountError(
            f"{bad_record.source_file}: no usable count in {bad_record.line!r}; see {quarantine_path}"
        )
    return count_result
