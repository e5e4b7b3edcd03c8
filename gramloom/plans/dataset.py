"""Access to the input tables in a data directory and the derived DataFrames that most queries use."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators.counts import NgramCounts, count_ngrams
from gramloom.operators.model import probabilities
from gramloom.operators.records import (
    DEFAULT_LINE_FORMAT,
    LineFormat,
    of_order,
    parse_lines,
)
from gramloom.operators.tuning import repartition_if_small
from gramloom.operators.words import WordFilter
from gramloom.sources.tables import read_table


class Dataset:
    """A directory of Parquet tables with the schemas in :data:`gramloom.sources.tables.SCHEMAS`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_format: LineFormat = DEFAULT_LINE_FORMAT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.line_format = line_format

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.folder, name)

    def texts(self, name: str = "passages") -> DataFrame:
        """Read a text table, repartitioning small inputs so that parsing and tokenisation use all cores."""
        return repartition_if_small(self.table(name))

    @cached_property
    def words(self) -> WordFilter:
        """Filter that accepts Hebrew words not in this dataset's stop word list."""
        return WordFilter.from_table(self.table("stop_words"))

    def records(self, *orders: int) -> DataFrame:
        """Parse the raw lines, filtering to the n-gram ``orders`` (if given) before any shuffle."""
        records = parse_lines(self.table("ngram_lines"), self.line_format)
        return of_order(records, *orders) if orders else records

    def summed(self, *orders: int, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate the counts of accepted n-grams, for plans that read them only once."""
        return count_ngrams(self.records(*orders), self.words, by)

    def counts(self, *orders: int, by: Sequence[str] = ()) -> NgramCounts:
        """Materialise the result of :meth:`summed` as a table, for plans that look up counts."""
        return NgramCounts.store(self.summed(*orders, by=by), by)

    def model(self) -> DataFrame:
        """Compute the probability of every continuation."""
        return probabilities(self.counts())
