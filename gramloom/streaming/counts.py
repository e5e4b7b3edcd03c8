"""Streaming jobs that consume raw lines. Each batch is aggregated separately and added to the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, lit

from gramloom.functions.text import join_words
from gramloom.jobs.counting import QUARANTINE_SCHEMA, count_and_quarantine
from gramloom.operators.counts import COUNTS_SCHEMA, NgramCounts, count_ngrams
from gramloom.operators.model import best_continuations, probabilities
from gramloom.operators.records import parse_lines
from gramloom.operators.tuning import broadcast_if_small, repartition_by_size
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize
from gramloom.streaming.base import StreamingJob

MERGED_BYTES_PER_TASK = 4 * 2**20


def _merge_counts(rows: DataFrame) -> DataFrame:
    """Sum the totals for each n-gram across layers.

    N-grams are unique within a layer, so map-side aggregation would hold a whole split in memory for no benefit.
    """
    repartitioned_df = repartition_by_size(
        rows, MERGED_BYTES_PER_TASK, "n", *WORD_COLUMNS
    )
    return repartitioned_df.groupBy("n", *WORD_COLUMNS).agg(
        F.sum("total").alias("total")
    )


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("coalesce(sum(c0), 0) AS c0")


class RunningCountsJob(StreamingJob):
    """Maintains the n-gram counts, the corpus total and a quarantine table of lines with an invalid count."""

    input_table = "ngram_lines"
    batch_bytes_per_core = 8 * 2**20

    def __init__(self, spark: SparkSession, folder: str, words: WordFilter) -> None:
        super().__init__(spark, folder)
        self.words = words
        self.counts = self._table("counts", COUNTS_SCHEMA, _merge_counts)
        self.corpus_total = self._table("corpus_total", "c0 BIGINT", _merge_totals)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        counts_df, quarantined_df, *_ = count_and_quarantine(rows, self.words)
        self.quarantine.apply(batch_id, quarantined_df)
        self.counts.apply(batch_id, counts_df)
        self.corpus_total.apply(batch_id, NgramCounts(counts_df).corpus_totals())

    def result(self) -> DataFrame:
        return self.counts.read().select(
            join_words(*WORD_COLUMNS).alias("ngram"), "n", "total"
        )


class ModelRefreshJob(StreamingJob):
    """Publishes the most probable next word for each context after every batch.

    A batch appends only its own counts. However, any new unigram changes the corpus total and thus every probability,
    so the published table is rebuilt from the stored counts; raw lines are never reprocessed.
    """

    input_table = "ngram_lines"

    def __init__(self, spark: SparkSession, folder: str, words: WordFilter) -> None:
        super().__init__(spark, folder)
        self.words = words
        self.counts = self._table("counts", COUNTS_SCHEMA, _merge_counts)
        self.published = self._table(
            "best_words", "w1 STRING, w2 STRING, w3 STRING, p DOUBLE"
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.counts.apply(
            batch_id,
            count_ngrams(parse_lines(rows), self.words).select(
                "n", *WORD_COLUMNS, "total"
            ),
        )
        self.published.replace(
            batch_id,
            best_continuations(probabilities(NgramCounts.store(self.counts.read()))),
        )

    def result(self) -> DataFrame:
        return self.published.read()


class FileIngestionJob(StreamingJob):
    """Ingests source files into a count table, counting each record once despite duplicate or partial deliveries.

    The file source tracks processed paths, so a run opens only new files. The ``loaded`` table is a bitmap of
    processed records, in blocks of 64 record numbers. The ledger lists the runs that added records from each source.
    """

    input_table = "ngram_lines"

    def __init__(self, spark: SparkSession, folder: str, words: WordFilter) -> None:
        super().__init__(spark, folder)
        self.words = words
        self.counts = self._table(
            "counts", "ngram STRING, total BIGINT, records BIGINT", self._add
        )
        self.ledger = self._table(
            "ledger", "source_file STRING, run BIGINT", lambda rows: rows.distinct()
        )
        self.loaded = self._table(
            "loaded", "source_file STRING, block BIGINT, bits BIGINT", self._unite
        )

    @staticmethod
    def _unite(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source_file", "block").agg(bit_or("bits").alias("bits"))

    @staticmethod
    def _add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ngram").agg(
            F.sum("total").alias("total"), F.sum("records").alias("records")
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        source_files_df = broadcast_if_small(
            materialize(rows.select("source_file").distinct())
        )
        loaded_df = self.loaded.read(before=batch_id).join(
            source_files_df, "source_file", "left_semi"
        )
        indexed_df = rows.distinct().selectExpr(
            "*", "record_no >> 6 AS block", "1L << int(record_no & 63) AS bit"
        )
        new_df = materialize(
            indexed_df.join(loaded_df, ["source_file", "block"], "left").filter(
                "coalesce(bits & bit, 0) = 0"
            )
        )
        counts_df = count_ngrams(parse_lines(new_df), self.words)
        self.counts.apply(
            batch_id, counts_df.selectExpr("ngram", "total", "line_count AS records")
        )
        self.ledger.apply(
            batch_id,
            new_df.select(
                "source_file", lit(batch_id).cast("bigint").alias("run")
            ).distinct(),
        )
        self.loaded.apply(
            batch_id,
            self._unite(new_df.selectExpr("source_file", "block", "bit AS bits")),
        )

    def result(self) -> DataFrame:
        return self.counts.read()
