"""Streaming jobs that consume next-word requests. Each job rereads its static model input for every batch,
so that input should be a materialized table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_micros

from gramloom.functions.periods import MICROS_PER_MINUTE, utc_hour
from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.operators.model import CONTEXT_COLUMNS
from gramloom.operators.personal import (
    CORPUS_WEIGHT,
    DEVICE_CONTEXT_COLUMNS,
    count_choices,
    personal_suggestions,
)
from gramloom.operators.suggestions import best_suggestions
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.served_model import ServedModel
from gramloom.streaming.base import DeduplicatingJob


class SuggestionJob(DeduplicatingJob):
    """Stores ``model`` under ``folder``, uses it to answer each request once, and appends the answers to a table."""

    input_table = "suggest_requests"
    id_column = "request_id"

    def __init__(self, spark: SparkSession, folder: str, model: DataFrame) -> None:
        super().__init__(spark, folder)
        self.model = ServedModel(model, f"{folder}/served_model")
        self.answers = self._table(
            "answers", "request_id BIGINT, suggestion STRING, p DOUBLE"
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.answers.apply(
            batch_id, best_suggestions(self.model.for_contexts(rows), rows)
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class PersonalisedSuggestionJob(DeduplicatingJob):
    """Answers each request once using ``model`` and the device's history, and adds the chosen word to that history.

    The history is a table of counts per device, context and word, so a device's data need not fit in one state store
    row. A request sees the history from all previous batches, plus earlier arrivals in its own batch.
    """

    input_table = "suggest_requests"
    id_column = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrame,
        words: WordFilter,
        corpus_weight: float = CORPUS_WEIGHT,
    ) -> None:
        super().__init__(spark, folder)
        self.model = ServedModel(model, f"{folder}/served_model")
        self.words = words
        self.corpus_weight = corpus_weight
        schema = "device_id BIGINT, w1 STRING, w2 STRING, w3 STRING, times BIGINT"
        self.history = self._table("history", schema, self._add)
        self.answers = self._table(
            "answers", "request_id BIGINT, suggestion STRING, score DOUBLE"
        )

    @staticmethod
    def _add(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*DEVICE_CONTEXT_COLUMNS, "w3").agg(
            F.sum("times").alias("times")
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.history.apply(batch_id, count_choices(rows, self.words, deduplicated=True))
        model_df = self.model.for_contexts(rows)
        history_df = self.history.read_unmerged(before=batch_id)
        answers_df = personal_suggestions(
            model_df,
            rows,
            self.words,
            self.corpus_weight,
            history_df,
            deduplicated=True,
        )
        self.answers.apply(batch_id, answers_df)

    def result(self) -> DataFrame:
        return self.answers.read()


class HourlyCoverageJob(DeduplicatingJob):
    """Counts total, covered and late requests per hour.

    A request is covered if its context is in ``contexts``, which must be distinct. Hourly windows never close:
    a late request counts toward the hour in which it was made.
    """

    input_table = "suggest_requests"
    id_column = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contexts: DataFrame,
        late_after_minutes: int = 10,
    ) -> None:
        super().__init__(spark, folder)
        self.contexts = contexts.select(*CONTEXT_COLUMNS, lit(True).alias("known"))
        self.late_after_minutes = late_after_minutes
        schema = "hour_start TIMESTAMP, requests BIGINT, covered BIGINT, late BIGINT"
        self.hours = self._table("hours", schema, self._add)

    @staticmethod
    def _add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in ("requests", "covered", "late"))
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        delay_micros = unix_micros("arrived_at") - unix_micros("requested_at")
        is_late = delay_micros > self.late_after_minutes * MICROS_PER_MINUTE
        counts_df = (
            rows.filter("requested_at IS NOT NULL")
            .groupBy(
                utc_hour(col("requested_at")).alias("hour_start"), *CONTEXT_COLUMNS
            )
            .agg(count("*").alias("requests"), count_if(is_late).alias("late"))
        )
        coverage_df = counts_df.join(self.contexts, CONTEXT_COLUMNS, "left").withColumn(
            "covered", expr("IF(known, requests, 0)")
        )
        self.hours.apply(batch_id, self._add(coverage_df))

    def result(self) -> DataFrame:
        return self.hours.read()


class NewTrigramsJob(DeduplicatingJob):
    """Collects user-entered trigrams that are missing from ``trigrams``.

    The table has one row per trigram and device, giving exact device counts without collecting devices into one row.
    """

    input_table = "suggest_requests"
    id_column = "request_id"

    def __init__(
        self, spark: SparkSession, folder: str, trigrams: DataFrame, words: WordFilter
    ) -> None:
        super().__init__(spark, folder)
        self.trigrams = trigrams
        self.words = words
        schema = "w1 STRING, w2 STRING, w3 STRING, device_id BIGINT, requests BIGINT, first_arrival TIMESTAMP"
        self.sightings = self._table("sightings", schema, self._add)

    @staticmethod
    def _add(rows: DataFrame) -> DataFrame:
        per_device = rows.groupBy(*WORD_COLUMNS, "device_id")
        return per_device.agg(
            F.sum("requests").alias("requests"),
            F.min("first_arrival").alias("first_arrival"),
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        observed_df = rows.selectExpr(
            *CONTEXT_COLUMNS,
            "chosen AS w3",
            "device_id",
            "1 AS requests",
            "arrived_at AS first_arrival",
        )
        valid_df = observed_df.filter(self.words.are_good(*WORD_COLUMNS))
        self.sightings.apply(
            batch_id,
            SkewAwareJoiner(valid_df, WORD_COLUMNS).look_up(
                self._add(valid_df), self.trigrams, WORD_COLUMNS, "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        per_trigram = self.sightings.read().groupBy(*WORD_COLUMNS)
        return per_trigram.agg(
            F.sum("requests").alias("requests"),
            count("device_id").alias("devices"),
            F.min("first_arrival").alias("first_arrival"),
        )
