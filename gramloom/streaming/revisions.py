"""Streaming job that upserts n-gram revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gramloom.operators.revisions import (
    REVISION_KEY_COLUMNS,
    latest_revisions,
    filter_valid_revisions,
)
from gramloom.operators.words import WordFilter
from gramloom.streaming.base import DeduplicatingJob


def _upsert(rows: DataFrame) -> DataFrame:
    return latest_revisions(rows, F.sum("versions").alias("versions"))


class RevisionUpsertJob(DeduplicatingJob):
    """Maintains the latest revision, including withdrawals, and the revision count for each n-gram and year."""

    input_table = "ngram_revisions"
    id_column = "revision_id"

    def __init__(self, spark: SparkSession, folder: str, words: WordFilter) -> None:
        super().__init__(spark, folder)
        self.words = words
        schema = "ngram STRING, pub_year INT, revision_id BIGINT, issued_at TIMESTAMP, new_count INT, versions BIGINT"
        self.revisions = self._table("revisions", schema, _upsert)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.revisions.apply(
            batch_id,
            _upsert(
                filter_valid_revisions(rows, self.words).withColumn("versions", lit(1))
            ),
        )

    def result(self) -> DataFrame:
        return self.revisions.read().selectExpr(
            *REVISION_KEY_COLUMNS,
            "revision_id",
            "issued_at",
            "new_count",
            "new_count IS NULL AS withdrawn",
            "versions",
        )
