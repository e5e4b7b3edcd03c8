"""Incrementally update the stored yearly counts from a feed of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators.revisions import (
    REVISION_KEY_COLUMNS,
    validate_revisions,
    latest_revisions,
    filter_valid_revisions,
)
from gramloom.operators.words import WordFilter
from gramloom.sources.tables import SCHEMAS
from gramloom.sources.versioned import VersionedTable


class YearlyCountStore:
    """Store of counts per n-gram and year, with idempotent, order-independent merges of revision batches.

    Each row tracks the revision that set it, and deletes are kept as tombstones, so a late-arriving older revision
    cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, base_dir: str, words: WordFilter) -> None:
        self.words = words
        schema = "ngram STRING, pub_year INT, revision_id BIGINT, issued_at TIMESTAMP, new_count BIGINT"
        self.table = VersionedTable(
            spark, f"{base_dir}/yearly_counts", schema, latest_revisions
        )
        self.quarantine = VersionedTable(
            spark,
            f"{base_dir}/quarantine",
            f"{SCHEMAS['ngram_revisions']}, reason STRING",
            lambda df: df.distinct(),
        )

    def load(self, yearly_counts_df: DataFrame) -> None:
        """Overwrite the counts with a snapshot of ``ngram``, ``pub_year`` and ``total`` rows."""
        snapshot_df = yearly_counts_df.selectExpr(
            *REVISION_KEY_COLUMNS,
            "bigint(NULL) AS revision_id",
            "timestamp(NULL) AS issued_at",
            "total AS new_count",
        )
        self.table.replace(self.table.next_version(), snapshot_df)

    def merge(self, revisions_df: DataFrame) -> None:
        """Quarantine a batch's invalid revisions, then apply the valid ones atomically."""
        invalid_df = validate_revisions(revisions_df, self.words).filter(
            "reason IS NOT NULL"
        )
        self.quarantine.apply(self.quarantine.next_version(), invalid_df)
        changes_df = filter_valid_revisions(revisions_df, self.words).selectExpr(
            *REVISION_KEY_COLUMNS,
            "revision_id",
            "issued_at",
            "CAST(new_count AS BIGINT) AS new_count",
        )
        self.table.apply(self.table.next_version(), changes_df)

    def read(self) -> DataFrame:
        """Return the current ``total`` per n-gram and year, with the ``revision_id`` that set it, if any."""
        current_df = self.table.read().filter("new_count IS NOT NULL")
        return current_df.selectExpr(
            *REVISION_KEY_COLUMNS, "new_count AS total", "revision_id"
        )
