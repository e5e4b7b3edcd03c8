"""Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Schemas of the input tables in a data directory, limited to the columns that the jobs use.
SCHEMAS = {
    "ngram_lines": "record_no BIGINT, source_file STRING, line STRING",
    "stop_words": "word STRING",
    "count_lines": "line_no BIGINT, line STRING",
    "total_lines": "line_no BIGINT, line STRING",
    "probability_lines": "line_no BIGINT, line STRING",
    "word_pairs": "pair_id BIGINT, w1 STRING, w2 STRING",
    "ngram_revisions": (
        "revision_id BIGINT, issued_at TIMESTAMP, arrived_at TIMESTAMP, ngram STRING, pub_year INT, new_count INT"
    ),
    "passages": "passage_id BIGINT, book_id BIGINT, pub_year INT, text STRING",
    "suggest_requests": (
        "request_id BIGINT, device_id BIGINT, requested_at TIMESTAMP, arrived_at TIMESTAMP, "
        "w1 STRING, w2 STRING, typed STRING, chosen STRING"
    ),
    "documents": "doc_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. The table may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
    writer.parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as a report or fitted parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_checksum(df: DataFrame) -> int:
    """Compute a checksum of the contents of ``df`` that is independent of row order."""
    return int(df.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0] or 0)


def get_observed_metric(observation: Observation, name: str) -> int:
    """Return an observed count or sum, or 0 for empty input, in which case Spark may have pruned the observation."""
    return observation.get[name] or 0 if observation._jo.getRow().length() else 0
