"""Repack raw input files into a layout optimized for storage and aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    least,
    left,
    lit,
    md5,
    octet_length,
)

from gramloom.functions.text import word_count
from gramloom.operators.records import parse_lines
from gramloom.operators.words import MAX_ORDER
from gramloom.sources import files
from gramloom.sources.raw_files import ORDERS, order_folder
from gramloom.sources.scratch import materialize
from gramloom.sources.sequence_files import read_sequence_files, write_sequence_files


def repack_corpus(
    lines_df: DataFrame, output_dir: str, codec: str | None = "deflate"
) -> DataFrame:
    """Write raw lines as sorted SequenceFiles to new ``1gram``, ``2gram`` and ``3gram`` folders in ``output_dir``.

    Lines are partitioned by word count, and those with too many words go to the last folder. Sorting co-locates
    late-arriving records with the other years of their n-gram, which improves compression and map-side aggregation.
    All lines are preserved, including malformed and duplicate ones, except that null lines are dropped and a null
    ``record_no`` becomes 0.

    The output is read back and reconciled against the input. Returns one row per non-empty order ``n``, with its
    ``records``, ``line_bytes`` and ``checksum``.
    """
    spark = lines_df.sparkSession
    ngram_order = least(word_count(col("ngram")), lit(MAX_ORDER))
    parsed_df = parse_lines(
        lines_df.filter("line IS NOT NULL").fillna(0, ["record_no"])
    )
    staged_df = materialize(
        parsed_df.select("record_no", "line", ngram_order.alias("n")),
        partition_by=["n"],
    )
    order_dirs = {n: order_folder(output_dir, n) for n in ORDERS}
    for n, path in order_dirs.items():
        write_sequence_files(
            staged_df.filter(col("n") == n).orderBy("line", "record_no"), path, codec
        )

    written_dfs = (
        read_sequence_files(spark, path).withColumn("n", lit(n))
        for n, path in order_dirs.items()
    )
    summary_df = materialize(_summarize_records(reduce(DataFrame.union, written_dfs)))
    expected = _summarize_records(staged_df).collect()
    if sorted(summary_df.collect()) != sorted(expected):
        raise OSError(
            f"the files in {output_dir} do not hold the records that were written"
        )
    file_bytes = sum(files.get_total_bytes(spark, path) for path in order_dirs.values())
    files.write_report(
        spark,
        output_dir,
        {
            "line_bytes": sum(row.line_bytes for row in expected),
            "file_bytes": file_bytes,
        },
    )
    return summary_df


def _summarize_records(records_df: DataFrame) -> DataFrame:
    """Compute the record count, byte size and checksum for each n-gram order.

    The checksum uses only 24 bits of each record's MD5, so summing a trillion records does not overflow.
    """
    digest = conv(left(md5(concat_ws("\t", "record_no", "line")), lit(6)), 16, 10).cast(
        "bigint"
    )
    size_aggs = count("*").alias("records"), F.sum(octet_length("line")).alias(
        "line_bytes"
    )
    return records_df.groupBy("n").agg(*size_aggs, F.sum(digest).alias("checksum"))
