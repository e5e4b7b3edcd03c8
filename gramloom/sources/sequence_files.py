"""Read and write Hadoop SequenceFiles of (long, text) records, the format in which n-gram corpora are published.

Spark has no DataFrame source for them, and ``SparkContext.sequenceFile`` would pickle every record through a
Python worker. These functions call the Scala API directly, so the records stay in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from gramloom.sources import files
from gramloom.sources.codecs import CODECS, load_codec_class, register_lzo_codec

# Number of header bytes to read; enough to cover the key, value and codec class names.
_HEADER_BYTES = 128

# Minimum tasks per core when coalescing splits, so that one large file does not cause a straggler.
_MIN_TASKS_PER_CORE = 4


def read_sequence_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, directories or globs into one DataFrame of ``record_no``, ``source_file`` (a path) and ``line``.

    Invalid UTF-8 bytes become U+FFFD. As with Spark's built-in sources, large files are split and small ones
    coalesced, so that a task reads about ``spark.sql.files.maxPartitionBytes``; Hadoop alone would start a task for
    every file and storage block.

    Files may be uncompressed, record-compressed or block-compressed, with LZO or any codec on the classpath. LZO is
    detected from one file header per directory; if a directory mixes LZO with other codecs, call
    :func:`register_lzo_codec` first.

    Scala equivalent: ``sc.sequenceFile[Long, String](paths, splits).coalesce(tasks).toDF``.
    """
    headers = (
        header
        for path in paths
        for header in files.read_file_headers(spark, path, _HEADER_BYTES)
    )
    if any(CODECS["lzo"].encode() in header for header in headers):
        register_lzo_codec(spark)
    key_encoder, value_encoder, pair_encoder = _get_encoders(spark)
    converters = spark._jvm.org.apache.spark.WritableConverter
    num_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    min_partitions = (
        sum(files.get_total_bytes(spark, path) for path in paths) // max_partition_bytes
        + 1
    )
    input_rdd = spark._jsc.sc().sequenceFile(
        ",".join(map(_escape_commas, paths)),
        max(min_partitions, num_cores),
        key_encoder.clsTag(),
        value_encoder.clsTag(),
        converters.longWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    coalesced_rdd = (
        input_rdd.toJavaRDD()
        .coalesce(max(min_partitions, _MIN_TASKS_PER_CORE * num_cores))
        .rdd()
    )
    records_df = DataFrame(
        spark._jsparkSession.createDataset(coalesced_rdd, pair_encoder).toDF(), spark
    )
    return records_df.selectExpr(
        "_1 AS record_no", "input_file_name() AS source_file", "_2 AS line"
    )


def write_sequence_files(lines: DataFrame, path: str, codec: str | None = None) -> None:
    """Write ``record_no`` and ``line`` to a new directory, one file per partition. Null lines are skipped.

    If ``codec`` is one of :data:`CODECS`, the files are block-compressed and remain splittable.

    Scala equivalent: ``lines.as[(Long, String)].rdd.saveAsSequenceFile(path, codec)``.
    """
    jvm = lines.sparkSession._jvm
    compression = jvm.scala.Option.apply(
        None if codec is None else load_codec_class(lines.sparkSession, codec)
    )
    key_encoder, value_encoder, pair_encoder = _get_encoders(lines.sparkSession)
    non_null_df = lines.filter("line IS NOT NULL").select("record_no", "line")
    factories = jvm.org.apache.spark.WritableFactory
    records = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        getattr(non_null_df._jdf, "as")(pair_encoder).rdd(),
        key_encoder.clsTag(),
        value_encoder.clsTag(),
        factories.longWritableFactory(),
        factories.stringWritableFactory(),
    )
    records.saveAsSequenceFile(path, compression)


def _get_encoders(spark: SparkSession):
    """Return the JVM encoders for a record's key, its value, and the (key, value) pair."""
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    key_encoder = encoders.LONG()
    value_encoder = encoders.STRING()
    return key_encoder, value_encoder, encoders.tuple(key_encoder, value_encoder)


def _escape_commas(pattern: str) -> str:
    """Escape each comma outside braces by wrapping it in braces, since Hadoop splits its path list on such commas."""
    parts, depth = [], 0
    for token in re.findall(r"\\?.", pattern, re.DOTALL):
        depth += (token == "{") - (token == "}" and depth > 0)
        parts.append(r"{\,}" if token.endswith(",") and not depth else token)
    return "".join(parts)
