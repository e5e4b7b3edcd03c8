"""Export tables as raw n-gram files, the input format of the counting jobs and other tools."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, count, expr

from gramloom.functions.text import word_count
from gramloom.operators.groups import global_running_totals
from gramloom.operators.tuning import broadcast_if_small, get_shuffle_partitions
from gramloom.sources.raw_files import ORDERS, order_folder
from gramloom.sources.scratch import materialize
from gramloom.sources.sequence_files import read_sequence_files, write_sequence_files
from gramloom.sources.tables import write_table
from gramloom.sources.text_files import write_lines


def export_by_folder(lines: DataFrame, root: str) -> list[str]:
    """Write SequenceFiles to new ``1gram``, ``2gram`` and ``3gram`` directories and return their paths.

    Lines are routed by their ``source_file`` prefix, defaulting to the last directory. Readers derive an n-gram's
    order from its words, so a misrouted line is harmless. The directories are written concurrently.
    """
    filters_by_order = {
        n: col("source_file").startswith(f"{n}gram/") for n in ORDERS[:-1]
    }
    filters_by_order[ORDERS[-1]] = ~(filters_by_order[1] | filters_by_order[2])
    folders = [order_folder(root, n) for n in filters_by_order]
    with ThreadPoolExecutor(len(folders)) as pool:
        list(
            pool.map(
                write_sequence_files,
                map(lines.where, filters_by_order.values()),
                folders,
            )
        )
    return folders


def export_by_source(
    lines: DataFrame, root: str, records_per_part: int | None = None
) -> None:
    """Write SequenceFiles partitioned by ``source_file``, splitting large sources across several files.

    Files are written to a new ``parts`` directory. A separate ``sources`` table maps each file to its source, so
    source names need not be valid file names. The default target file size is the record count divided by the
    number of shuffle partitions.
    """
    records_per_part = (
        records_per_part
        or lines.count() // get_shuffle_partitions(lines.sparkSession) + 1
    )
    parts_per_source = materialize(
        lines.groupBy("source_file").agg(
            ceil(count("*") / records_per_part).alias("parts")
        )
    )
    offsets = global_running_totals(
        parts_per_source, ["source_file"], {"end": col("parts")}
    )
    sources = write_table(
        offsets.selectExpr("source_file", "end - parts AS first_part", "parts"),
        f"{root}/sources",
    )
    num_partitions = sources.agg(F.sum("parts")).first()[0] or 1
    partition_id = expr("CAST(first_part + pmod(xxhash64(record_no), parts) AS INT)")
    partitioned = lines.join(
        broadcast_if_small(sources), "source_file"
    ).repartitionById(num_partitions, partition_id)
    write_sequence_files(partitioned, f"{root}/parts")


def read_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`export_by_source`, restoring each record's original ``source_file``."""
    source_lookup = spark.read.parquet(f"{root}/sources").selectExpr(
        "source_file", "explode(sequence(first_part, first_part + parts - 1)) AS part"
    )
    records = read_sequence_files(spark, f"{root}/parts").selectExpr(
        "record_no",
        "line",
        "CAST(substring_index(source_file, '-', -1) AS BIGINT) AS part",
    )
    return records.join(broadcast_if_small(source_lookup), "part", "left").select(
        "record_no", "source_file", "line"
    )


def export_yearly_records(records: DataFrame, output: str) -> DataFrame:
    """Write ``ngram``, ``pub_year``, ``occurrences``, ``pages`` and ``books`` as raw text, split by n-gram order."""
    columns = ["ngram", "pub_year", "occurrences", "pages", "books"]
    materialized = materialize(records.withColumn("n", word_count(col("ngram"))))
    for n in ORDERS:
        write_lines(
            materialized.filter(col("n") == n),
            concat_ws("\t", *columns),
            order_folder(output, n),
        )
    return materialized.select(*columns)
