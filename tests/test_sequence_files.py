"""Tests for SequenceFile I/O against Hadoop's own writer. All records, including corrupt ones, are synthetic."""

import random
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from gramloom.jobs.counting import RawCorpus
from gramloom.jobs.publishing import publish_model, read_model
from gramloom.sources.codecs import CODECS
from gramloom.sources.sequence_files import read_sequence_files, write_sequence_files
from gramloom.sources.tables import create_literal_df
from tests.odd_tables import counts_to_lines
from tests.small_corpora import BASE_COUNTS, BASE_MODEL

RECORDS = [(i - 3, f"ילד {i * 7919 % 1000}\t{1800 + i}\t{i}") for i in range(300)]


def write_with_hadoop(
    spark,
    path,
    records,
    compression="NONE",
    codec="org.apache.hadoop.io.compress.DefaultCodec",
):
    jvm = spark._jvm
    io = spark._jvm.org.apache.hadoop.io
    key = io.LongWritable()
    value = io.Text()
    conf = spark._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(str(path))
    compression_type = io.SequenceFile.CompressionType.valueOf(compression)
    jcodec = jvm.org.apache.hadoop.util.ReflectionUtils.newInstance(
        jvm.java.lang.Class.forName(codec), conf
    )
    writer_args = (
        jpath.getFileSystem(conf),
        conf,
        jpath,
        key.getClass(),
        value.getClass(),
        compression_type,
        jcodec,
    )
    with closing(io.SequenceFile.createWriter(*writer_args)) as writer:
        for record_no, line in records:
            key.set(record_no)
            value.set(line)
            writer.append(key, value)
            if record_no % 10 == 0:
                writer.sync()
    return str(path)


def records_in(spark, *paths):
    return sorted(
        read_sequence_files(spark, *map(str, paths))
        .select("record_no", "line")
        .collect()
    )


@pytest.mark.parametrize(
    ("compression", "codec"),
    [
        ("NONE", "org.apache.hadoop.io.compress.DefaultCodec"),
        ("RECORD", "org.apache.hadoop.io.compress.DefaultCodec"),
        ("BLOCK", "org.apache.hadoop.io.compress.GzipCodec"),
        ("BLOCK", "org.apache.hadoop.io.compress.SnappyCodec"),
        ("BLOCK", "io.airlift.compress.lzo.LzoCodec"),
    ],
)
def test_file_is_split_across_tasks_and_each_record_is_read_once(
    spark, configure, tmp_path, compression, codec
):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    records = [
        (record_no, line + random.Random(record_no).randbytes(4000).hex())
        for record_no, line in RECORDS
    ]
    path = write_with_hadoop(spark, tmp_path / "data", records, compression, codec)

    actual = (
        read_sequence_files(spark, path)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted((row.record_no, row.line) for row in actual) == records
    assert {row.source_file for row in actual} == {f"file:{path}"} and len(
        {row.task for row in actual}
    ) > 8


def test_small_files_share_partitions_and_preserve_source_paths(spark, tmp_path):
    records = RECORDS[: 6 * spark.sparkContext.defaultParallelism]
    paths = {
        record[0]: write_with_hadoop(spark, tmp_path / f"data{record[0]}", [record])
        for record in records
    }

    actual = (
        read_sequence_files(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert {
        row.record_no: row.source_file.removeprefix("file:") for row in actual
    } == paths
    assert len({row.task for row in actual}) < len(actual) == len(records)


@pytest.mark.parametrize("name", ["a,b", ",", "1,000 ספרים/x,y%2C"])
def test_comma_in_path_is_not_treated_as_separator(spark, tmp_path, name):
    write_with_hadoop(spark, tmp_path / "a" / "data", [(9, "not asked for")])
    comma_path = write_with_hadoop(spark, tmp_path / name / "data,0", RECORDS[:2])
    other_path = write_with_hadoop(spark, tmp_path / "other", RECORDS[2:3])

    assert (
        records_in(spark, tmp_path / name, other_path)
        == records_in(spark, other_path, comma_path)
        == RECORDS[:3]
    )


def test_glob_patterns_support_brace_expansion(spark, tmp_path):
    for n in (1, 2, 3):
        write_with_hadoop(
            spark, tmp_path / "books, all" / f"{n}gram" / "data", [RECORDS[n]]
        )

    assert records_in(spark, tmp_path / "books, all" / "{1,{3,4}}gram" / "d*") == [
        RECORDS[1],
        RECORDS[3],
    ]
    with pytest.raises(FileNotFoundError, match="5gram"):
        read_sequence_files(
            spark, f"{tmp_path}/books, all/1gram", f"{tmp_path}/books, all/5gram*"
        )


def test_skips_empty_and_hidden_files_and_replaces_invalid_utf8(spark, tmp_path):
    write_with_hadoop(
        spark,
        tmp_path / "data",
        [(2**63 - 1, b"a\xd7\t1"), (0, ""), (0, "two\nlines\r")],
    )
    write_with_hadoop(spark, tmp_path / "no records", [], "BLOCK")
    Path(tmp_path, "no bytes").touch()
    Path(tmp_path, "_SUCCESS").write_text("no SequenceFile")

    assert records_in(spark, tmp_path) == [
        (0, ""),
        (0, "two\nlines\r"),
        (2**63 - 1, "a�\t1"),
    ]


@pytest.mark.parametrize("codec", CODECS)
def test_compressed_files_round_trip(spark, tmp_path, codec):
    write_sequence_files(
        create_literal_df(spark, RECORDS, "record_no BIGINT, line STRING"),
        f"{tmp_path}/a,b",
        codec,
    )

    assert CODECS[codec].encode() in Path(tmp_path, "a,b", "part-00000").read_bytes()
    assert records_in(spark, tmp_path / "a,b") == RECORDS


def test_builds_model_from_published_corpus_layout(spark, tmp_path):
    by_order = {
        n: [line for line in counts_to_lines(BASE_COUNTS) if line.count(" ") == n - 1]
        for n in (1, 2, 3)
    }
    corpus_dir = tmp_path / "books,2009"
    paths = [
        write_with_hadoop(
            spark, corpus_dir / f"{n}gram/data", enumerate(by_order[n]), "BLOCK"
        )
        for n in by_order
    ]

    model_df = read_model(
        spark, publish_model(spark, RawCorpus(paths), f"{tmp_path}/model, first")
    )

    assert {" ".join(row[:3]): row.p for row in model_df.collect()} == pytest.approx(
        BASE_MODEL
    )
