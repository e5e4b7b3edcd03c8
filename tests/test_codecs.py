"""Tests for corpora in the published LZO-compressed format. All records and file corruption are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

import gramloom
from gramloom.plans import corpus, corpus_sql
from gramloom.sources import files
from gramloom.sources.codecs import load_codec_class, register_lzo_codec
from gramloom.sources.sequence_files import read_sequence_files
from tests.comparing import assert_matches_sql
from tests.lzo_files import CODEC_CLASS, write_lzo_file
from tests.odd_tables import counts_to_lines
from tests.small_corpora import BASE_COUNTS, BASE_MODEL

RECORDS = [
    (number, f"ילד טוב {number // 200}\t{1800 + number % 200}\t{number % 7}")
    for number in range(20_000)
]


def test_cli_builds_model_from_lzo_corpus_in_fresh_process(tmp_path):
    for n in (1, 2, 3):
        lines = [
            line for line in counts_to_lines(BASE_COUNTS) if line.count(" ") == n - 1
        ]
        write_lzo_file(tmp_path / f"{n}gram" / "data", enumerate(lines))
    command = [
        sys.executable,
        "-m",
        "gramloom",
        "model",
        f"{tmp_path}/*gram",
        "--output",
        f"{tmp_path}/out",
    ]

    subprocess.run(
        command, cwd=Path(gramloom.__file__).parents[1], check=True, timeout=600
    )

    lines = [
        line
        for part in tmp_path.glob("out/model/part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert {
        words: float(p) for words, p in (line.split("\t") for line in lines)
    } == pytest.approx(BASE_MODEL)


def test_lzo_file_is_splittable_without_index(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    records = [(-1, ""), *RECORDS, (2**63 - 1, "א" * 400_000)]
    path = write_lzo_file(tmp_path / "data", records)

    actual = (
        read_sequence_files(spark, path)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted((row.record_no, row.line) for row in actual) == records
    assert len({row.task for row in actual}) >= 3
    assert (
        Path(path).stat().st_size < sum(len(line.encode()) for _, line in records) / 2
    )


def test_truncated_file_raises_instead_of_dropping_records(spark, tmp_path):
    file = Path(write_lzo_file(tmp_path / "data", RECORDS[:2000]))
    file.write_bytes(file.read_bytes()[:-100])

    with pytest.raises(Py4JJavaError, match="EOFException"):
        read_sequence_files(spark, str(file)).collect()


def test_repacking_writes_published_lzo_format(spark, small_dir, tmp_path):
    repacked = corpus.repacked_corpus(spark, small_dir, str(tmp_path), codec="lzo")

    assert_matches_sql(repacked, corpus_sql.REPACKED_CORPUS, small_dir)
    assert CODEC_CLASS in (tmp_path / "3gram" / "part-00000").read_bytes()[:128]


def test_registers_codec_jar_once_and_rejects_unknown_codecs(spark):
    register_lzo_codec(spark)
    jar_count = spark._jsc.sc().listJars().size()

    assert load_codec_class(spark, "lzo").getName() == CODEC_CLASS.decode()
    assert spark._jsc.sc().listJars().size() == jar_count
    with pytest.raises(ValueError, match="unknown codec"):
        load_codec_class(spark, "rar")


def test_reads_one_header_per_directory(spark, tmp_path):
    contents = {
        "a/1": "first",
        "a/2": "first",
        "b/_SUCCESS": "hidden",
        "b/empty": "",
        "b/3": "other",
        "c/.x": "hidden",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)

    for pattern in ("*", "*/*"):
        assert list(files.read_file_headers(spark, f"{tmp_path}/{pattern}", 3)) == [
            b"fir",
            b"oth",
        ]
    assert not list(files.read_file_headers(spark, f"{tmp_path}/absent", 3))
