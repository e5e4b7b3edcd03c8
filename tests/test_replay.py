"""Tests that per-task memory in backfills stays bounded as the table grows. All input is synthetic."""

from unittest.mock import Mock

from gramloom.operators.words import WordFilter
from gramloom.streaming.counts import RunningCountsJob
from gramloom.streaming.replay import replay
from tests.task_loads import shuffle_loads, read_task_metrics


def test_replay_writes_batches_without_buffering_rows_and_skips_empty_batches(
    spark, tmp_path
):
    source_df = spark.range(900).selectExpr("id", "IF(id < 400, 0, 1) AS arrival")
    snapshots = []

    def record_snapshot(input_dir):
        snapshots.append(
            sorted(
                row.id
                for row in spark.read.parquet(
                    input_dir, recursiveFileLookup=True
                ).collect()
            )
        )

    with shuffle_loads(spark, tmp_path):
        replay(
            source_df,
            Mock(watch=lambda input_dir: input_dir, catch_up=record_snapshot),
            "arrival",
        )

    assert snapshots == [list(range(400)), list(range(900))]
    assert max(read_task_metrics(tmp_path, "Peak Execution Memory")) == 0


def test_running_counts_process_backlog_in_bounded_batches(spark, tmp_path):
    columns = ["1L AS record_no", "string(id) AS source_file", "'a b\t3' AS line"]
    lines_df = spark.range(4, numPartitions=2).selectExpr(*columns)
    job = RunningCountsJob(spark, str(tmp_path), WordFilter((), "[a-z]+"))
    job.batch_bytes_per_core = 1

    assert replay(lines_df, job, "record_no").collect() == [("a b", 2, 12)]
    assert job.counts.next_version() == 2
