"""Tests for streaming jobs under duplicate delivery and crashes at commit boundaries."""

import os
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from gramloom.operators.model import known_contexts
from gramloom.operators.words import WORD_COLUMNS
from gramloom.plans import serving_sql, streams, streams_sql
from gramloom.plans.catalog import QUERIES
from gramloom.plans.dataset import Dataset
from gramloom.plans.dataset_sql import RECORDS
from gramloom.sources import files
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import SCHEMAS, create_literal_df
from gramloom.sources.versioned import RETENTION_SETTING
from gramloom.streaming.counts import (
    FileIngestionJob,
    ModelRefreshJob,
    RunningCountsJob,
)
from gramloom.streaming.requests import (
    HourlyCoverageJob,
    NewTrigramsJob,
    PersonalisedSuggestionJob,
    SuggestionJob,
)
from gramloom.streaming.revisions import RevisionUpsertJob
from tests.brute_force import Corpus
from tests.comparing import assert_matches_sql, run_sql
from tests.odd_tables import START_TIME

DISTINCT_RECORD_COUNTS = f"""
    WITH {RECORDS}
    SELECT ngram, sum(ngram_count)::BIGINT AS total, count(*) AS records
    FROM (SELECT DISTINCT * FROM accepted) GROUP BY ngram"""


class StreamInputDir:
    """A Parquet directory used as the file source of a streaming job."""

    def __init__(self, spark, base_dir, table_name):
        self.path = f"{base_dir}/inbox"
        files.make_dirs(spark, self.path)
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(self.path)

    def deliver(self, df):
        df.write.mode("append").parquet(self.path)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and injects a failure at table commit number ``at_commit`` (1-based).

    The job fails just after the commit marker is written if ``marked`` is true, and just before it otherwise.
    """

    def run_until_crash(job, stream, at_commit=1, marked=False):
        commit_counter = count(1)
        write_marker = files.write_side_file

        def write_marker_or_fail(*args):
            should_fail = next(commit_counter) == at_commit
            if marked or not should_fail:
                write_marker(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(files, "write_side_file", write_marker_or_fail)
            job.catch_up(stream)

    return run_until_crash


def test_running_counts_and_total_recover_from_crash_between_commits(
    spark, data, tmp_path, crash
):
    lines_df = data.table("ngram_lines")
    input_dir = StreamInputDir(spark, tmp_path, "ngram_lines")
    job = RunningCountsJob(spark, f"{tmp_path}/job", data.words)

    input_dir.deliver(lines_df.filter("record_no < 80"))
    crash(job, input_dir.stream, at_commit=3)
    input_dir.deliver(lines_df.filter("record_no >= 80"))
    job.catch_up(input_dir.stream)

    assert_matches_sql(job.result(), streams_sql.FINAL_NGRAM_COUNTS, data.folder)
    assert job.corpus_total.read().first().c0 == Corpus(data.folder).total
    bad_lines = run_sql(
        f"WITH {RECORDS} FROM records WHERE n <= 3 AND ngram_count IS NULL", data.folder
    )
    assert sum(row.copies for row in job.quarantine.read().collect()) == len(bad_lines)


def test_retried_batch_does_not_read_its_own_history_updates(
    spark, data, tmp_path, crash
):
    requests_df = data.table("suggest_requests")
    input_dir = StreamInputDir(spark, tmp_path, "suggest_requests")
    job = PersonalisedSuggestionJob(spark, f"{tmp_path}/job", data.model(), data.words)

    input_dir.deliver(
        requests_df.filter(col("arrived_at") < START_TIME + timedelta(hours=2))
    )
    job.catch_up(input_dir.stream)
    input_dir.deliver(requests_df)
    crash(job, input_dir.stream, marked=True)
    job.catch_up(input_dir.stream)

    assert_matches_sql(job.result(), serving_sql.PERSONALISED_SUGGESTIONS, data.folder)


def test_readers_see_old_model_until_new_model_is_committed(
    spark, data, tmp_path, crash
):
    lines_df = data.table("ngram_lines")
    input_dir = StreamInputDir(spark, tmp_path, "ngram_lines")
    job = ModelRefreshJob(spark, f"{tmp_path}/job", data.words)
    input_dir.deliver(lines_df.filter("record_no < 80"))
    job.catch_up(input_dir.stream)
    published_rows = sorted(job.result().collect())

    input_dir.deliver(lines_df.filter("record_no >= 80"))
    crash(job, input_dir.stream, at_commit=2)
    assert published_rows and sorted(job.result().collect()) == published_rows

    job.catch_up(input_dir.stream)
    assert_matches_sql(job.result(), streams_sql.BEST_NEXT_WORDS, data.folder)


@pytest.mark.parametrize(
    "marked", [False, True], ids=["before the ledger", "after the ledger"]
)
def test_file_is_ingested_exactly_once_despite_redelivery_and_crash(
    spark, data, tmp_path, crash, marked
):
    lines_df = data.table("ngram_lines")
    input_dir = StreamInputDir(spark, tmp_path, "ngram_lines")
    job = FileIngestionJob(spark, f"{tmp_path}/job", data.words)

    input_dir.deliver(lines_df.filter("source_file < '2'"))
    crash(job, input_dir.stream, at_commit=2, marked=marked)
    input_dir.deliver(lines_df)
    job.catch_up(input_dir.stream)

    assert_matches_sql(job.result(), DISTINCT_RECORD_COUNTS, data.folder)
    sources = {row.source_file for row in lines_df.collect()}
    assert sorted(job.ledger.read().collect()) == sorted(
        (source, int(source >= "2")) for source in sources
    )


def test_file_with_old_modification_time_is_ingested(spark, data, tmp_path):
    lines_df = data.table("ngram_lines")
    input_dir = StreamInputDir(spark, tmp_path, "ngram_lines")
    job = FileIngestionJob(spark, f"{tmp_path}/job", data.words)
    input_dir.deliver(lines_df.filter("source_file < '2'"))
    job.catch_up(job.watch(input_dir.path))

    lines_df.filter("source_file >= '2'").write.parquet(
        f"{input_dir.path}/from_the_archive"
    )
    for part_file in Path(input_dir.path, "from_the_archive").iterdir():
        os.utime(part_file, (START_TIME.timestamp(), START_TIME.timestamp()))
    job.catch_up(job.watch(input_dir.path))

    assert_matches_sql(job.result(), DISTINCT_RECORD_COUNTS, data.folder)


# Maps each job class to a factory for its extra constructor arguments and the reference SQL for its final table.
DEDUPLICATING_JOBS = {
    RevisionUpsertJob: (lambda data: [data.words], streams_sql.CURRENT_REVISIONS),
    SuggestionJob: (
        lambda data: [materialize(data.model())],
        streams_sql.ANSWERED_REQUESTS,
    ),
    HourlyCoverageJob: (
        lambda data: [known_contexts(data.counts())],
        streams_sql.HOURLY_COVERAGE,
    ),
    NewTrigramsJob: (
        lambda data: [data.counts().of(*WORD_COLUMNS), data.words],
        streams_sql.NEW_TRIGRAMS,
    ),
}


@pytest.mark.parametrize(
    "marked", [False, True], ids=["before the commit", "after the commit"]
)
@pytest.mark.parametrize("job_type", DEDUPLICATING_JOBS)
def test_late_and_duplicate_rows_are_counted_exactly_once_despite_crash(
    spark, data, tmp_path, crash, job_type, marked
):
    make_args, expected_sql = DEDUPLICATING_JOBS[job_type]
    source_df = data.table(job_type.input_table)
    input_dir = StreamInputDir(spark, tmp_path, job_type.input_table)
    job = job_type(spark, f"{tmp_path}/job", *make_args(data))

    input_dir.deliver(source_df.filter(col(job.id_column) >= 100))
    crash(job, input_dir.stream, marked=marked)
    input_dir.deliver(source_df.filter(col(job.id_column) < 150))
    job.catch_up(input_dir.stream)

    assert_matches_sql(job.result(), expected_sql, data.folder)


def test_revision_arriving_a_month_late_is_upserted(spark, data, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "ngram_revisions")
    job = RevisionUpsertJob(spark, f"{tmp_path}/job", data.words)

    for revision_id, day in enumerate((30, 31, 0)):
        row = (
            revision_id,
            START_TIME,
            START_TIME + timedelta(day),
            "אב",
            1950,
            10 + revision_id,
        )
        input_dir.deliver(create_literal_df(spark, [row], SCHEMAS["ngram_revisions"]))
        job.catch_up(input_dir.stream)

    assert [(row.new_count, row.versions) for row in job.result().collect()] == [
        (12, 3)
    ]


def test_source_file_split_across_batches_counts_each_record_once(
    spark, data, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path, "ngram_lines")
    job = FileIngestionJob(spark, f"{tmp_path}/job", data.words)

    for record_numbers in ([0, 63, -1, 2**40], [1, 63, 64, -1, -64, 2**40]):
        records = [(record_no, "one", "אב\t1950\t5") for record_no in record_numbers]
        input_dir.deliver(create_literal_df(spark, records, SCHEMAS["ngram_lines"]))
        job.catch_up(input_dir.stream)

    assert job.result().collect() == [("אב", 35, 7)]


def test_long_running_job_retains_bounded_number_of_data_dirs_and_commit_markers(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(RETENTION_SETTING, 2)
    requests = [
        (request_id, 1, START_TIME, START_TIME, "אב", "בג", "", None)
        for request_id in range(40)
    ]
    schema = SCHEMAS["suggest_requests"]
    landing_dir = f"{tmp_path}/landing"
    create_literal_df(spark, requests, schema).write.option(
        "maxRecordsPerFile", 1
    ).parquet(landing_dir)
    model_df = create_literal_df(
        spark, [("אב", "בג", "גד", 0.5)], "w1 STRING, w2 STRING, w3 STRING, p DOUBLE"
    )
    job = SuggestionJob(spark, f"{tmp_path}/job", model_df)
    job.answers = replace(job.answers, max_layers=6)

    job.catch_up(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )

    assert job.answers.next_version() == 40
    assert sorted(job.result().collect()) == [
        (request_id, "גד", 0.5) for request_id in range(40)
    ]
    assert all(
        len(files.list_visible_names(spark, f"{job.answers.path}/{subdir}")) <= 7
        for subdir in ("data", "commits")
    )


def test_backfill_writes_to_output_dir_and_refuses_to_overwrite(
    spark, odd_dir, tmp_path
):
    result_df = streams.stream_ngram_counts(spark, odd_dir, str(tmp_path))

    assert all(f"{tmp_path}/counts/" in path for path in result_df.inputFiles())
    for name in (name for name in QUERIES if name.startswith("stream_")):
        with pytest.raises(FileExistsError):
            QUERIES[name](spark, odd_dir, output=str(tmp_path))
