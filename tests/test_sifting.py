"""Tests that a request batch reads and shuffles only the model and history rows it needs. All rows are synthetic."""

import random
from datetime import timedelta

import pytest

from gramloom.operators import lookups
from gramloom.operators.words import WordFilter
from gramloom.plans.streams import stream_personalised_suggestions
from gramloom.sources.scratch import materialize
from gramloom.sources.served_model import ServedModel
from gramloom.streaming.requests import PersonalisedSuggestionJob
from tests.brute_force import Corpus
from tests.comparing import assert_same_rows
from tests.definitions import texts
from tests.odd_tables import (
    START_TIME,
    to_ngram_line_rows,
    counts_to_lines,
    write_tables,
)
from tests.small_corpora import BASE_COUNTS
from tests.task_loads import shuffle_loads, read_task_metrics

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def model(spark):
    columns = ["string(id) AS w1", "'b' AS w2", "'c' AS w3", "0.25D AS p"]
    return materialize(spark.range(NUM_ROWS, numPartitions=2).selectExpr(*columns))


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_bloom_prefilter_keeps_each_matching_row_once_across_key_types(spark):
    stored_df = materialize(
        spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    )
    keys_df = spark.range(200).selectExpr("int(nullif(id % 100, 0)) AS key")

    actual = sorted(
        row.id for row in lookups.bloom_prefilter(stored_df, keys_df, ["key"]).collect()
    )

    assert actual == [*range(100), *range(1000, 1100)]
    assert lookups.bloom_prefilter(stored_df, keys_df.limit(0), ["key"]).isEmpty()


def test_served_model_is_written_in_one_pass_and_context_lookup_avoids_full_scan(
    spark, model, tmp_path_factory
):
    write_log_dir, read_log_dir, model_dir = map(
        tmp_path_factory.mktemp, ("writing", "reading", "served")
    )

    with shuffle_loads(spark, write_log_dir):
        served_model = ServedModel(model, str(model_dir))
    with shuffle_loads(spark, read_log_dir):
        actual = served_model.for_contexts(
            spark.range(1).selectExpr("'50' AS w1", "'b' AS w2")
        ).collect()

    assert ("50", "b", "c", 0.25) in actual
    assert (
        sum(read_task_metrics(write_log_dir, "Input Metrics", "Records Read"))
        == NUM_ROWS
    )
    assert (
        sum(read_task_metrics(read_log_dir, "Input Metrics", "Records Read"))
        < NUM_ROWS / 50
    )


def test_large_batch_does_not_shuffle_full_model_or_history(
    spark, model, tmp_path_factory, tmp_path
):
    job = PersonalisedSuggestionJob(
        spark, str(tmp_path_factory.mktemp("job")), model, WordFilter((), "[a-z]+")
    )
    key_columns = ["id AS device_id", "string(id) AS w1", "'b' AS w2"]
    job.history.apply(
        0,
        spark.range(0, 2 * NUM_ROWS, 2).selectExpr(
            *key_columns, "'d' AS w3", "10L AS times"
        ),
    )
    columns = [
        "id AS request_id",
        *key_columns,
        "timestamp_seconds(id) AS arrived_at",
        "'' AS typed",
        "'c' AS chosen",
    ]
    requests_df = materialize(spark.range(5000).selectExpr(*columns))

    with shuffle_loads(spark, tmp_path) as loads:
        job.apply_batch(requests_df, 1)

    expected = [
        (request_id, "c", 0.25) if request_id % 2 else (request_id, "d", 0.5)
        for request_id in range(5000)
    ]
    assert sorted(job.result().collect()) == expected
    assert max(map(sum, loads.values())) < NUM_ROWS / 5


@pytest.mark.parametrize("cells", [1, 2**19], ids=["crowded sieve", "roomy sieve"])
def test_suggestions_are_exact_when_history_keys_repeat_within_and_across_batches(
    spark, monkeypatch, tmp_path, cells
):
    monkeypatch.setattr(lookups, "SIEVE_CELLS", cells)
    rng = random.Random(0)

    def make_request(request_id):
        device_id = rng.choice([None, 0, 1, *rng.choices(range(200), k=5)])
        arrival_offset = timedelta(rng.randrange(12))
        typed = rng.choice(["", None, "ח", "ס"])
        chosen = rng.choice(["חדש", "ספר", "no word", None])
        return (
            request_id,
            device_id,
            None,
            START_TIME + arrival_offset,
            "ילד",
            rng.choice(["קטן", "טוב", None]),
            typed,
            chosen,
        )

    requests = [make_request(request_id) for request_id in range(400)]
    input_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(counts_to_lines(BASE_COUNTS)),
        suggest_requests=requests + requests[:20],
    )

    actual = stream_personalised_suggestions(spark, input_dir).collect()

    assert_same_rows(actual, texts.personalised_suggestions(Corpus(input_dir)))
