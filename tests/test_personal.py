"""Tests for suggestions personalised by device history, using synthetic requests."""

import random
from datetime import timedelta

import pytest

from gramloom.plans.serving import personalised_suggestions
from tests.brute_force import Corpus
from tests.comparing import assert_same_rows
from tests.definitions import texts
from tests.odd_tables import (
    START_TIME,
    to_ngram_line_rows,
    counts_to_lines,
    write_tables,
)
from tests.small_corpora import BASE_COUNTS, BASE_MODEL
from tests.task_loads import max_task_share, shuffle_loads


def write_tables_with_requests(data_dir, requests):
    """Write the base corpus and requests for one of its contexts, given (device, minute, prefix, chosen word) tuples."""
    rows = [
        (
            request_id,
            device_id,
            None,
            START_TIME + timedelta(minutes=minute),
            "ילד",
            "קטן",
            prefix,
            chosen,
        )
        for request_id, (device_id, minute, prefix, chosen) in enumerate(requests)
    ]
    return write_tables(
        data_dir,
        ngram_lines=to_ngram_line_rows(counts_to_lines(BASE_COUNTS)),
        suggest_requests=rows + rows[:2],
    )


def test_device_history_outweighs_corpus_model_without_lookahead(spark, tmp_path):
    repeated_requests = [(1, minute, "", "ספר") for minute in (0, 1, 2, 3, 4, 4)]
    later_requests = [
        (1, 5, None, "no word"),
        (1, 6, "ח", None),
        (1, 6, "ת", None),
        (2, 6, "", None),
        (None, 6, "", "ספר"),
    ]

    actual = sorted(
        personalised_suggestions(
            spark,
            write_tables_with_requests(tmp_path, repeated_requests + later_requests),
        ).collect()
    )

    best_p = BASE_MODEL["ילד קטן טוב"]
    second_best_p = BASE_MODEL["ילד קטן חדש"]
    expected = [
        ("טוב", 10 * best_p / (10 + history_count))
        for history_count in (0, 1, 2, 3, 4, 4)
    ]
    expected += [
        ("ספר", 6 / 16),
        ("חדש", 10 * second_best_p / 16),
        (None, None),
        ("טוב", best_p),
        ("טוב", best_p),
    ]
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]


def test_skewed_device_requests_are_balanced_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    words = ["חדש"] * 30 + [
        "טוב",
        None,
        *("".join(rng.choices("חטס", k=4)) for _ in range(40)),
    ]
    requests = [
        (
            request_id % 3 and 1 or request_id,
            rng.randrange(600),
            rng.choice(["", "", "ח", "טס"]),
            rng.choice(words),
        )
        for request_id in range(1800)
    ]
    data_dir = write_tables_with_requests(tmp_path / "tables", requests)

    with shuffle_loads(spark, tmp_path) as task_loads:
        actual = personalised_suggestions(spark, data_dir).collect()

    assert_same_rows(actual, texts.personalised_suggestions(Corpus(data_dir)))
    assert max_task_share(task_loads, least_rows=1000) < 2 / 8 and max(
        map(sum, task_loads.values())
    ) < 5 * len(requests)
