"""Tests for per-task load and shuffle volume when counting n-grams in raw text. All texts are synthetic."""

import random

import pytest

from gramloom.jobs import releasing
from gramloom.operators.words import WordFilter
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import SCHEMAS, create_literal_df
from tests.brute_force import group_by_key, ngrams
from tests.task_loads import shuffle_loads, read_task_metrics


@pytest.fixture(scope="module")
def passages(spark):
    """Return a single-file table with one large book, passages with a null book ID, and many two-passage books."""
    rng = random.Random(0)
    book_ids = [-1] * 60 + [None] * 40 + [i // 2 for i in range(900)]
    texts = (
        " ".join("".join(rng.choices("ijklmnopqr", k=3)) for _ in range(20))
        for _ in book_ids
    )
    rows = [
        (i, book_id, 1990 + i % 3 // 2, text)
        for i, (book_id, text) in enumerate(zip(book_ids, texts, strict=True))
    ]
    return materialize(create_literal_df(spark, rows, SCHEMAS["passages"]).coalesce(1))


@pytest.fixture(scope="module")
def occurrences(passages):
    return [
        (" ".join(words), row)
        for row in passages.collect()
        for words in ngrams(row.text.split(), 1, 2, 3)
    ]


def assert_small_shuffle_writes(log_dir, occurrences):
    assert (
        0
        < max(
            read_task_metrics(
                log_dir, "Shuffle Write Metrics", "Shuffle Records Written"
            )
        )
        < len(occurrences) / 30
    )


def test_count_by_book_shuffles_ngrams_of_small_books_once(
    spark, passages, occurrences, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    with shuffle_loads(spark, tmp_path) as loads:
        actual = releasing._count_ngrams_by_book(
            passages.repartition(2), WordFilter((), "[a-z]+")
        ).collect()

    expected = {
        ngram: len({row.book_id for row in rows} - {None})
        for ngram, rows in group_by_key(occurrences).items()
    }
    assert {" ".join(row[1 : row.n + 1]): row.total for row in actual} == expected
    assert sum(map(sum, loads.values())) < 1.2 * len(occurrences)
