"""Compare every exact query with its pure-Python reference implementation."""

import inspect
from functools import cache

import pytest

from gramloom.operators.groups import HOT_GROUP_ROWS_KEY
from gramloom.plans.catalog import QUERIES
from tests.brute_force import Corpus
from tests.comparing import assert_same_rows, in_microseconds, to_normalized_rows
from tests.definitions import counts, lines, models, texts
from tests.test_sql_statements import STATEMENTS

DEFINITIONS = {
    name: func
    for module in (lines, counts, models, texts)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

load_corpus = cache(Corpus)


def test_every_sql_checked_query_has_python_reference():
    assert (
        {query.__name__ for query in STATEMENTS} <= DEFINITIONS.keys() <= QUERIES.keys()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_python_reference(result_of, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        tuple(map(in_microseconds, row))
        for row in DEFINITIONS[name](load_corpus(data_dir))
    ]

    assert expected
    assert_same_rows(to_normalized_rows(result_of(QUERIES[name], data_dir)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "backoff_model_export",
        "backoff_suggestions",
        "count_order_violations",
        "count_stage",
        "decade_collocations",
        "decade_cross_validation",
        "encoded_ngram_counts",
        "heldout_perplexity",
        "keystroke_savings",
        "kneser_ney_model",
        "passage_scores",
        "personalised_suggestions",
        "similar_word_pairs",
        "similar_words",
        "sparse_model_loss",
        "spelling_corrections",
        "suggestion_accuracy",
        "top_continuations",
        "trigram_model_drop_missing",
        "word_pair_report",
    ],
)
def test_hot_key_splitting_preserves_results(spark, configure, odd_dir, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_GROUP_ROWS_KEY, 5)

    assert_same_rows(
        QUERIES[name](spark, odd_dir).collect(), DEFINITIONS[name](load_corpus(odd_dir))
    )
