"""Tests for the interpolated model against small, hand-computed examples."""

import random

import pytest

from gramloom import NgramCounts, WordFilter, count_ngrams, parse_lines, ranked_model
from gramloom.operators.model import (
    deduplicate_ties,
    deduplicate_by_suffix,
    probabilities,
)
from gramloom.plans import history
from gramloom.sources.tables import create_literal_df
from tests.odd_tables import (
    START_TIME,
    to_ngram_line_rows,
    counts_to_lines,
    write_tables,
)
from tests.small_corpora import BASE_COUNTS, BASE_MODEL, TIED_COUNTS


def build_ngram_counts(spark, counts):
    lines_df = create_literal_df(
        spark, [(line,) for line in counts_to_lines(counts)], "line STRING"
    )
    return NgramCounts.store(count_ngrams(parse_lines(lines_df), WordFilter()))


def collect_rounded_probabilities(model_df):
    return {
        f"{row.w1} {row.w2} {row.w3}": round(row.p, 9) for row in model_df.collect()
    }


def without(mapping, excluded_key):
    return {key: value for key, value in mapping.items() if key != excluded_key}


def test_probabilities_for_complete_corpus(spark):
    assert (
        collect_rounded_probabilities(
            probabilities(build_ngram_counts(spark, BASE_COUNTS))
        )
        == BASE_MODEL
    )


def test_deduplicate_by_suffix_keeps_smallest_first_word(spark):
    assert collect_rounded_probabilities(
        deduplicate_by_suffix(probabilities(build_ngram_counts(spark, BASE_COUNTS)))
    ) == without(BASE_MODEL, "ספר טוב חדש")


def test_ties_are_ranked_by_word_or_deduplicated(spark):
    counts = build_ngram_counts(spark, TIED_COUNTS)

    assert {row.w3: row.rank for row in ranked_model(counts).collect()} == {
        "חדש": 1,
        "טוב": 2,
    }
    assert collect_rounded_probabilities(deduplicate_ties(probabilities(counts))) == {
        "ילד קטן חדש": 0.222446963
    }


def test_probabilities_are_not_capped_for_inconsistent_counts(spark):
    counts = {
        "ילד": 7,
        "קטן": 3,
        "טוב": 30,
        "ילד קטן": 3,
        "קטן טוב": 9,
        "ילד קטן טוב": 9,
    }

    assert collect_rounded_probabilities(
        probabilities(build_ngram_counts(spark, counts))
    ) == {"ילד קטן טוב": 2.878458783}


@pytest.mark.parametrize(
    ("removed", "changes"),
    [
        (
            "קטן",
            {
                "ילד קטן טוב": 0,
                "ילד קטן חדש": 0,
                "ילד טוב חדש": 0.250231785,
                "ספר טוב חדש": 0.669356590,
            },
        ),
        ("ילד קטן", {"ילד קטן טוב": 0, "ילד קטן חדש": 0}),
        ("קטן חדש", {"ילד קטן חדש": None}),
        (
            "טוב",
            {
                "ילד טוב חדש": 0,
                "ספר טוב חדש": 0,
                "ילד קטן טוב": 0.411495315,
                "ילד קטן חדש": 0.208612329,
            },
        ),
    ],
    ids=["middle word", "context", "suffix", "last word"],
)
def test_missing_counts_give_zero_probability_or_drop_row(spark, removed, changes):
    counts = build_ngram_counts(spark, without(BASE_COUNTS, removed))
    expected = BASE_MODEL | changes

    assert collect_rounded_probabilities(probabilities(counts)) == {
        trigram: p for trigram, p in expected.items() if p is not None
    }
    assert collect_rounded_probabilities(probabilities(counts, drop_missing=True)) == {
        trigram: p for trigram, p in expected.items() if p
    }


@pytest.mark.parametrize(
    ("new_count", "best_word"), [(-1, None), (None, None), (0, "חדש")]
)
def test_negative_or_null_revision_deletes_trigram_but_zero_keeps_it(
    spark, tmp_path, new_count, best_word
):
    revision = (1, START_TIME, START_TIME, "ספר טוב חדש", 1990, new_count)
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(counts_to_lines(BASE_COUNTS)),
        ngram_revisions=[revision],
    )

    changes = history.best_continuation_changes(spark, data_dir).collect()

    assert changes == ([] if best_word == "חדש" else [("ספר", "טוב", "חדש", best_word)])
