"""Tests for parsing and validating individual raw lines."""

import pytest

from gramloom.functions.hebrew import HEBREW_STOP_WORDS
from gramloom.operators import words as words_module
from gramloom.operators.records import (
    LineFormat,
    has_fatal_count,
    validate_records,
    parse_lines,
)
from gramloom.operators.words import WordFilter
from gramloom.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    models,
    models_sql,
    streams,
    streams_sql,
)
from gramloom.sources.tables import create_literal_df
from tests.comparing import assert_matches_sql
from tests.odd_tables import BYTE_ORDER_MARK, QAMATS

# Synthetic lines mapped to their expected (verdict, count, year, whether the line fails a strict run).
LINE_CASES = {
    "ילד\t1990\t5\t4\t3": ("accepted", 3, 1990, False),
    "ילד\t1990\t7\t\t": ("accepted", 7, 1990, False),
    " ילד קטן \t1990\t 2 ": ("accepted", 2, 1990, False),
    "ילד\t19??\t+004\r": ("accepted", 4, None, False),
    "ילד\t1990": ("accepted", 1990, None, False),
    "ילד\t1990\t2147483647": ("accepted", 2147483647, 1990, False),
    "ילד  קטן\t1990\t2": ("bad_word", 2, 1990, False),
    "ילד x\t1990\t2": ("bad_word", 2, 1990, False),
    f"ש{QAMATS}לום\t1990\t1": ("bad_word", 1, 1990, False),
    f"{BYTE_ORDER_MARK}ילד\t1990\t1": ("bad_word", 1, 1990, False),
    "ילד,\t1990\t1": ("bad_word", 1, 1990, False),
    "ילד של x\t1990\t2": ("stop_word", 2, 1990, False),
    "ילד קטן טוב ספר\t1990\tbad": ("too_long", None, 1990, False),
    "של\t1990\tbad": ("bad_count", None, 1990, True),
    "ילד\t1990\t1.5": ("bad_count", None, 1990, True),
    "ילד\t1990\t2147483648": ("bad_count", None, 1990, True),
    "ילד\t1990\t-4": ("bad_count", None, 1990, False),
    "ילד\t1990\t7\t ": ("bad_count", None, 1990, True),
    "ילד": ("bad_count", None, None, True),
    "": ("bad_count", None, None, True),
    None: ("null_line", None, None, None),
}


def make_lines_df(spark, lines):
    return create_literal_df(spark, [(line,) for line in lines], "line STRING")


def test_validation_assigns_expected_verdict_to_each_line(spark):
    validated_df = validate_records(
        parse_lines(make_lines_df(spark, LINE_CASES)), WordFilter()
    )

    rows = validated_df.select(
        "line", "verdict", "ngram_count", "pub_year", has_fatal_count()
    ).collect()

    assert {row.line: row[1:] for row in rows} == LINE_CASES


@pytest.mark.parametrize(
    ("line_format", "counts"),
    [
        (LineFormat(3), [5, 6, None]),
        (LineFormat(3, field_count=5), [5, None, None]),
        (LineFormat(-2), [4, 1990, None]),
        (LineFormat(field_count=3), [None, 6, None]),
    ],
)
def test_count_field_is_configurable(spark, line_format, counts):
    lines_df = make_lines_df(
        spark, ["ילד\t1990\t5\t4\tbad\t\t", "ילד\t1990\t6", "ילד\t7"]
    )

    assert [
        row.ngram_count for row in parse_lines(lines_df, line_format).collect()
    ] == counts


def test_line_format_rejects_field_index_zero():
    with pytest.raises(ValueError, match="numbered from 1"):
        LineFormat(0)


def test_word_filter_supports_custom_pattern_and_stop_list(spark):
    records_df = parse_lines(
        make_lines_df(spark, ["cat 42\t1", "it's\t1", "cat42\t1", "ילד\t1"])
    )

    validated_df = validate_records(records_df, WordFilter(["it's"], "[a-z']+|[0-9]+"))

    assert [row.verdict for row in validated_df.collect()] == [
        "accepted",
        "stop_word",
        "bad_word",
        "bad_word",
    ]


def test_default_stop_list_is_complete():
    assert len(set(HEBREW_STOP_WORDS)) == 150
    assert sum(word.isalpha() for word in HEBREW_STOP_WORDS) == 135


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (audits.line_rejection_report, audits_sql.LINE_REJECTION_REPORT),
        (audits.stop_word_impact, audits_sql.STOP_WORD_IMPACT),
        (evaluation.heldout_coverage, evaluation_sql.HELDOUT_COVERAGE),
        (models.trigram_model, models_sql.TRIGRAM_MODEL),
        (streams.stream_ngram_counts, streams_sql.FINAL_NGRAM_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stop_list_over_inline_limit_falls_back_to_join(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(words_module, "MAX_INLINE_STOP_WORDS", 2)

    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)
