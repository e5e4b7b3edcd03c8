"""Tests for the back-off model: ARPA export, normalisation and relative-entropy pruning."""

import math
import random
from itertools import product
from pathlib import Path

import pytest
from gramloom.plans import models
from tests.comparing import assert_same_rows, read_part_files
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the edge-case tables without their two huge counts, which would let rounding error mask pruning losses."""
    tables = generate_edge_case_tables()
    tables["ngram_lines"] = [
        row for row in tables["ngram_lines"] if "2147483647" not in (row[2] or "")
    ]
    return write_tables(tmp_path_factory.mktemp("backoff"), **tables)


class ArpaDecoder:
    """Reference decoder that looks up probabilities using standard ARPA back-off rules."""

    def __init__(self, rows):
        self.p = {tuple(row.ngram.split(" ")): row.p for row in rows}
        self.backoff = {tuple(row.ngram.split(" ")): row.backoff for row in rows}
        self.vocabulary = [words[0] for words in self.p if len(words) == 1]

    def probability(self, words):
        return (
            self.p[words]
            if words in self.p
            else self.backoff.get(words[:-1], 1) * self.probability(words[1:])
        )

    def assert_normalised(self):
        for history in (words for words in self.p if len(words) < 3):
            if any((*history, word) not in self.p for word in self.vocabulary):
                assert sum(
                    self.probability((*history, word)) for word in self.vocabulary
                ) == pytest.approx(1)


def test_arpa_export_matches_model(spark, folder, tmp_path):
    rows = models.backoff_model_export(spark, folder, str(tmp_path)).collect()

    header, *sections, footer = (
        block.splitlines() for block in read_part_files(tmp_path / "arpa").split("\n\n")
    )
    assert header == [
        "\\data\\",
        *(f"ngram {n}={len(lines) - 1}" for n, lines in enumerate(sections, start=1)),
    ]
    assert [lines[0] for lines in sections] == [
        "\\1-grams:",
        "\\2-grams:",
        "\\3-grams:",
    ]
    assert footer == ["\\end\\"]
    entries = [
        (n, line.split("\t"))
        for n, lines in enumerate(sections, start=1)
        for line in lines[1:]
    ]
    parsed = [
        (ngram, n, 10 ** float(log_p), 10 ** float(*log_backoff) if n < 3 else None)
        for n, (log_p, ngram, *log_backoff) in entries
    ]
    assert_same_rows(parsed, rows)
    ArpaDecoder(rows).assert_normalised()


@pytest.mark.parametrize("keep_share", [0.0, 0.3])
def test_pruned_model_meets_size_budget_and_remains_valid(spark, folder, keep_share):
    full = ArpaDecoder(models.backoff_model_export(spark, folder).collect())

    pruned = ArpaDecoder(
        models.entropy_pruned_backoff_model(
            spark, folder, keep_share=keep_share
        ).collect()
    )

    higher_order_ngrams = [words for words in pruned.p if len(words) > 1]
    assert sorted(pruned.vocabulary) == sorted(full.vocabulary)
    assert len(higher_order_ngrams) == int(
        keep_share * (len(full.p) - len(full.vocabulary))
    )
    assert pruned.p.items() <= full.p.items()
    assert all(
        words[1:] in pruned.p and words[:-1] in pruned.p
        for words in higher_order_ngrams
    )
    pruned.assert_normalised()
