"""Tests for model release, count repair and keystroke savings, using synthetic corpora with hand-computed results."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from gramloom.jobs import releasing
from gramloom.jobs.repairing import validate_counts
from gramloom.operators.counts import NgramCounts
from gramloom.operators.repair import repair_counts
from gramloom.plans import corpus, evaluation, models
from gramloom.plans.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    START_TIME,
    to_ngram_line_rows,
    counts_to_lines,
    write_tables,
)
from tests.small_corpora import BASE_COUNTS, BASE_MODEL


def write_update_tables(tmp_path, chosen):
    """Write the input tables for a model update.

    Nine new books change the top prediction after "ילד קטן" from "טוב" to "חדש". A single request is logged twice.
    """
    return write_tables(
        tmp_path / "tables",
        ngram_lines=to_ngram_line_rows(counts_to_lines(BASE_COUNTS)),
        passages=[(page, page // 2, 2000, "ילד קטן חדש") for page in range(18)],
        suggest_requests=[(1, 1, START_TIME, START_TIME, "ילד", "קטן", "", chosen)] * 2,
    )


def published(spark, output):
    return {
        " ".join(row[:3]): row.p
        for row in releasing.get_release_table(spark, output).read().collect()
    }


def read_report(output_dir):
    return json.loads(Path(output_dir, "report.json").read_text())


def test_better_model_is_released_and_rerun_is_idempotent(spark, tmp_path):
    input_dir = write_update_tables(tmp_path, "חדש")
    output = f"{tmp_path}/out"

    first_run_rows = models.gated_model_release(spark, input_dir, output).collect()

    assert_same_rows(
        models.gated_model_release(spark, input_dir, output).collect(), first_run_rows
    )
    assert (
        published(spark, output)["ילד קטן חדש"]
        > published(spark, output)["ילד קטן טוב"]
    )
    assert read_report(output) == {
        "count": {"records_in": 15, "quarantined": 0, "records_out": 15},
        "old_model": {"records_in": 15, "records_out": 4},
        "new_books": {"records_in": 18, "records_out": 6},
        "new_model": {"records_in": 21, "records_out": 4},
        "replay": {"records_in": 2, "records_out": 1},
        "old_hits": 0,
        "new_hits": 1,
        "decision": "released",
    }


def test_worse_model_is_rejected(spark, tmp_path):
    models.gated_model_release(
        spark, write_update_tables(tmp_path, "טוב"), output := f"{tmp_path}/out"
    )

    assert published(spark, output) == pytest.approx(BASE_MODEL)
    assert [
        read_report(output)[name] for name in ("old_hits", "new_hits", "decision")
    ] == [1, 0, "rejected"]


def test_crash_before_release_decision_keeps_old_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        releasing, "best_continuations", Mock(side_effect=InterruptedError)
    )

    with pytest.raises(InterruptedError):
        models.gated_model_release(
            spark, write_update_tables(tmp_path, "חדש"), output := f"{tmp_path}/out"
        )

    assert published(spark, output) == pytest.approx(BASE_MODEL)
    assert read_report(output) == {"decision": "pending"}


def test_repaired_counts_are_consistent_and_repair_is_idempotent(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="the model loses [1-9]"):
        validate_counts(Dataset(spark, odd_dir).counts())

    rows = corpus.repaired_ngram_counts(spark, odd_dir, str(tmp_path)).collect()

    assert Path(tmp_path, "corpus_total").read_text() == str(
        sum(row.repaired for row in rows if row.n == 1)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/repaired_counts").selectExpr(
        "n", "w1", "w2", "w3", "repaired AS total"
    )
    assert (
        repair_counts(NgramCounts(stored_df))
        .filter("added OR repaired != total")
        .isEmpty()
    )


def test_word_is_suggested_after_long_shared_prefix_is_typed(spark, tmp_path):
    candidates = ["א" * 30 + letter * 5 for letter in "בגדה"]
    counts = {"קטן": 50, "ילד קטן": 20}
    for total, word in zip((4, 3, 2, 1), candidates, strict=True):
        counts |= {f"קטן {word}": total, f"ילד קטן {word}": total}
    passages = [
        (passage_id, 1, 2000, f"ילד קטן {word} !")
        for passage_id, word in enumerate(candidates[2:])
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        ngram_lines=to_ngram_line_rows(counts_to_lines(counts)),
        passages=passages,
    )

    savings_df = evaluation.keystroke_savings(spark, input_dir, str(tmp_path))

    assert_same_rows(savings_df.collect(), [(0, 3, 41, 6 + 1), (1, 3, 41, 6 + 31 + 1)])
    assert read_report(tmp_path) == {
        "letters": 82,
        "keystrokes": 45,
        "share_saved": pytest.approx(37 / 82),
    }
