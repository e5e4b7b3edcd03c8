"""Tests for batch job outputs, invalid input handling, reruns and resumed runs."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from gramloom.jobs import publishing, stages
from gramloom.jobs.counting import BadCountError, RawCorpus
from gramloom.jobs.importing import import_lines
from gramloom.jobs.progress import read_progress
from gramloom.jobs.revising import YearlyCountStore
from gramloom.operators.words import MAX_INLINE_STOP_WORDS, WordFilter
from gramloom.plans import audits, history_sql, models, stages_sql
from gramloom.plans import corpus as corpus_plans
from gramloom.plans import stages as stage_plans
from gramloom.plans.dataset import Dataset
from gramloom.sources.tables import create_literal_df, table_path
from tests.brute_force import Corpus
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_part_files,
)
from tests.odd_tables import to_ngram_line_rows, counts_to_lines, write_tables
from tests.small_corpora import BASE_COUNTS, BASE_MODEL, TIED_COUNTS


def write_text_corpus(path, lines, **options):
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return RawCorpus([str(path)], "text", **options)


def read_model(model_dir):
    return [
        (trigram, float(p))
        for trigram, p in (
            line.split("\t") for line in read_part_files(model_dir).splitlines()
        )
    ]


def read_report(output_dir):
    return json.loads(Path(output_dir, "report.json").read_text())


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_published_text_is_in_rank_order_with_exact_probabilities(
    spark, configure, odd_dir, output
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked = (
        models.ranked_continuations(spark, odd_dir)
        .orderBy("w1", "w2", "rank")
        .collect()
    )

    models.trigram_model(spark, odd_dir, output)

    assert len(list(Path(output, "model").glob("part-*"))) > 1
    assert read_model(f"{output}/model") == [
        (" ".join(row[:3]), row.p) for row in ranked
    ]
    assert Path(output, "corpus_total").read_text() == str(Corpus(odd_dir).total)
    assert spark.read.parquet(f"{output}/counts").count() == len(Corpus(odd_dir).counts)


def test_complete_staged_run_matches_single_job_output(spark, odd_dir, tmp_path):
    corpus = RawCorpus([table_path(odd_dir, "ngram_lines")], "parquet")

    staged_paths = stages.run_all_stages(
        spark, corpus, f"{tmp_path}/staged", complete=True
    )

    assert read_part_files(staged_paths.ordered) == read_part_files(
        publishing.publish_model(spark, corpus, f"{tmp_path}/direct").model
    )


def test_rerun_overwrites_previous_output(spark, tmp_path, output):
    stages.run_all_stages(
        spark,
        write_text_corpus(
            tmp_path / "first", [*counts_to_lines(BASE_COUNTS), "ילד\t1990\tbad"]
        ),
        output,
    )
    assert [
        row.line for row in spark.read.parquet(f"{output}/quarantine").collect()
    ] == ["ילד\t1990\tbad"]

    output_paths = stages.run_all_stages(
        spark,
        write_text_corpus(tmp_path / "second", counts_to_lines(TIED_COUNTS)),
        output,
    )

    assert read_model(output_paths.ordered) == [
        ("ילד קטן חדש", pytest.approx(0.222446963))
    ]
    assert Path(output_paths.corpus_total).read_text() == "40"
    assert spark.read.parquet(output_paths.quarantine).isEmpty()


def test_strict_run_fails_in_first_stage_on_bad_count(spark, tmp_path, output):
    corpus = write_text_corpus(
        tmp_path / "lines",
        [*counts_to_lines(BASE_COUNTS), "של\t1990\tbad"],
        strict=True,
    )

    with pytest.raises(BadCountError, match="bad"):
        stages.run_all_stages(spark, corpus, output)

    assert [path.name for path in Path(output).iterdir() if path.is_dir()] == [
        "quarantine"
    ]
    assert read_progress(spark, output)["finished"] == {}


@pytest.mark.parametrize(
    "query", [stage_plans.count_stage, stage_plans.sparse_trigram_model]
)
def test_strict_run_fails_on_negative_count(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(
            [*counts_to_lines(BASE_COUNTS), "ילד\t1990\t-4"]
        ),
    )

    with pytest.raises(BadCountError, match="t-4"):
        query(spark, data_dir, strict=True)


def test_count_check_reports_negative_counts_without_failing(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows([*counts_to_lines(BASE_COUNTS), "ילד\t1990\t-4"])
        * 2,
    )

    assert audits.strict_count_check(spark, data_dir, output).isEmpty()

    assert Path(output, "verdict").read_text() == "pass"
    assert read_report(output) == {"fatal_lines": 0, "negative_counts": 2}


def test_strict_run_tolerates_overlong_ngrams(spark, tmp_path, output):
    corpus = write_text_corpus(
        tmp_path / "lines",
        [*counts_to_lines(BASE_COUNTS), "א ב ג ד\t1990\tbad"],
        strict=True,
    )

    output_paths = publishing.publish_model(spark, corpus, output)

    assert dict(read_model(output_paths.model)) == pytest.approx(BASE_MODEL)


def test_resume_skips_completed_stages_unless_arguments_changed(
    spark, tmp_path, output, monkeypatch
):
    corpus = write_text_corpus(tmp_path / "lines", counts_to_lines(BASE_COUNTS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "store_model", Mock(side_effect=InterruptedError))
        publishing.publish_model(spark, corpus, output)
    monkeypatch.setattr(
        publishing,
        "store_counts",
        store_counts_spy := Mock(wraps=publishing.store_counts),
    )

    output_paths = publishing.publish_model(spark, corpus, output, resume=True)

    assert dict(read_model(output_paths.model)) == pytest.approx(BASE_MODEL)
    store_counts_spy.assert_not_called()
    publishing.publish_model(spark, replace(corpus, strict=True), output, resume=True)
    store_counts_spy.assert_called_once()


@pytest.mark.parametrize("listed", [100, MAX_INLINE_STOP_WORDS + 100])
def test_resume_after_stop_list_change_matches_fresh_run(
    spark, tmp_path, output, listed
):
    corpus = write_text_corpus(tmp_path / "lines", counts_to_lines(BASE_COUNTS))

    for last_word in ("absent", "ספר"):
        stop_words_df = create_literal_df(
            spark,
            [(word,) for word in (*map(str, range(listed)), last_word)],
            "word STRING",
        )
        output_paths = publishing.publish_model(
            spark,
            replace(corpus, words=WordFilter.from_table(stop_words_df)),
            output,
            True,
        )

    assert Path(output_paths.corpus_total).read_text() == "26"
    assert dict(read_model(output_paths.model)).keys() == BASE_MODEL.keys() - {
        "ספר טוב חדש"
    }


def test_resume_after_input_file_change_matches_fresh_run(spark, tmp_path, output):
    for unigram_count in (4, 9):
        corpus = write_text_corpus(
            tmp_path / "lines", counts_to_lines(BASE_COUNTS | {"ספר": unigram_count})
        )
        output_paths = stages.run_all_stages(spark, corpus, output, resume=True)

    assert Path(output_paths.corpus_total).read_text() == "35"


def test_run_reports_record_counts_per_stage(spark, tmp_path, output):
    corpus = write_text_corpus(
        tmp_path / "lines",
        [
            *counts_to_lines(TIED_COUNTS),
            "ילד\t1990\tbad",
            "של\t1990\t1",
            "ספר\t1991\t0",
        ],
    )

    stages.run_all_stages(spark, corpus, output)
    stages.run_all_stages(spark, corpus, output, resume=True)
    assert read_report(output) == {
        "count": {"records_in": 13, "quarantined": 1, "records_out": 5},
        "probability": {"records_in": 5, "records_out": 2},
        "order": {"records_in": 2, "records_out": 1},
    }

    publishing.publish_model(spark, corpus, output, resume=True)
    assert read_report(output) == {
        "counts": {"records_in": 13, "quarantined": 1, "records_out": 10},
        "model": {"records_in": 10, "records_out": 2},
    }


def test_probability_stage_requires_corpus_total_file(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        stages.run_probability_stage(spark, str(tmp_path), f"{tmp_path}/absent", output)


def test_probability_stage_reports_malformed_lines(spark, odd_dir, output, caplog):
    stage_plans.probability_stage(spark, odd_dir, output)

    malformed = {
        row.line for row in spark.read.parquet(f"{output}/malformed").collect()
    }
    assert {"", "a b", "c b\t5 x", "c b\t99 9\ta\tb"} <= malformed
    assert not {"c b\t10 1\tnote", "q r s\t1 1 1"} & malformed
    assert f"{len(malformed)} different count lines are malformed" in caplog.text


def test_order_stage_sorts_by_position_and_preserves_token_formatting(
    spark, configure, small_dir, output
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = run_sql(
        f"{stages_sql.ORDER_STAGE} ORDER BY position", small_dir
    ).to_pylist()
    input_tokens = {
        token
        for row in Corpus(small_dir).table("probability_lines")
        for token in (row["line"] or "").split()
    }

    stage_plans.order_stage(spark, small_dir, output)

    assert read_model(f"{output}/ordered") == [
        ("{w1} {w2} {w3}".format(**row), row["p"]) for row in expected
    ]
    assert set(read_part_files(f"{output}/ordered").split()) <= input_tokens


def test_import_accepts_or_quarantines_every_line(spark, odd_dir, output):
    dataset = Dataset(spark, odd_dir)
    lines_df = dataset.table("ngram_lines")

    imported = import_lines(lines_df, dataset.words, output)

    stored_keys = [
        row[:2]
        for row in (*imported.accepted.collect(), *imported.quarantined.collect())
    ]
    assert_same_rows(stored_keys, lines_df.select("source_file", "record_no").collect())
    reasons = {row.reason for row in imported.quarantined.collect()}
    assert reasons == {"null_line", "too_long", "bad_count", "stop_word", "bad_word"}
    assert sorted(
        path.name for path in Path(output, "records/status=accepted").iterdir()
    ) == ["n=1", "n=2", "n=3"]


def test_decade_rebuild_preserves_other_partitions(spark, odd_dir, output):
    dataset = Dataset(spark, odd_dir)
    original_rows = publishing.publish_decade_models(
        dataset.records(), dataset.words, output
    ).collect()

    def read_decade_models():
        return (
            spark.read.parquet(f"{output}/decade_models")
            .select("decade", "w1", "w2", "w3", "p", "rank")
            .collect()
        )

    publishing.rebuild_decade_model(dataset.records(1), dataset.words, output, 1950)
    assert_same_rows(
        read_decade_models(), [row for row in original_rows if row.decade != 1950]
    )

    rebuilt_df = models.decade_trigram_models(spark, odd_dir, output, decade=1950)
    assert_same_rows(
        rebuilt_df.collect(), [row for row in original_rows if row.decade == 1950]
    )
    assert_same_rows(read_decade_models(), original_rows)


def test_records_from_passages_are_written_as_raw_lines(spark, odd_dir, output):
    records = corpus_plans.passage_ngram_records(spark, odd_dir, output).collect()

    for n in (1, 2, 3):
        expected = [
            "\t".join(map(str, row)) for row in records if row.ngram.count(" ") == n - 1
        ]
        assert sorted(read_part_files(f"{output}/{n}gram").splitlines()) == sorted(
            expected
        )


def test_pruning_reports_trigram_counts_before_and_after(spark, odd_dir, output):
    pruned_df = models.pruned_trigram_model(spark, odd_dir, output)

    original_count = sum(map(len, Corpus(odd_dir).model.values()))
    assert read_report(output) == {
        "trigrams_before": original_count,
        "trigrams_after": pruned_df.count(),
    }


def test_revision_merge_is_idempotent_and_order_independent(spark, odd_dir, output):
    dataset = Dataset(spark, odd_dir)
    revisions_df = dataset.table("ngram_revisions")
    store = YearlyCountStore(spark, output, dataset.words)
    store.table = replace(store.table, max_layers=2)
    store.load(dataset.summed(by=["pub_year"]))

    for batch_filter in (
        "revision_id >= 100",
        "revision_id >= 100",
        "revision_id < 100",
        "revision_id < 100",
    ):
        store.merge(revisions_df.filter(batch_filter))

    assert_matches_sql(store.read(), history_sql.YEARLY_COUNTS_MERGE, odd_dir)
    quarantined = store.quarantine.read().collect()
    assert {row.reason for row in quarantined} == {"no_year", "bad_ngram"}
    assert len(quarantined) == len({row.revision_id for row in quarantined})
