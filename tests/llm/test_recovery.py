"""Test that results are unaffected when tasks fail midway and are retried, as happens on executor loss."""

from collections import Counter

import pytest
from pyspark import TaskContext

from gramloom.llm.archive_reader import find_archives, read_index, read_records
from gramloom.llm.archive_writer import write_archives
from gramloom.llm.exact_dedup import find_exact_duplicates
from gramloom.llm.language_id import fit_language_model, identify_languages
from gramloom.llm.near_dedup import find_near_copies
from gramloom.llm.packing import pack_pieces
from gramloom.llm.passage_dedup import remove_repeated_passages
from gramloom.llm.quality_classifier import fit_quality_model, score_quality
from gramloom.llm.queries import stored_token_ids, token_pieces
from gramloom.llm.whitening import fit_whitening, apply_whitening
from tests.llm.samples import documents, prose


@pytest.fixture
def docs(spark):
    """Return twelve texts across two languages, each with an exact duplicate and a near duplicate (one extra word)."""
    texts = [
        (prose(seed, 600, lang), lang)
        for seed in range(6)
        for lang in ("west", "north")
    ]
    variants = [
        (text + suffix, lang) for suffix in ("", "", " More.") for text, lang in texts
    ]
    return documents(
        spark, [(doc_id, *variant) for doc_id, variant in enumerate(variants)]
    )


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path_factory):
    """Return a function that enables fault injection and returns the marker directory.

    Once enabled, the first attempt of each ``mapInArrow`` task yields one batch, writes a marker file and fails.
    """
    df_class = type(spark.range(0))
    marker_dir = tmp_path_factory.mktemp("losses")
    original_map_in_arrow = df_class.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (marker_dir / str(TaskContext.get().taskAttemptId())).touch()
                    raise ConnectionError("this attempt is lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def enable_failures():
        monkeypatch.setattr(df_class, "mapInArrow", failing_map_in_arrow)
        return marker_dir

    return enable_failures


def whitened_sizes(docs):
    sizes_df = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id, length(text)) AS embedding"
    )
    return apply_whitening(sizes_df, fit_whitening(sizes_df)).selectExpr(
        "vec_id", "transform(whitened, value -> round(value, 9))"
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: find_exact_duplicates(docs, trie_bytes=10_000),
        find_near_copies,
        remove_repeated_passages,
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        lambda docs: score_quality(
            docs,
            fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
        ),
        lambda docs: pack_pieces(token_pieces(docs), 2048),
        whitened_sizes,
    ],
    ids=[
        "trie spills",
        "near copies",
        "repeated passages",
        "languages",
        "quality",
        "packing",
        "whitening",
    ],
)
def test_task_retries_do_not_change_results(docs, lose_first_attempts, operator):
    expected = sorted(operator(docs).collect())
    marker_dir = lose_first_attempts()

    assert sorted(operator(docs).collect()) == expected
    assert any(marker_dir.iterdir())


def test_manifest_excludes_archives_from_failed_attempts(
    spark, docs, lose_first_attempts, tmp_path
):
    pages_df = docs.selectExpr(
        "doc_id AS page_id",
        "concat('https://example.org/', doc_id) AS url",
        "text AS html",
    )
    lose_first_attempts()

    manifest_df = write_archives(pages_df, str(tmp_path))
    records = read_records(read_index(manifest_df)).collect()

    assert find_archives(spark, str(tmp_path)).count() > manifest_df.count()
    assert sorted(record.url for record in records) == sorted(
        page.url for page in pages_df.collect()
    )
    assert Counter(record.record_type for record in records) == {
        "response": 24,
        "revisit": 12,
    }


def test_token_index_excludes_files_from_failed_attempts(
    spark, docs, lose_first_attempts, tmp_path
):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted(
        stored_token_ids(spark, str(tmp_path), f"{tmp_path}/calm").collect()
    )
    lose_first_attempts()

    assert (
        sorted(stored_token_ids(spark, str(tmp_path), f"{tmp_path}/lossy").collect())
        == expected
    )
    assert len(list(tmp_path.glob("lossy/*.arrow"))) > len(
        list(tmp_path.glob("calm/*.arrow"))
    )
