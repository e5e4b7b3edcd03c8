import itertools
import math
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from gramloom.llm import quality_classifier
from gramloom.llm.chain_crf import Chains, fit_chain_crf, forward_backward, marginals
from gramloom.llm.expressions import in_fold
from gramloom.llm.line_features import iter_lines
from gramloom.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from gramloom.llm.queries import quality_scores, read_corpus_table
from gramloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.samples import junk, make_numbered_documents, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on junk and prose, with a heading inserted after the first line of every third document."""
    texts = [*map(junk, range(60)), *map(prose, range(140))]
    texts[::3] = [
        text.replace("\n", f"\n{prose(text, 2).rstrip('.')}\n", 1)
        for text in texts[::3]
    ]
    docs = make_numbered_documents(spark, texts)
    return fit_quality_model(
        docs,
        create_literal_df(
            spark, [(doc_id, int(doc_id >= 60)) for doc_id in range(200)], LABELS_SCHEMA
        ),
    )


def reference_features(line):
    """Compute a line's features. Supports only ASCII letters, digits, spaces and the characters ``.!,#|``."""
    words, patterns = line.split(), (
        "[a-z]",
        "[A-Z]",
        "[0-9]",
        " ",
        "[.!]",
        ",",
        "[#|]",
        r"(?=(.)\1)",
    )
    char_ratios = [len(re.findall(pattern, line)) / len(line) for pattern in patterns]
    n_unique = len(set(words))
    boundary_flags = [line[0].isupper(), line[-1] in ".!"]
    n_repeats = sum(a == b for a, b in itertools.pairwise(words))
    diversity = [
        n_unique / len(words),
        math.log(1 + n_unique) / math.log(1 + len(words)),
        n_repeats / len(words),
    ]
    return np.array(
        [
            math.log(len(line)),
            math.log(len(line) / len(words)),
            *char_ratios,
            *boundary_flags,
            *diversity,
        ]
    )


def reference_score(model, text):
    """Compute the expected fraction of characters in good lines by enumerating all label sequences."""
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    features = [
        np.clip((reference_features(line) - model.mean) / model.deviation, -4, 4)
        for line in lines
    ]
    features = [*features, np.zeros(15)]
    weights = []
    good_fractions = []
    for labels in itertools.product([0, 1], repeat=len(lines)):
        log_weight = 0.0
        for i, label in enumerate(labels):
            current = features[i]
            previous = features[i - 1]
            following = features[i + 1]
            log_weight += (
                label
                * model.field.node_weights
                @ [1, *current, *abs(current), *previous, *following]
            )
            log_weight += (
                (i > 0 and label == labels[i - 1])
                * model.field.edge_weights
                @ [1, *abs(current - previous)]
            )
        weights.append(math.exp(log_weight))
        good_fractions.append(np.average(labels, weights=list(map(len, lines))))
    return np.average(good_fractions, weights=weights)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    positions = np.array([0, 1, 2, 3, 4, 0, 0, 1, 2])
    node_scores = rng.normal(0, 2, 9)
    edge_scores = rng.normal(0, 2, 9) * (positions > 0)
    label_sequences = np.array(list(itertools.product([0, 1], repeat=9)))
    same_as_previous = label_sequences == np.roll(label_sequences, 1, axis=1)
    weights = np.exp(label_sequences @ node_scores + same_as_previous @ edge_scores)

    positive_probs, agreement_probs, log_partition = forward_backward(
        node_scores, edge_scores, positions
    )

    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert positive_probs == pytest.approx(weights @ label_sequences / weights.sum())
    assert marginals(node_scores, edge_scores) == pytest.approx(positive_probs)
    assert agreement_probs[positions > 0] == pytest.approx(
        (weights @ same_as_previous / weights.sum())[positions > 0]
    )


def test_crf_fit_recovers_true_weights():
    rng, size = np.random.default_rng(0), 20_000
    labels = np.cumsum(rng.random(size) < 1 / (1 + np.exp(2))) % 2
    observations = labels - 0.5 + rng.normal(size=size)
    chains = Chains(observations[:, None], np.ones((size, 1)), np.arange(size) % 20)

    crf = fit_chain_crf(chains, labels, penalty=1e-6, iterations=50)

    assert [*crf.node_weights, *crf.edge_weights] == pytest.approx([1, 2], abs=0.1)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good = prose("unseen").split("\n")
    bad = junk(1000).split("\n")

    row = score_quality(
        make_numbered_documents(spark, ["\n\n".join(good + bad)]), model
    ).first()

    assert np.round(row.line_scores).tolist() == [1, 1, 1, 0, 0, 0]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line) for line in good + bad])
    )


def test_scores_match_brute_force_reference(spark, model):
    rng = np.random.default_rng(0)
    lines = ["", " \t", " Erly shouck\r", "12, 13"]
    lines += [
        make_text(seed).split("\n")[0]
        for seed in range(4)
        for make_text in (prose, junk)
    ]
    texts = ["\n".join(["A", *rng.choice(lines, i % 7)]) for i in range(30)]

    scores = sorted(
        score_quality(make_numbered_documents(spark, texts), model).collect()
    )

    assert [row.score for row in scores] == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


@pytest.mark.parametrize("block_bytes", [1, 2000])
def test_line_scores_are_independent_of_block_size(model, monkeypatch, block_bytes):
    documents = [
        [],
        *((prose(i) + "\n" + junk(i)).split("\n")[i:] for i in range(7)),
        ["x"],
    ]
    expected = model.line_scores(documents)
    monkeypatch.setattr(quality_classifier, "_LINE_BYTES_AT_ONCE", block_bytes)

    actual = model.line_scores(documents)

    assert list(map(len, actual)) == list(map(len, documents))
    assert np.concatenate(actual) == pytest.approx(np.concatenate(expected), rel=1e-12)


def test_peak_memory_per_line_is_bounded(model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_LINE_BYTES_AT_ONCE", 2**17)
    text = "ab\n" * 100_000

    tracemalloc.start()
    (scores,) = model.line_scores([iter_lines(text)])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert len(scores) == 100_000 and peak_bytes < 100 * len(scores)


def test_line_score_depends_on_adjacent_lines(model):
    good = prose("unseen").split("\n")
    bad = junk(1000).split("\n")
    heading = "Erly shouck"

    prose_scores, junk_scores = model.line_scores(
        [[good[0], heading, good[1]], [bad[0], heading, bad[1]]]
    )

    assert prose_scores[1] > 0.5 > junk_scores[1]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality", (labels_df.quality + in_fold("doc_id", 5, 0).cast("int")) % 2
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, medium_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scores = quality_scores(spark, medium_dir).collect()

    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)).collect(), scores)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, odd_docs, model):
    invalid_labels_df = create_literal_df(
        spark,
        [(1, 0), (1, 1), (None, 1), (2, None), (2, 7), (3, 1), (99, 1)],
        LABELS_SCHEMA,
    )

    untrained_model = fit_quality_model(odd_docs, invalid_labels_df)

    assert {
        round(row.score, 9)
        for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.0, 0.5}
    scores = [
        (row.doc_id, row.score > 0.5)
        for row in score_quality(odd_docs, model).collect()
    ]
    assert_same_rows(
        scores,
        [(row[0], bool((row[1] or "").strip())) for row in make_edge_case_rows()],
    )


def test_handles_single_class_single_segment_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_literal_df(spark, [(1, 1), (1, 1), (2, 1)], LABELS_SCHEMA)

    positive_only_model = fit_quality_model(
        odd_docs, labels_df, TrainingConfig(max_documents=1, max_stretches=1)
    )

    assert min(positive_only_model.line_scores([prose(1).split("\n")])[0]) > 0.5
    assert score_quality(no_docs, fit_quality_model(no_docs, labels_df)).collect() == []
