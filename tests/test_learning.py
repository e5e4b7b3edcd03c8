"""Tests for fitted models: exact results for fully specified algorithms, held-out metrics otherwise."""

import json
import math
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from gramloom.plans import learning
from tests.brute_force import Corpus, tokens
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def corpus(medium_dir):
    return Corpus(medium_dir)


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def test_interpolation_weights_match_expectation_maximisation(spark, odd_dir):
    corpus = Corpus(odd_dir)
    ratios = np.minimum([corpus.ratios(*window) for window in corpus.windows()], 1)
    ratios = ratios[ratios.any(axis=1)]
    weights, expected = np.full(3, 1 / 3), []
    for iteration in range(1, 21):
        weights = (weights * ratios / (ratios @ weights)[:, None]).mean(axis=0)
        expected.append(
            (iteration, *weights.tolist(), math.exp(-np.log(ratios @ weights).mean()))
        )

    assert_same_rows(
        learning.fitted_interpolation_weights(spark, odd_dir).collect(), expected
    )


def test_word_vectors_predict_held_out_word_order(spark, corpus, tmp_path):
    vectors = {
        row.word: row
        for row in learning.word_vectors(spark, corpus.folder, str(tmp_path)).collect()
    }

    def score(a, b):
        return np.dot(vectors[a].as_first, vectors[b].as_second)

    pairs = (
        pair
        for passage in corpus.table("passages")
        for pair in pairwise(tokens(passage["text"]))
    )
    outcomes = [
        score(a, b) > score(b, a)
        for a, b in pairs
        if a != b and a in vectors and b in vectors
    ]
    assert vectors.keys() == {word for bigram in corpus.seen(2) for word in bigram}
    assert all(
        len(row.as_first) == len(row.as_second) == 32 for row in vectors.values()
    )
    assert np.mean(outcomes) >= 0.75
    assert read_report(tmp_path) == {
        "positions": len(outcomes),
        "share": pytest.approx(np.mean(outcomes), abs=0.01),
    }


def test_word_vectors_reconstruct_log_counts_when_dimension_exceeds_vocabulary_size(
    spark, odd_dir
):
    corpus = Corpus(odd_dir)

    vectors = learning.word_vectors(spark, odd_dir).collect()

    scores = (
        np.array([row.as_first for row in vectors])
        @ np.array([row.as_second for row in vectors]).T
    )
    counts = [[corpus.count(a.word, b.word) for b in vectors] for a in vectors]
    assert scores == pytest.approx(np.log1p(counts), abs=1e-6)


def mutual_information(bigrams, classes):
    joint = Counter()
    first_marginal = Counter()
    second_marginal = Counter()
    total = sum(bigrams.values())
    for (a, b), count in bigrams.items():
        joint[classes[a], classes[b]] += count / total
        first_marginal[classes[a]] += count / total
        second_marginal[classes[b]] += count / total
    return sum(
        p * math.log(p / (first_marginal[a] * second_marginal[b]))
        for (a, b), p in joint.items()
    )


def test_word_classes_have_higher_mutual_information_than_round_robin_baseline(
    spark, corpus, tmp_path
):
    bigrams = corpus.seen(2)

    classes = dict(learning.word_classes(spark, corpus.folder, str(tmp_path)).collect())

    mutual_info = mutual_information(bigrams, classes)
    assert classes.keys() == {word for bigram in bigrams for word in bigram}
    assert set(classes.values()) <= set(range(16))
    assert mutual_info >= 3 * mutual_information(
        bigrams, {word: index % 16 for index, word in enumerate(sorted(classes))}
    )
    assert read_report(tmp_path) == {"mutual_information": pytest.approx(mutual_info)}
    transitions = spark.read.parquet(f"{tmp_path}/class_transitions").collect()
    assert sum(row.total for row in transitions) == sum(bigrams.values())


def test_word_classes_cover_edge_case_vocabulary(spark, odd_dir):
    classes = dict(learning.word_classes(spark, odd_dir, k=4).collect())

    assert classes.keys() == {
        word for bigram in Corpus(odd_dir).seen(2) for word in bigram
    }
    assert set(classes.values()) <= set(range(4))


def test_passage_dating_beats_median_year_baseline(spark, corpus, tmp_path):
    years = {row["passage_id"]: row["pub_year"] for row in corpus.table("passages")}
    median_year = statistics.median(
        year for passage_id, year in years.items() if year and passage_id % 5
    )

    rows = learning.passage_dating(spark, corpus.folder, str(tmp_path)).collect()

    eval_pairs = [
        (row.predicted_year, years[row.passage_id])
        for row in rows
        if row.held_out and years[row.passage_id]
    ]
    mae = statistics.mean(abs(predicted - year) for predicted, year in eval_pairs)
    baseline_mae = statistics.mean(abs(median_year - year) for _, year in eval_pairs)
    assert sorted(row[:2] for row in rows) == sorted(
        (passage_id, passage_id % 5 == 0) for passage_id in years
    )
    assert mae <= 0.7 * baseline_mae
    assert read_report(tmp_path) == pytest.approx(
        {"passages": len(eval_pairs), "error": mae, "baseline_error": baseline_mae}
    )


def test_passage_dating_depends_only_on_text_and_does_not_leak_held_out_labels(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    texts = {passage_id: text for passage_id, _, _, text in tables["passages"]}
    tables["passages"] = [
        (passage_id, book_id, year if passage_id % 5 else 1234, text)
        for passage_id, book_id, year, text in tables["passages"]
    ]

    rows = learning.passage_dating(spark, odd_dir).collect()

    assert all(math.isfinite(row.predicted_year) for row in rows)
    assert len({(texts[row.passage_id], row.predicted_year) for row in rows}) == len(
        set(texts.values())
    )
    assert_same_rows(
        learning.passage_dating(spark, write_tables(tmp_path, **tables)).collect(), rows
    )


@pytest.mark.parametrize("year", [-400, 12_000])
def test_passage_dating_trains_on_extreme_years(spark, tmp_path, year):
    passages = [
        (
            passage_id,
            1,
            (year, 1900)[passage_id % 2],
            ("אב " * 30, "גד " * 30)[passage_id % 2],
        )
        for passage_id in range(20)
    ]

    rows = learning.passage_dating(
        spark, write_tables(tmp_path, passages=passages)
    ).collect()

    assert [row.predicted_year for row in sorted(rows)] == pytest.approx(
        [row[2] for row in passages], abs=1
    )


def expected_suggestions(corpus):
    requests = {
        row["request_id"]: row
        for row in corpus.table("suggest_requests")
        if row["chosen"] is not None
    }
    for request_id, request in requests.items():
        if continuations := corpus.model.get((request["w1"], request["w2"])):
            _, best_word = min((-p, word) for word, p in continuations.items())
            yield request_id, best_word, best_word == request[
                "chosen"
            ], request_id % 5 == 0


def test_suggestion_confidence_beats_hit_rate_baseline(spark, corpus, tmp_path):
    rows = learning.suggestion_confidence(spark, corpus.folder, str(tmp_path)).collect()

    held_out = [row for row in rows if row.held_out]
    hit_rate = statistics.mean(row.hit for row in rows if not row.held_out)
    brier_score = statistics.mean((row.confidence - row.hit) ** 2 for row in held_out)
    baseline_brier_score = statistics.mean(
        (hit_rate - row.hit) ** 2 for row in held_out
    )
    assert_same_rows((row[:4] for row in rows), expected_suggestions(corpus))
    assert brier_score <= 0.9 * baseline_brier_score
    assert read_report(tmp_path) == pytest.approx(
        {
            "requests": len(held_out),
            "error": brier_score,
            "baseline_error": baseline_brier_score,
        }
    )


def test_suggestion_confidence_does_not_leak_held_out_labels(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["suggest_requests"] = [
        row if row[0] % 5 or row[-1] is None else (*row[:-1], "אב")
        for row in tables["suggest_requests"]
    ]

    rows = learning.suggestion_confidence(spark, odd_dir).collect()
    relabelled_df = learning.suggestion_confidence(
        spark, write_tables(tmp_path, **tables)
    ).select("request_id", "confidence")

    assert_same_rows((row[:4] for row in rows), expected_suggestions(Corpus(odd_dir)))
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert_same_rows(
        relabelled_df.collect(), ((row.request_id, row.confidence) for row in rows)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_usage_curve_clusters_reduce_variance_and_converge(
    spark, request, tables, tmp_path
):
    corpus = Corpus(request.getfixturevalue(tables))
    word_decade_counts = defaultdict(Counter)
    decade_totals = Counter()
    for words, year, count in corpus.records:
        if len(words) == 1 and year is not None and count:
            word_decade_counts[words[0]][year // 10 * 10] += count
            decade_totals[year // 10 * 10] += count
    decades = sorted(decade_totals)

    rows = learning.usage_curve_clusters(spark, corpus.folder, str(tmp_path)).collect()

    frequent_word_totals = [
        (word, counts.total())
        for word, counts in word_decade_counts.items()
        if counts.total() >= 50
    ]
    assert_same_rows((row[:2] for row in rows), frequent_word_totals)
    curves = np.array(
        [
            [
                word_decade_counts[row.word][decade] / decade_totals[decade]
                for decade in decades
            ]
            for row in rows
        ]
    )
    curves /= curves.sum(axis=1, keepdims=True)
    clusters, assignments = np.unique(
        [row.cluster for row in rows], return_inverse=True
    )
    centroids = np.array(
        [curves[assignments == index].mean(axis=0) for index in range(len(clusters))]
    )
    squared_distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
    assert set(clusters) <= set(range(8))
    assert (
        squared_distances[range(len(rows)), assignments].sum()
        <= 0.85 * ((curves - curves.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    stored_centroids = (
        spark.read.parquet(f"{tmp_path}/mean_curves")
        .orderBy("cluster", "decade")
        .collect()
    )
    assert [row.share for row in stored_centroids] == pytest.approx(
        centroids.ravel().tolist()
    )
