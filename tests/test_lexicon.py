"""Tests for decoding, word splitting, variant groups and centrality against brute-force references."""

import math
import random
from collections import Counter
from functools import cache
from itertools import combinations, groupby, pairwise, product

import pytest

from gramloom.operators import decoding, lookups
from gramloom.operators.graphs import connected_components
from gramloom.operators.groups import HOT_GROUP_ROWS_KEY
from gramloom.operators.lookups import look_up
from gramloom.operators.spelling import one_edit_neighbours
from gramloom.plans import lexicon, lexicon_sql
from gramloom.sources.tables import create_literal_df
from tests.brute_force import Corpus, ngrams, is_one_edit_apart, tokens
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import to_ngram_line_rows, counts_to_lines, write_tables
from tests.task_loads import shuffle_loads, read_task_metrics


def extract_word_runs(corpus):
    for passage in corpus.table("passages"):
        indexed_tokens = enumerate(tokens(passage["text"]), start=1)
        for is_valid, group in groupby(
            indexed_tokens, key=lambda item: corpus.is_good(item[1])
        ):
            positions, run = zip(*group, strict=True)
            if is_valid and len(run) >= 3:
                yield (passage["passage_id"], positions[0]), run


def compute_path_cost(corpus, run, path, change_cost):
    trigrams = zip(path, path[1:], path[2:], strict=False)
    num_changes = sum(token != word for token, word in zip(run, path, strict=True))
    return change_cost * num_changes - sum(
        math.log(max(corpus.score(*trigram), 1e-12)) for trigram in trigrams
    )


@pytest.mark.parametrize(
    ("change_cost", "broadcast_limit"), [(5.0, "10m"), (0.25, "-1")]
)
def test_decoding_finds_minimum_cost_path(
    spark, configure, odd_dir, change_cost, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    corpus = Corpus(odd_dir)
    runs = dict(extract_word_runs(corpus))
    decoded = lexicon.passage_decoding(spark, odd_dir, change_cost).collect()

    assert sorted((row.passage_id, row.position) for row in decoded) == sorted(runs)
    for row in decoded:
        run = runs[row.passage_id, row.position]
        candidates = [
            [
                token,
                *(word for (word,) in corpus.seen(1) if is_one_edit_apart(token, word)),
            ]
            for token in run
        ]
        costs = {
            path: compute_path_cost(corpus, run, path, change_cost)
            for path in product(*candidates)
        }
        assert row.cost == pytest.approx(min(costs.values()))
        assert row.cost == pytest.approx(costs[tuple(row.reading.split(" "))])
    assert any(
        tuple(row.reading.split(" ")) != runs[row.passage_id, row.position]
        for row in decoded
    )


def test_decoding_dense_vocabulary_avoids_join_explosion(spark, tmp_path, monkeypatch):
    """The vocabulary contains every three-letter word over a ten-letter alphabet, so each token has 28 candidates."""
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("אבגדהוזחטי", repeat=3)]
    runs = [rng.choices(words, k=3) for _ in range(300)]
    counts = dict.fromkeys(words, 50) | {
        " ".join(ngram): 9 for run in runs for ngram in ngrams(run, 2, 3)
    }
    # Overwrite the first letter of each passage to simulate a misspelling.
    passages = [
        (passage_id, 1, 1990, "א" + " ".join(run)[1:])
        for passage_id, run in enumerate(runs)
    ]
    corpus = Corpus(
        write_tables(
            tmp_path,
            ngram_lines=to_ngram_line_rows(counts_to_lines(counts)),
            passages=passages,
        )
    )
    joined_dfs = []

    def look_up_spy(*args, **kwargs):
        joined_dfs.append(look_up(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(decoding, "look_up", look_up_spy)

    decoded = sorted(lexicon.passage_decoding(spark, corpus.folder).collect())

    assert max(df.count() for df in joined_dfs) < 2 * len(runs) * 28 * 28 / 20
    for row in decoded[:3]:
        run = tokens(passages[row.passage_id][3])
        candidates = [
            [word for word in words if word == token or is_one_edit_apart(token, word)]
            for token in run
        ]
        assert row.cost == pytest.approx(
            min(
                compute_path_cost(corpus, run, path, 5) for path in product(*candidates)
            )
        )


def test_decoding_does_not_shuffle_candidates_per_token_occurrence(
    spark, tmp_path, tmp_path_factory
):
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("אבגדהוזחטי", repeat=3)]
    counts = {word: rng.randrange(500, 5000) for word in words}
    common_words = rng.sample(words, 150)
    # Synthetic passages where every other token has 28 candidates. The IDs would lose precision as floats.
    texts = {
        2**62 + offset: " תתתתת ".join(rng.choices(common_words, k=5000))
        for offset in range(4)
    }
    passages = [(passage_id, 1, 1990, text) for passage_id, text in texts.items()]
    data_dir = write_tables(
        tmp_path_factory.mktemp("dense"),
        ngram_lines=to_ngram_line_rows(counts_to_lines(counts)),
        passages=passages,
    )

    with shuffle_loads(spark, tmp_path):
        decoded = lexicon.passage_decoding(spark, data_dir).collect()

    assert {row.passage_id: row.reading for row in decoded} == texts
    assert (
        sum(
            read_task_metrics(
                tmp_path, "Shuffle Write Metrics", "Shuffle Bytes Written"
            )
        )
        < 4_000_000
    )


def test_decoding_corrects_last_word_of_long_passage(spark, tmp_path):
    counts = {
        "אבג": 50,
        "דהו": 50,
        "אבג דהו": 40,
        "דהו אבג": 40,
        "אבג דהו אבג": 30,
        "דהו אבג דהו": 30,
    }
    expected_words = ["אבג", "דהו"] * 5_000
    # The last word is deliberately misspelled.
    text = " ".join([*expected_words[:-1], "דהז"])
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(counts_to_lines(counts)),
        passages=[(1, 1, 1990, text)],
    )

    [row] = lexicon.passage_decoding(spark, data_dir).collect()

    assert row.reading.split(" ") == expected_words


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_word_splits_have_minimum_cost(spark, request, tables):
    corpus = Corpus(request.getfixturevalue(tables))

    def compute_word_cost(word):
        return math.log(corpus.total / corpus.count(word))

    @cache
    def compute_min_cost(text):
        split_points = (
            end for end in range(1, len(text) + 1) if corpus.count(text[:end])
        )
        return (
            min(
                (
                    compute_word_cost(text[:end]) + compute_min_cost(text[end:])
                    for end in split_points
                ),
                default=math.inf,
            )
            if text
            else 0.0
        )

    token_counts = Counter(
        token
        for passage in corpus.table("passages")
        for token in tokens(passage["text"])
    )
    oov_tokens = (
        token
        for token in token_counts
        if corpus.is_good(token) and not corpus.count(token)
    )
    expected = [
        (token, token_counts[token], compute_min_cost(token))
        for token in oov_tokens
        if compute_min_cost(token) < math.inf
    ]

    splits = lexicon.run_together_word_splits(spark, corpus.folder).collect()

    assert expected
    assert_same_rows(
        [(row.token, row.occurrences, row.cost) for row in splits], expected
    )
    for row in splits:
        assert row.pieces.replace(" ", "") == row.token
        assert sum(map(compute_word_cost, row.pieces.split(" "))) == pytest.approx(
            row.cost
        )


def test_neighbours_are_exactly_one_edit_apart(spark):
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("אב", repeat=length)
    ]
    words_df = create_literal_df(spark, [(word,) for word in words * 2], "word STRING")

    actual = one_edit_neighbours(words_df, words_df).collect()

    assert_same_rows(
        actual, [pair for pair in product(words, words) if is_one_edit_apart(*pair)]
    )


def test_neighbour_search_compares_long_words_in_full_and_tolerates_length_outlier(
    spark,
):
    long_word = "אב" * 400
    outlier_word = "ג" * 2_000_000
    words_df = create_literal_df(
        spark, [(long_word,), (long_word + "ד",), (outlier_word,)], "word STRING"
    )

    assert_same_rows(
        one_edit_neighbours(words_df, words_df).collect(),
        [(long_word, long_word + "ד"), (long_word + "ד", long_word)],
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_variant_groups_are_connected_components_of_one_edit_neighbours(
    spark, request, tables
):
    corpus = Corpus(request.getfixturevalue(tables))
    groups = {word: {word} for (word,) in corpus.of_order(1) if len(word) >= 5}
    for a, b in combinations(list(groups), 2):
        if is_one_edit_apart(a, b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (
            word,
            max(sorted(group), key=corpus.count),
            len(group),
            sum(map(corpus.count, group)),
        )
        for word, group in groups.items()
    ]

    assert_same_rows(
        lexicon.spelling_variant_groups(spark, corpus.folder).collect(), expected
    )


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((9999, leaf) for leaf in range(2000, 2100)),
        (5000, 5000),
    ]
    expected = [
        (node, node // 1000 * 1000)
        for node in (*range(1, 200), *range(1001, 1200), *range(2001, 2100))
    ]

    actual = connected_components(
        create_literal_df(spark, edges, "a INT, b INT")
    ).collect()

    assert_same_rows(actual, [*expected, (9999, 2000)])


def test_centrality_matches_reference_pagerank(spark, configure, small_dir):
    configure(HOT_GROUP_ROWS_KEY, 10)
    edges = Corpus(small_dir).seen(2)
    out_weights = Counter()
    for (source, _), count in edges.items():
        out_weights[source] += count
    words = {word for edge in edges for word in edge}
    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(20):
        contributions = dict.fromkeys(
            words, sum(scores[word] for word in words - out_weights.keys()) / len(words)
        )
        for (source, target), count in edges.items():
            contributions[target] += scores[source] * count / out_weights[source]
        scores = {
            word: 0.15 / len(words) + 0.85 * contributions[word] for word in words
        }

    assert words - out_weights.keys()
    assert_same_rows(
        lexicon.word_centrality(spark, small_dir).collect(), scores.items()
    )


def test_centrality_includes_self_loops_and_ignores_zero_count_bigrams(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(
            counts_to_lines({"אב אב": 3, "אב גד": 1, "גד הו": 0})
        ),
    )

    scores = lexicon.word_centrality(spark, data_dir, iterations=1).collect()

    assert_same_rows(
        scores,
        [("אב", 0.075 + 0.85 * (0.375 + 0.25)), ("גד", 0.075 + 0.85 * (0.125 + 0.25))],
    )


def test_centrality_without_dangling_nodes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(counts_to_lines({"אב גד": 3, "גד גד": 1})),
    )

    assert_same_rows(
        lexicon.word_centrality(spark, data_dir, iterations=3).collect(),
        [("אב", 0.075), ("גד", 0.925)],
    )


def test_similar_words_breaks_ties_by_byte_order(spark, tmp_path):
    tied_words = ["".join(letters) for letters in product("אבגדהו", repeat=2)]
    counts = {f"{word} חט": count for count, word in enumerate(tied_words, start=1)} | {
        "תת חט": 9,
        "תת שש": 1,
    }
    pairs = [(1, tied_words[0], tied_words[-1]), (2, "תת", None)]
    data_dir = write_tables(
        tmp_path,
        ngram_lines=to_ngram_line_rows(counts_to_lines(counts)),
        word_pairs=pairs,
    )

    assert (
        assert_matches_sql(
            lexicon.similar_words(spark, data_dir), lexicon_sql.SIMILAR_WORDS, data_dir
        )
        == 30
    )


def test_blocked_join_preserves_all_pairs(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 2)

    assert_matches_sql(
        lexicon.similar_words(spark, small_dir), lexicon_sql.SIMILAR_WORDS, small_dir
    )
    assert_matches_sql(
        lexicon.similar_word_pairs(spark, small_dir),
        lexicon_sql.SIMILAR_WORD_PAIRS,
        small_dir,
    )
