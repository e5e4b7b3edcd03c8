"""Tests for the Jaccard similarity join on next-word sets, checked against brute force. All words are synthetic."""

import random
from itertools import combinations

from gramloom.operators.counts import COUNTS_SCHEMA, NgramCounts
from gramloom.operators.similarity import pairs_by_jaccard
from gramloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.task_loads import shuffle_loads


def build_ngram_counts(spark, followers):
    rows = [
        (2, word, str(follower), None, 1)
        for word, follower_set in followers.items()
        for follower in follower_set
    ]
    return NgramCounts.store(create_literal_df(spark, rows, COUNTS_SCHEMA))


def expected_similar_pairs(followers, threshold):
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(followers.items()), 2)
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def test_pairs_that_only_share_a_prefix_are_not_shuffled(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # About 50,000 pairs share their third-rarest follower, but few also share the two more frequent ones.
    followers = {
        f"w{n}": {f"a{n}", f"b{n}", f"c{n % 10}", f"d{n % 9}", f"e{n % 7}"}
        for n in range(1000)
    }

    with shuffle_loads(spark, tmp_path) as loads:
        actual = pairs_by_jaccard(
            build_ngram_counts(spark, followers), 0.4, 5
        ).collect()

    assert_same_rows(actual, expected_similar_pairs(followers, 0.4))
    assert max(map(sum, loads.values())) < 20_000


def test_chunking_large_sets_preserves_all_pairs(spark):
    rng = random.Random(0)
    sizes = [5, 12, 13, 14, 26, 32, 33, 35, 64, 65, 80, 128, 129, 160, 320, 700]
    followers = {f"nested{size}": set(range(size)) for size in sizes}
    followers |= {
        f"drawn{size}_{n}": set(rng.sample(range(size * 7 // 4), size))
        for size in sizes
        for n in range(5)
    }

    actual = pairs_by_jaccard(build_ngram_counts(spark, followers), 0.4, 5).collect()

    assert_same_rows(actual, expected_similar_pairs(followers, 0.4))
