"""Verify the error bounds of sketch estimates against exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gramloom.operators import sketches
from gramloom.plans import estimates
from gramloom.sources.tables import create_literal_df
from tests.brute_force import Corpus


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def corpus(request):
    return Corpus(request.getfixturevalue(request.param))


def test_distinct_counts_are_within_tolerance_for_any_decade_range(
    spark, corpus, tmp_path
):
    groups = defaultdict(list)
    for words, year, _ in corpus.records:
        if year is not None:
            groups[len(words), year // 10 * 10].append(words)

    def expected_distinct(n, start, end):
        in_range = (
            ngrams
            for (order, decade), ngrams in groups.items()
            if order == n and start <= decade <= end
        )
        return pytest.approx(len(set().union(*in_range)), rel=0.05, abs=3)

    rows = estimates.approx_distinct_ngrams(
        spark, corpus.folder, str(tmp_path)
    ).collect()

    assert {(row.n, row.decade): row.line_count for row in rows} == {
        key: len(ngrams) for key, ngrams in groups.items()
    }
    for row in rows:
        assert row.distinct_ngrams == expected_distinct(row.n, row.decade, row.decade)
        assert row.cumulative_ngrams == expected_distinct(row.n, 0, row.decade)
    sketches_df = spark.read.parquet(f"{tmp_path}/distinct_sketches")
    mid_century = dict(
        sketches.estimate_distinct_between(sketches_df, 1900, 1950).collect()
    )
    assert mid_century == {n: expected_distinct(n, 1900, 1950) for n in (1, 2, 3)}


def assert_heavy_hitters(rows, counts, min_share):
    total = sum(counts.values())
    estimated = {row.ngram: row.estimate for row in rows}
    assert len(estimated) == len(rows) and {row.order_total for row in rows} == {total}
    assert {
        ngram for ngram, count in counts.items() if count >= min_share * total
    } <= estimated.keys()
    for ngram, estimate in estimated.items():
        assert counts[ngram] >= min_share / 2 * total
        assert 0 <= counts[ngram] - estimate <= min_share / 2 * total


def test_finds_all_heavy_hitter_ngrams(spark, corpus):
    rows = estimates.approx_heavy_ngrams(spark, corpus.folder).collect()

    for n in (1, 2, 3):
        counts = {" ".join(words): count for words, count in corpus.of_order(n).items()}
        assert_heavy_hitters([row for row in rows if row.n == n], counts, 0.001)


def test_heavy_hitters_are_retained_under_frequent_eviction(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(0)
    records = [
        (1, rng.choice("abcde") if rng.random() < 0.3 else str(key), rng.randint(0, 9))
        for key in range(8000)
    ]
    counts = Counter()
    for _, ngram, count in records:
        counts[ngram] += count
    df = create_literal_df(spark, records, "n INT, ngram STRING, ngram_count BIGINT")

    assert_heavy_hitters(sketches.heavy_hitters(df, 0.05).collect(), counts, 0.05)


def test_quantiles_are_within_rank_error_bound(spark, corpus):
    bands = defaultdict(list)
    for context, words in corpus.model.items():
        for word, p in words.items():
            bands[len(str(corpus.count(*context, word)))].append(p)

    rows = estimates.approx_probability_quantiles(spark, corpus.folder).collect()

    assert len(rows) == len(bands) * len(estimates.SERVING_PERCENTS)
    for row in rows:
        values = sorted(bands[row.band])
        min_rank = bisect_left(values, row.estimate * (1 - 1e-12)) + 1
        max_rank = bisect_right(values, row.estimate * (1 + 1e-12))
        tolerance = 0.001 * len(values) + 1
        assert row.trigrams == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_count_min_never_underestimates_and_rarely_exceeds_error_bound(
    spark, corpus, tmp_path
):
    rows = estimates.compact_count_lookup(spark, corpus.folder, str(tmp_path)).collect()

    assert {row[:3]: row.lookups for row in rows} == Counter(corpus.windows())
    errors = [row.estimate - corpus.count(*row[:3]) for row in rows]
    error_bound = math.ceil(0.00001 * sum(corpus.of_order(3).values()))
    assert min(errors) >= 0
    assert sum(error <= error_bound for error in errors) >= 0.99 * len(rows)
    sketch_df = spark.read.parquet(f"{tmp_path}/count_sketch")
    assert sketch_df.columns == ["cell", "cell_total"]
    assert (
        sketch_df.count()
        == sketches.CountMinSketch.depth * sketches.CountMinSketch.width
    )


def test_count_min_size_is_fixed_under_heavy_collisions(spark):
    trigrams = spark.range(2000).selectExpr(
        "'a' AS w1", "'b' AS w2", "string(id) AS w3", "id % 5 AS total"
    )
    sketch = sketches.CountMinSketch(width=64, depth=3)

    summary = sketch.summarise(trigrams)

    assert summary.count() == 64 * 3
    assert sketch.estimate(summary, trigrams).filter("estimate < total").isEmpty()
