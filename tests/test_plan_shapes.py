"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from gramloom.operators.counts import NgramCounts, count_ngrams
from gramloom.operators.groups import top_k_per_group
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    continuations_from_records,
    continuations_for_pairs,
    top_k_continuations,
    probabilities,
    ranked_model,
    filter_records_for_pairs,
    filter_trigrams_for_pairs,
)
from gramloom.operators.tuning import broadcast_if_small
from gramloom.plans.dataset import Dataset
from gramloom.session import DEFAULT_SETTINGS
from gramloom.sources.served_model import ServedModel
from tests.comparing import assert_same_rows


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return re.split(
        r"^\+- == Initial Plan ==",
        execution.executedPlan().toString(),
        flags=re.MULTILINE,
    )[0]


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs: disable broadcasts and forced skew join optimisation, and lower AQE size thresholds to 1 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)


@pytest.fixture
def only_own_broadcasts(configure):
    """Prevent automatic broadcast joins while still allowing the library's explicit broadcast hints."""
    configure("spark.sql.autoBroadcastJoinThreshold", 0)


@pytest.fixture(scope="module")
def hot_counts(spark):
    """Return skewed n-gram counts in which one context has nearly all the trigrams."""
    ids_df = spark.range(20_000, numPartitions=8)
    words_df = ids_df.selectExpr(
        "IF(id % 50 = 0, string(id), 'hot') AS a", "string(id) AS c"
    )
    ngrams_df = words_df.selectExpr(
        "stack(3, 1, c, NULL, NULL, 2, 'b', c, NULL, 3, a, 'b', c) AS (n, w1, w2, w3)"
    )
    return NgramCounts.store(ngrams_df.withColumn("total", lit(1)))


def test_session_applies_default_settings(spark):
    assert {name: spark.conf.get(name) for name in DEFAULT_SETTINGS} == DEFAULT_SETTINGS


def test_counting_prunes_columns_and_validates_words_after_aggregation(spark, odd_dir):
    after_shuffle, before_shuffle = get_final_plan(
        Dataset(spark, odd_dir).summed()
    ).split("Exchange")

    assert (
        "partial_sum" in before_shuffle
        and "ReadSchema: struct<line:string>" in before_shuffle
    )
    assert "[א-ת]" in after_shuffle and "[א-ת]" not in before_shuffle


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rank",
    [ranked_model, lambda counts: top_k_continuations(counts, 5)],
    ids=["all", "top"],
)
def test_ranking_reuses_partitioning_of_last_join(spark, odd_dir, rank):
    plan = get_final_plan(rank(Dataset(spark, odd_dir).counts()))

    assert "Exchange" not in plan[plan.index("Window") : plan.index("Join")]
    assert not re.search("Cartesian|NestedLoop|EvalPython|ngram_lines", plan)


def test_word_pairs_filter_raw_lines_before_aggregation(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    filtered_counts_df = count_ngrams(
        filter_records_for_pairs(
            dataset.records(), dataset.table("word_pairs").filter("pair_id < 9")
        ),
        dataset.words,
    )

    plan = get_final_plan(filtered_counts_df)

    assert re.search("BroadcastHashJoin.*LeftSemi", plan[plan.index("partial_sum") :])
    assert filtered_counts_df.filter("n = 3").count() < dataset.summed(3).count() / 2


@pytest.mark.parametrize(
    "threshold", ["10m", -1], ids=["filtered", "too long to filter"]
)
def test_continuations_from_records_match_continuations_from_full_counts(
    spark, small_dir, configure, threshold
):
    dataset = Dataset(spark, small_dir)
    pairs_df = dataset.table("word_pairs")
    expected = continuations_for_pairs(dataset.counts(), pairs_df, 5).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)

    assert_same_rows(
        continuations_from_records(
            dataset.records(), dataset.words, pairs_df, 5
        ).collect(),
        expected,
    )


@pytest.mark.usefixtures("only_own_broadcasts")
def test_word_pairs_filter_trigrams_before_any_shuffle(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    counts = dataset.counts()
    pairs_df = dataset.table("word_pairs")

    filter_plan = get_final_plan(filter_trigrams_for_pairs(counts, pairs_df))

    assert (
        re.search("BroadcastHashJoin.*LeftSemi", filter_plan)
        and "Exchange hashpartitioning" not in filter_plan
    )
    trigram_scan_pattern = r"PartitionFilters: \[[^]]* = 3\)"
    assert re.search(trigram_scan_pattern, filter_plan)
    assert not re.search(
        trigram_scan_pattern,
        get_final_plan(continuations_for_pairs(counts, pairs_df, 5)),
    )


def test_served_model_pushes_down_shard_filter_for_requested_contexts(
    spark, hot_counts, tmp_path
):
    served_model = ServedModel(probabilities(hot_counts), str(tmp_path))

    continuations_df = served_model.for_contexts(
        spark.range(1).selectExpr("'50' AS w1", "'b' AS w2")
    )

    assert re.search(r"PushedFilters: \[[^]]*shard", get_final_plan(continuations_df))
    assert [row[:3] for row in continuations_df.collect()] == [("50", "b", "50")]


def test_top_k_applies_group_limit_before_shuffle(hot_counts):
    plan = get_final_plan(
        top_k_per_group(hot_counts.of("w1", "w2", "w3"), CONTEXT_COLUMNS, ["w3"], 3)
    )

    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.usefixtures("only_own_broadcasts")
@pytest.mark.parametrize(("size", "is_broadcast"), [(100, True), (2_000_000, False)])
def test_only_small_tables_are_broadcast(spark, size, is_broadcast):
    joined_df = spark.range(10).join(broadcast_if_small(spark.range(size)), "id")

    assert ("BroadcastExchange" in get_final_plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_session_config_can_disable_all_broadcasts(spark):
    assert "BroadcastExchange" not in get_final_plan(
        spark.range(10).join(broadcast_if_small(spark.range(100)), "id")
    )
