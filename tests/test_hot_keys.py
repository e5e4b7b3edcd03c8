"""Verify that non-broadcast joins stay balanced and correct when one word, pair or node has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from gramloom.learning.classes import learn_classes
from gramloom.learning.confidence import label_suggestions
from gramloom.learning.embeddings import learn_vectors
from gramloom.operators import generation, model
from gramloom.operators.counts import COUNTS_SCHEMA, NgramCounts
from gramloom.operators.decoding import split_unknown_tokens
from gramloom.operators.evaluation import coverage_by_book
from gramloom.operators.graphs import connected_components, with_min_neighbour
from gramloom.operators.groups import top_k_multistage
from gramloom.operators.model import CONTEXT_COLUMNS, build_bigram_stats
from gramloom.operators.stored_counts import CountLines
from gramloom.operators.words import WordFilter
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df
from gramloom.streaming.requests import NewTrigramsJob
from tests.brute_force import Corpus, ngrams
from tests.comparing import assert_same_rows
from tests.task_loads import max_task_share, shuffle_loads

NUM_ROWS = 6000

# A third of the trigrams share one context and another third share one suffix. As a result, one word starts a
# third of the bigrams and another word ends a third of them.
TRIGRAMS = [
    *(("hot", "context", f"a{number}") for number in range(NUM_ROWS // 3)),
    *((f"a{number}", "common", "suffix") for number in range(NUM_ROWS // 3)),
    *(
        (f"a{number}", f"a{number + 1}", f"a{number + 2}")
        for number in range(NUM_ROWS // 3)
    ),
]


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where ``partner`` is 0 for a third of the rows and ``id - 1`` otherwise."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(1, NUM_ROWS + 1).selectExpr(
        "id", "IF(id % 3 = 0, 0, id - 1) AS partner"
    )


@pytest.fixture(scope="module")
def corpus(empty_dir):
    return Corpus(
        empty_dir,
        [
            (ngram, None, 1 + len(words[2]))
            for words in TRIGRAMS
            for ngram in ngrams(words, 1, 2, 3)
        ],
    )


@pytest.fixture(scope="module")
def counts(spark, corpus):
    rows = [
        (len(words), *(*words, None, None)[:3], total)
        for words, total in corpus.counts.items()
    ]
    return NgramCounts.store(
        create_literal_df(
            spark, rows, "n INT, w1 STRING, w2 STRING, w3 STRING, total BIGINT"
        )
    )


@pytest.fixture
def run_evenly(spark, skewed, counts, tmp_path):
    """Return a runner that collects a query on the counts, asserting each task reads under 2x an even shuffle share."""

    def run(build_query):
        with shuffle_loads(spark, tmp_path) as loads:
            rows = build_query(counts).collect()
        assert max_task_share(loads, least_rows=NUM_ROWS // 3) < 2 / 8
        return rows

    return run


def make_requests(counts):
    return counts.of("w1", "w2", "chosen").selectExpr(
        "*", "xxhash64(w1, chosen) AS request_id", "'' AS typed"
    )


def collect_without_skew(df):
    """Collect ``df`` to pandas, asserting that each partition holds under 2x an even share of the rows."""
    pdf = df.withColumn("task", spark_partition_id()).toPandas()
    assert pdf["task"].value_counts().max() < 2 * len(pdf) / 8
    return pdf


@pytest.mark.parametrize("drop_missing", [False, True])
def test_bigram_stats_avoid_skew_on_hot_word(skewed, drop_missing):
    bigrams = skewed.selectExpr(
        "2 AS n", "string(id) AS w1", "string(partner) AS w2", "1L AS total"
    )
    even_unigrams = skewed.where("id % 2 = 1").selectExpr(
        "1", "string(id - 1)", "NULL", "id"
    )
    counts = NgramCounts.store(
        bigrams.union(even_unigrams).withColumn("w3", lit(None).cast("string"))
    )

    actual = collect_without_skew(build_bigram_stats(counts, drop_missing))

    totals = {str(i): i + 1 for i in range(0, NUM_ROWS, 2)}
    assert len(actual) == (len(totals) - 1 if drop_missing else NUM_ROWS)
    assert list(actual["c1"]) == [totals.get(word, 0) for word in actual["w2"]]
    assert list(actual["n1"]) == [totals.get(word, 0) for word in actual["w3"]]


@pytest.mark.parametrize(
    "keys", [CONTEXT_COLUMNS, model.SUFFIX_COLUMNS], ids=["context", "suffix"]
)
def test_naive_join_on_hot_keys_fails_skew_check(run_evenly, keys):
    with pytest.raises(AssertionError):
        run_evenly(
            lambda counts: counts.of("w1", "w2", "w3").join(counts.of(*keys), keys)
        )


def make_context_pairs(probabilities):
    return probabilities.selectExpr("xxhash64(w1, w2, w3) AS pair_id", *CONTEXT_COLUMNS)


PHRASE_GENERATORS = {
    "greedy": lambda probabilities: generation.generate_greedy_phrases(
        probabilities, 3
    ),
    "beam": lambda probabilities: generation.beam_search(
        probabilities, make_context_pairs(probabilities), 2, 2
    ),
    "random": lambda probabilities: generation.sample_phrases(probabilities, 3, seed=1),
}


@pytest.mark.parametrize("name", PHRASE_GENERATORS)
def test_phrase_generation_avoids_skew_when_paths_converge(
    spark, skewed, configure, tmp_path, name
):
    # A third of the contexts transition to "0 0", which has a single continuation that then branches in two.
    incoming = skewed.selectExpr(
        "concat('a', id) AS w1",
        "string(partner) AS w2",
        "string(partner) AS w3",
        "1D AS p",
    )
    continuations = [("0", "0", "x", 1.0), ("0", "x", "y", 0.75), ("0", "x", "z", 0.25)]
    probabilities = materialize(
        incoming.union(spark.createDataFrame(continuations, incoming.schema))
    )

    with shuffle_loads(spark, tmp_path) as loads:
        actual = PHRASE_GENERATORS[name](probabilities).collect()

    assert max_task_share(loads, least_rows=NUM_ROWS // 3) < 2 / 8
    assert sum(row.phrase.startswith("0 x") for row in actual) >= NUM_ROWS // 3
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(actual, PHRASE_GENERATORS[name](probabilities).collect())


def test_split_unknown_tokens_avoids_skew_on_hot_prefix(spark, skewed, tmp_path):
    suffixes = [f"{i:05}" for i in range(NUM_ROWS)]
    unigrams = [(1, word, None, None, 1) for word in ["x", *suffixes]]
    counts = NgramCounts.store(create_literal_df(spark, unigrams, COUNTS_SCHEMA))
    passages = create_literal_df(
        spark, [(f"xxx{suffix}",) for suffix in suffixes], "text STRING"
    )

    with shuffle_loads(spark, tmp_path) as loads:
        actual = split_unknown_tokens(
            counts, passages, WordFilter((), "[x0-9]+")
        ).collect()

    assert max_task_share(loads, least_rows=NUM_ROWS // 3) < 2 / 8
    assert {row.token: row.pieces for row in actual} == {
        f"xxx{suffix}": f"x x x {suffix}" for suffix in suffixes
    }


def test_coverage_by_book_avoids_skew_on_hot_word(spark, skewed, tmp_path):
    counts = NgramCounts.store(
        create_literal_df(spark, [(1, "x", None, None, 1)], COUNTS_SCHEMA)
    )
    passages = skewed.selectExpr("id AS book_id", "concat('x ', id) AS text")

    with shuffle_loads(spark, tmp_path) as loads:
        actual = coverage_by_book(counts, passages, WordFilter((), "[x0-9]+")).collect()

    assert max_task_share(loads, least_rows=NUM_ROWS // 3) < 2 / 8
    assert sorted(actual) == [
        (book_id, 2, 2, 1, 1, 0, 0, 0) for book_id in range(1, NUM_ROWS + 1)
    ]


def test_new_trigrams_job_avoids_skew_on_hot_trigram(
    spark, skewed, tmp_path, tmp_path_factory
):
    known_trigrams = materialize(
        create_literal_df(spark, [("x", "x", "1")], "w1 STRING, w2 STRING, w3 STRING")
    )
    job = NewTrigramsJob(
        spark,
        str(tmp_path_factory.mktemp("job")),
        known_trigrams,
        WordFilter((), "[x0-9]+"),
    )
    trigram_exprs = ["'x' AS w1", "'x' AS w2", "string(partner) AS chosen"]
    requests = skewed.selectExpr(
        *trigram_exprs, "id AS device_id", "timestamp_seconds(id) AS arrived_at"
    )

    with shuffle_loads(spark, tmp_path) as loads:
        job.apply_batch(requests, batch_id=0)

    assert max_task_share(loads, least_rows=NUM_ROWS // 3) < 2 / 8
    expected = Counter(str(row.partner) for row in skewed.collect() if row.partner != 1)
    assert {row.w3: row.devices for row in job.result().collect()} == expected


def test_top_k_multistage_avoids_merging_all_candidates_in_one_task(
    spark, skewed, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 64)
    df = spark.range(NUM_ROWS, numPartitions=64).selectExpr(
        "CAST(NULL AS STRING) AS word", "id", "id % 1000 AS score"
    )

    with shuffle_loads(spark, tmp_path) as loads:
        actual = top_k_multistage(df, ["word"], [desc("score"), "id"], 10).collect()

    top_ids = sorted(range(NUM_ROWS), key=lambda row_id: (-(row_id % 1000), row_id))[
        :10
    ]
    assert_same_rows(
        actual,
        [(None, row_id, row_id % 1000, rank) for rank, row_id in enumerate(top_ids, 1)],
    )
    assert max(map(max, loads.values())) < 64 * 10 / 2


def test_count_line_probabilities_avoid_skew_on_hot_suffix(skewed):
    bigram_expr = "concat(partner, ' b\t9 ', partner)"
    trigram_expr = "concat(partner, ' b ', id, '\t1 9 9')"
    lines = CountLines(
        skewed.selectExpr(f"explode(array({bigram_expr}, {trigram_expr})) AS line")
    )

    actual = collect_without_skew(lines.probabilities(corpus_total=100))

    assert len(actual) == NUM_ROWS and list(actual["n2"]) == [
        int(word) for word in actual["w3"]
    ]


def test_min_neighbour_avoids_skew_on_hub_node(skewed):
    actual = collect_without_skew(
        with_min_neighbour(materialize(skewed.toDF("node", "root")), "root")
    )

    assert len(actual) == NUM_ROWS and list(actual["lowest"].isna()) == list(
        actual["root"] == 0
    )


def test_giant_component_has_single_root(skewed):
    assert sorted(connected_components(skewed).collect()) == [
        (node, 0) for node in range(1, NUM_ROWS + 1)
    ]
