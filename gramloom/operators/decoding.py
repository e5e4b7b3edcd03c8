"""OCR correction: decode the most likely word sequence and segment unknown tokens.

Spark builds each lattice by joining against the n-gram counts, which are never loaded into Python. Only the final
shortest-path search runs in Python, one run or token at a time, and a task holds at most one block's costs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gramloom.functions.interpolation import trigram_score
from gramloom.functions.text import join_words, tokens
from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import look_up
from gramloom.operators.model import SUFFIX_COLUMNS
from gramloom.operators.running_text import good_windows
from gramloom.operators.shortest_paths import decode_lattices, min_cost_split
from gramloom.operators.spelling import one_edit_neighbours, filter_unknown_words
from gramloom.operators.tuning import repartition_by_size, filter_without_pushdown
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

# The observed tokens at the current position (t3) and the two preceding positions.
_TOKEN_COLUMNS = ["t1", "t2", "t3"]

TEXT_BYTES_PER_TASK = 4 * 2**20

# Approximate number of tokens per decoding block. Passages in a block share one copy of each cost.
TOKENS_PER_BLOCK = 500_000


def decode_passages(
    counts: NgramCounts,
    passages: DataFrame,
    words: WordFilter,
    change_cost: float,
    min_score: float = 1e-12,
) -> DataFrame:
    """Return the minimum-cost ``reading`` and its ``cost`` for each maximal run of three or more valid tokens.

    Each token is either kept or replaced, at ``change_cost``, by a known word one edit away. The cost of each
    trigram is the negative log of its score, with the score floored at ``min_score``.
    """
    repartitioned = repartition_by_size(passages, TEXT_BYTES_PER_TASK, "passage_id")
    steps = materialize(
        _build_lattice_steps(good_windows(repartitioned, words, "passage_id"))
    )
    unigrams = materialize(_word_candidates(counts, steps))
    bigrams = materialize(_bigram_candidates(counts, steps, unigrams))
    trigrams = materialize(_trigram_candidates(counts, steps, bigrams))
    candidates_by_order = [
        unigrams,
        bigrams.filter("n2 IS NOT NULL"),
        counts.attach_evenly(trigrams, {"n2": SUFFIX_COLUMNS}),
    ]
    costs = reduce(
        DataFrame.union,
        (
            _compute_candidate_costs(counts, df, n, min_score)
            for n, df in enumerate(candidates_by_order, start=1)
        ),
    )

    num_blocks = max(
        steps.sparkSession.sparkContext.defaultParallelism,
        math.ceil(steps.count() / TOKENS_PER_BLOCK),
    )
    block_steps = steps.withColumn(
        "block", expr(f"int(pmod(xxhash64(passage_id), {num_blocks}))")
    )
    block_costs = _replicate_costs_by_block(costs, block_steps)
    return decode_lattices(
        block_steps.withColumnRenamed("t3", "token"),
        block_costs,
        num_blocks,
        change_cost,
    )


def _compute_candidate_costs(
    counts: NgramCounts, candidates: DataFrame, n: int, min_score: float
) -> DataFrame:
    """Compute the ``cost`` of each candidate ``reading`` of ``n`` ``written`` tokens. Missing counts default to 0."""
    default_counts = {
        name: lit(0)
        for name in ("n2", "n3", "c1", "c2")
        if name not in candidates.columns
    }
    cost = (-log(greatest(trigram_score(), lit(min_score)))).alias("cost")
    with_counts = counts.attach_corpus_total(candidates).withColumns(default_counts)
    return with_counts.select(
        join_words(*_TOKEN_COLUMNS[-n:]).alias("written"),
        join_words(*WORD_COLUMNS[-n:]).alias("reading"),
        cost,
    )


def _replicate_costs_by_block(costs: DataFrame, steps: DataFrame) -> DataFrame:
    """Replicate each cost once per ``block`` that contains its token sequence.

    The join key is a hash of the tokens. A collision is harmless: it only adds a cost that is never looked up.
    """
    hashes = array(*(xxhash64(join_words(*_TOKEN_COLUMNS[-n:])) for n in (1, 2, 3)))
    block_hashes = steps.select("block", explode(hashes).alias("hash")).distinct()
    return (
        costs.withColumn("hash", xxhash64("written"))
        .join(block_hashes.hint("merge"), "hash")
        .drop("hash")
    )


def _build_lattice_steps(windows: DataFrame) -> DataFrame:
    """Return one row per token in a run. The first window emits all three tokens; later ones emit only their last."""
    passage_window = Window.partitionBy("passage_id").orderBy("position")
    position = col("position")
    is_run_start = ~lag(position).over(passage_window).eqNullSafe(position - 1)
    return (
        windows.withColumn("opens_run", is_run_start)
        .withColumn(
            "run_start", F.max(when(col("opens_run"), position)).over(passage_window)
        )
        .selectExpr(
            "*",
            "stack(3, 0, NULL, NULL, w1, 1, NULL, w1, w2, 2, w1, w2, w3) AS (place, t1, t2, t3)",
        )
        .filter("opens_run OR place = 2")
        .selectExpr(
            "passage_id", "run_start", "position + place AS position", *_TOKEN_COLUMNS
        )
    )


def _word_candidates(counts: NgramCounts, steps: DataFrame) -> DataFrame:
    """Return the candidate words ``w3`` for each token ``t3``, with their unigram counts ``n1``."""
    observed = steps.select("t3").distinct()
    corrections = one_edit_neighbours(
        observed, counts.of("w3").filter("total > 0").select("w3")
    )
    return counts.attach(
        observed.selectExpr("t3", "t3 AS w3").union(corrections), "n1", "w3"
    )


def _bigram_candidates(
    counts: NgramCounts, steps: DataFrame, word_candidates: DataFrame
) -> DataFrame:
    """Return candidates for adjacent tokens that occur in the corpus as a bigram (with ``n2``) or within a trigram."""
    stack_expr = "stack(2, true, w1, w2, false, w2, w3) AS (begins, w2, w3)"
    word_pairs = (
        counts.table.filter("n > 1")
        .selectExpr("n", "total", stack_expr)
        .filter("w3 IS NOT NULL")
    )
    agg_exprs = [
        "max(IF(n = 2, total, NULL)) AS n2",
        "max(n = 3 AND begins) AS is_context",
        "max(NOT begins) AS is_suffix",
    ]
    known_bigrams = materialize(
        word_pairs.groupBy(*SUFFIX_COLUMNS).agg(*map(expr, agg_exprs))
    )
    observed = materialize(steps.filter("t2 IS NOT NULL").select("t2", "t3").distinct())
    prefixes = word_candidates.selectExpr("t3 AS t2", "w3 AS w2", "n1 AS c1")
    return extend_candidates(observed, prefixes, word_candidates, known_bigrams, ["w2"])


def _trigram_candidates(
    counts: NgramCounts, steps: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return candidates for token triples that are known trigrams. Only overlapping ``pairs`` need a lookup."""
    observed = materialize(
        steps.filter("t1 IS NOT NULL").select(*_TOKEN_COLUMNS).distinct()
    )
    prefixes = pairs.filter("is_context").selectExpr(
        "t2 AS t1",
        "t3 AS t2",
        "w2 AS w1",
        "w3 AS w2",
        "n1 AS c1",
        "coalesce(n2, 0) AS c2",
    )
    suffixes = pairs.filter("is_suffix").select("t2", "t3", *SUFFIX_COLUMNS, "n1")
    with_prefixes = materialize(
        look_up(observed, prefixes, ["t1", "t2"], "inner", spread_by=["t3"])
    )
    candidates = materialize(
        look_up(
            with_prefixes, suffixes, ["t2", "t3", "w2"], "inner", spread_by=["t1", "w1"]
        )
    )
    return look_up(
        candidates,
        counts.of(*WORD_COLUMNS, total="n3"),
        WORD_COLUMNS,
        "inner",
        spread_by=_TOKEN_COLUMNS,
    )


def extend_candidates(
    observed: DataFrame,
    firsts: DataFrame,
    word_candidates: DataFrame,
    known_ngrams: DataFrame,
    context_columns: Sequence[str],
) -> DataFrame:
    """Return candidates for ``observed`` token sequences found in ``known_ngrams``, with all four inputs' columns.

    ``firsts`` maps all but the last token to candidate words in ``context_columns``, and ``word_candidates`` maps the
    last token ``t3`` to ``w3``. Candidates that are not a prefix or suffix of any n-gram are pruned first. To avoid a
    cross product, each prefix is then joined to the smaller set: its known continuations or the last token's candidates.
    """
    continuation_counts = materialize(
        known_ngrams.groupBy(*context_columns).agg(count("*").alias("followers"))
    )
    suffixes = materialize(
        word_candidates.join(known_ngrams.select("w3").distinct(), "w3")
    )
    candidate_counts = materialize(
        suffixes.groupBy("t3").agg(count("*").alias("choices"))
    )
    prefixes = materialize(firsts.join(continuation_counts, list(context_columns)))

    prefix_columns = [column for column in observed.columns if column != "t3"]
    with_counts = look_up(
        observed, candidate_counts, ["t3"], "inner", spread_by=observed.columns
    )
    paths = materialize(
        look_up(
            with_counts,
            prefixes,
            prefix_columns,
            "inner",
            spread_by=observed.columns,
            census=observed,
        )
    )
    path_columns = [*observed.columns, *context_columns]

    max_candidates = candidate_counts.agg(F.max("choices")).first()[0] or 0
    low_fanout_ngrams = look_up(
        known_ngrams,
        continuation_counts.filter(col("followers") <= max_candidates),
        context_columns,
        "left_semi",
        spread_by=["w3"],
    )
    by_continuation = look_up(
        paths.filter("followers <= choices"),
        materialize(low_fanout_ngrams),
        context_columns,
        "inner",
        spread_by=path_columns,
    )
    by_candidate = look_up(
        paths.filter("followers > choices"),
        suffixes,
        ["t3"],
        "inner",
        spread_by=path_columns,
    )
    continuation_matches = look_up(
        by_continuation, suffixes, ["t3", "w3"], "inner", spread_by=path_columns
    )
    candidate_matches = look_up(
        by_candidate,
        known_ngrams,
        [*context_columns, "w3"],
        "inner",
        spread_by=path_columns,
    )
    return continuation_matches.unionByName(candidate_matches).drop(
        "followers", "choices"
    )


def split_unknown_tokens(
    counts: NgramCounts, passages: DataFrame, words: WordFilter
) -> DataFrame:
    """Segment each unknown token into known words, maximizing the product of their unigram probabilities.

    Single-letter words are substrings of many tokens and become hot keys, so the lookup uses a skew-aware join.
    """
    observed = passages.select(explode(tokens(col("text"))).alias("token"))
    token_counts = filter_without_pushdown(
        observed.groupBy("token").agg(count("*").alias("occurrences")),
        words.is_good("token"),
    )
    with_ids = filter_unknown_words(token_counts, counts, "token").withColumn(
        "token_id", monotonically_increasing_id()
    )
    unknown_tokens = materialize(with_ids)
    vocabulary = counts.of("piece").filter("total > 0")
    word_lengths = vocabulary.agg(collect_set(length("piece"))).scalar()
    substrings = (
        unknown_tokens.withColumn("lengths", word_lengths)
        .withColumn("letters", explode("lengths"))
        .filter("letters < length(token)")
        .withColumn("start", expr("explode(sequence(0, length(token) - letters))"))
        .selectExpr(
            "token_id",
            "start",
            "start + letters AS end",
            "substring(token, start + 1, letters) AS piece",
        )
    )
    costs = counts.attach_corpus_total(vocabulary).selectExpr(
        "piece", "ln(c0 / total) AS cost"
    )
    known_segments = look_up(
        substrings, costs, ["piece"], "inner", spread_by=["token_id", "start"]
    )
    segments_by_token = known_segments.groupBy("token_id").agg(
        expr("collect_list(struct(start, end, cost)) AS found")
    )
    segmented = unknown_tokens.join(segments_by_token, "token_id").withColumn(
        "best", min_cost_split(col("token"), col("found"))
    )
    return filter_without_pushdown(segmented, isnotnull("best.pieces")).select(
        "token", "occurrences", "best.*"
    )
