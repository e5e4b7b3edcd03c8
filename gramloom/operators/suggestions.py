"""Word suggestions: next-word completion for a context and typed prefix, and middle-word prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    lead,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from gramloom.operators.counts import NgramCounts
from gramloom.operators.groups import (
    aggregate_groups,
    top_k_per_group,
    top_k_with_total,
)
from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    best_continuations,
    continuation_sort_order,
    probabilities,
)
from gramloom.sources.scratch import materialize

QUERY_KEY_COLUMNS = [*CONTEXT_COLUMNS, "typed"]


def _collect_by_rank(word_col: str) -> Column:
    """Aggregate a group's words into an array ordered by rank. The group must already be limited to its top ranks."""
    return sort_array(collect_list(struct("rank", word_col))).getField(word_col)


def build_prefix_index(model: DataFrame, k: int, max_prefix: int) -> DataFrame:
    """Return the top ``k`` ``words`` for every context and ``prefix`` of up to ``max_prefix`` letters."""
    lengths = explode(sequence(lit(0), least(length("w3"), lit(max_prefix))))
    prefixed = model.withColumn("letters", lengths).selectExpr(
        *model.columns, "left(w3, letters) AS prefix"
    )
    keys = [*CONTEXT_COLUMNS, "prefix"]
    top = top_k_with_total(prefixed, keys, item="w3", score="p", k=k, weight=lit(1))
    rank_window = Window.partitionBy(*keys).orderBy(*continuation_sort_order())
    with_words = top.withColumn(
        "words", array(*(lead("w3", offset).over(rank_window) for offset in range(k)))
    )
    return with_words.filter("rank = 1").selectExpr(
        *keys, "group_total AS candidates", "array_compact(words) AS words"
    )


def top_middle_words(trigrams: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent middle words for each pattern ``w1 * w3``, with their ``share`` of its total."""
    observed = trigrams.filter("total > 0").select("w1", "w2", "w3", "total")
    top = top_k_with_total(
        observed, ["w1", "w3"], item="w2", score="total", k=k, weight=col("total")
    )
    return top.selectExpr(
        "w1", "w3", "rank", "w2", "total", "total / group_total AS share"
    )


def _select_query_keys(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id", *CONTEXT_COLUMNS, "coalesce(typed, '') AS typed"
    )


def explode_requested_prefixes(
    candidates: DataFrame, queries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode each candidate ``w3`` into its prefixes, as ``typed``, for the prefix lengths requested with its keys.

    This turns a "starts with" match into an equi-join, avoiding a cross product of requests and words on hot contexts.
    A 64-bit Bloom filter of the requested prefixes drops most unrequested ones, with no false negatives.
    Both inputs are read more than once and should be materialized.
    """
    bit = expr("shiftleft(1L, pmod(hash(typed), 64))")
    summary = struct(
        collect_set(length("typed")).alias("lengths"), bit_or(bit).alias("bits")
    ).alias("asked")
    if keys:
        prefix_filters = aggregate_groups(queries, keys, summary)
        candidates = SkewAwareJoiner(candidates, keys).look_up(
            candidates, prefix_filters, keys, sized_as=queries
        )
    else:
        candidates = candidates.withColumn("asked", queries.agg(summary).scalar())
    with_lengths = candidates.withColumn("letters", explode("asked.lengths")).filter(
        "letters <= length(w3)"
    )
    prefixed = with_lengths.withColumn("typed", expr("left(w3, letters)"))
    return prefixed.filter(col("asked.bits").bitwiseAND(bit) != 0).drop(
        "asked", "letters"
    )


def best_suggestions(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the most probable continuation matching each request's typed prefix, or nulls if there is none."""
    queries = _select_query_keys(requests)
    suggestions = best_continuations(
        explode_requested_prefixes(model, queries, CONTEXT_COLUMNS), QUERY_KEY_COLUMNS
    )
    results = SkewAwareJoiner(queries, QUERY_KEY_COLUMNS).join(
        queries, suggestions, QUERY_KEY_COLUMNS, "left"
    )
    return results.selectExpr("request_id", "w3 AS suggestion", "p")


def suggestions_with_fallback(
    counts: NgramCounts, requests: DataFrame, k: int
) -> DataFrame:
    """Suggest up to ``k`` words per request, backing off from trigrams (``level`` 3) to bigrams (2) and unigrams (1).

    A level is used only when the higher levels yield fewer than ``k`` words in total, so its own top ``k``
    always suffice after deduplication.
    """
    queries = materialize(_select_query_keys(requests).distinct())
    levels = {
        "level_3": (
            materialize(probabilities(counts)).withColumnRenamed("p", "score"),
            CONTEXT_COLUMNS,
        ),
        "level_2": (counts.of("w2", "w3", total="score"), ["w2"]),
        "level_1": (counts.of("w3", total="score"), []),
    }
    results = queries
    joiner = SkewAwareJoiner(
        queries, *([*keys, "typed"] for _, keys in levels.values())
    )
    for level, (candidates, keys) in levels.items():
        join_keys = [*keys, "typed"]
        top = top_k_per_group(
            explode_requested_prefixes(candidates, queries, keys),
            join_keys,
            [desc("score"), "w3"],
            k,
        )
        suggestions = aggregate_groups(
            top, join_keys, _collect_by_rank("w3").alias(level)
        )
        results = joiner.join(results, suggestions, join_keys, "left")
        results = results.withColumn(level, expr(f"coalesce({level}, array())"))
    merged = F.slice(array_distinct(concat(*levels)), 1, k)
    return results.select("*", posexplode(merged).alias("index", "word")).selectExpr(
        "request_id",
        "index + 1 AS rank",
        "word",
        "CASE WHEN array_contains(level_3, word) THEN 3 WHEN array_contains(level_2, word) THEN 2 ELSE 1 END AS level",
    )
