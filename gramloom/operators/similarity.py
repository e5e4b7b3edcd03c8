"""Word similarity based on shared followers (the words that follow a word in bigrams)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    log1p,
    monotonically_increasing_id,
    rint,
    sequence,
)

from gramloom.operators.counts import NgramCounts
from gramloom.operators.groups import (
    top_k_multistage,
    top_k_per_group,
    with_group_aggregates,
)
from gramloom.operators.lookups import block_join, look_up
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.sources.scratch import materialize

# Follower sets up to this size stay in one chunk; larger sets are split into chunks of roughly this size at most.
_CHUNK_SIZE = 32

# The 64-bit columns that form a chunk's bitmap signature. Each follower sets one bit.
_SIGNATURE_COLUMNS = [f"bits_{index}" for index in range(3)]


def nearest_by_cosine(counts: NgramCounts, query_words: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest words to each ``word`` in ``query_words`` by cosine of log-scaled follower counts.

    Dot products are summed over shared followers only, so the cost is linear in the number of bigrams for a given
    list of words. Words with the same single follower tie in every comparison, so only the first ``k + 1`` in byte
    order can rank (one may be the query word itself). Pruning the rest limits join fan-out on common followers.
    """
    weights = (
        counts.of("neighbour", "follower")
        .filter("total > 0")
        .withColumn("value", log1p("total"))
    )
    norm = expr("sqrt(sum(value * value)) AS norm")
    size = count("*").alias("size")
    with_norms = with_group_aggregates(weights, ["neighbour"], norm, size)
    vectors = materialize(
        with_norms.selectExpr("neighbour", "follower", "value / norm AS value", "size")
    )
    query_side = vectors.selectExpr(
        "neighbour AS word", "follower", "value AS asked_value"
    )
    query_vectors = materialize(
        look_up(query_side, query_words, ["word"], "left_semi", spread_by=["follower"])
    )
    top_singletons = top_k_per_group(
        vectors.filter("size = 1"), ["follower"], ["neighbour"], k + 1
    ).drop("rank")
    cosines = (
        block_join(
            materialize(vectors.filter("size > 1").union(top_singletons)),
            query_vectors,
            "follower",
        )
        .filter("word != neighbour")
        .groupBy("word", "neighbour")
        .agg(expr("sum(value * asked_value) AS cosine"))
    )
    # Treat cosines equal to nine decimal places as ties, since the last digits depend on summation order.
    top = top_k_multistage(
        cosines, ["word"], [rint(col("cosine") * 1e9).desc(), "neighbour"], k
    )
    return top.select("word", "rank", "neighbour", "cosine")


def pairs_by_jaccard(
    counts: NgramCounts, threshold: float, min_followers: int
) -> DataFrame:
    """Return all word pairs whose follower sets have a ``jaccard`` similarity of at least ``threshold``.

    This is an exact similarity join using prefix and positional filtering (Xiao et al., 2008). With each set sorted
    rarest follower first, enough followers must remain in both sets after the first shared one. Most candidates are
    false positives, so they are filtered in the join task and the rejected pairs are never shuffled.

    Small sets are compared directly. Larger sets are hash-partitioned into chunks by follower: two sets can reach the
    threshold only if their chunks in some bucket do, so the full intersection is counted only for those pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with_sizes = with_group_aggregates(
        counts.of("word", "follower").drop("total"), ["word"], count("*").alias("size")
    )
    members = materialize(with_sizes.filter(col("size") >= min_followers))
    chunks = materialize(_build_follower_chunks(members, min_jaccard))
    pair_cols = ["small_word", "large_word", "small_size", "large_size"]

    small_pairs = _find_candidate_chunk_pairs(
        chunks.filter("level = 0"), min_jaccard, "followers"
    )
    intersections = small_pairs.select(
        *pair_cols,
        "key",
        array_intersect("small_followers", "large_followers").alias("common"),
    )
    deduplicated = filter_without_pushdown(
        intersections, expr("get(common, 0) = key.follower")
    )
    small_set_overlaps = deduplicated.select(
        *pair_cols, F.size("common").alias("shared")
    )

    large_pairs = materialize(
        _find_candidate_chunk_pairs(chunks.filter("level > 0"), min_jaccard)
        .select(*pair_cols)
        .distinct()
    )
    large_set_overlaps = (
        block_join(
            large_pairs,
            members.selectExpr("word AS small_word", "follower"),
            "small_word",
        )
        .join(
            members.selectExpr("word AS large_word", "follower"),
            ["large_word", "follower"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
    )
    overlaps = small_set_overlaps.union(large_set_overlaps)
    return overlaps.filter(
        _meets_jaccard_threshold("shared", "small_size + large_size", min_jaccard)
    ).selectExpr(
        "least(small_word, large_word) AS word_a",
        "greatest(small_word, large_word) AS word_b",
        "shared / (small_size + large_size - shared) AS jaccard",
    )


def _meets_jaccard_threshold(
    overlap: str, size_sum: str, threshold: Fraction
) -> Column:
    """Check whether two sets sharing ``overlap`` members reach the Jaccard ``threshold``, using integer arithmetic."""
    return expr(
        f"({overlap}) * {threshold.numerator + threshold.denominator}L >= ({size_sum}) * {threshold.numerator}L"
    )


def _build_follower_chunks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each word's follower IDs into 2 ** ``level`` chunks, each sorted rarest first and given a signature.

    A pair is compared at the ``own_level`` of its larger set, so a word is also chunked at the levels of any larger
    sets it could match.
    """

    def level_for_size(size: str) -> Column:
        return expr(
            f"IF({size} <= {_CHUNK_SIZE}, 0, length(bin(({size} - 1) DIV {_CHUNK_SIZE})))"
        )

    frequencies = members.groupBy("follower").agg(count("*").alias("popularity"))
    follower_ids = materialize(
        frequencies.withColumn("number", monotonically_increasing_id())
    )
    levels = sequence(
        level_for_size("size"),
        level_for_size(
            f"size * {threshold.denominator} DIV {threshold.numerator or 1}"
        ),
    )
    bit = f"pmod(hash(number), {64 * len(_SIGNATURE_COLUMNS)})"
    signature_exprs = (
        f"bit_or(IF({bit} DIV 64 = {index}, shiftleft(1L, {bit} % 64), 0)) AS {name}"
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    )
    followers_expr = (
        "sort_array(collect_list(struct(popularity, number))).number AS followers"
    )
    return (
        look_up(members, follower_ids, ["follower"], "inner", spread_by=["word"])
        .withColumn("level", explode(levels))
        .groupBy(
            "word",
            "size",
            "level",
            expr("pmod(xxhash64(number), 1L << level) AS piece"),
        )
        .agg(*map(expr, (followers_expr, *signature_exprs)))
        .withColumn("own_level", level_for_size("size"))
    )


def _find_candidate_chunk_pairs(
    chunks: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Return candidate chunk pairs of a ``small_word`` and a ``large_word``, one row per shared prefix ``key``.

    Each differing signature bit implies a follower that is in only one of the chunks, which bounds their overlap.
    """
    columns = ["word", "size", "length", "rest", *_SIGNATURE_COLUMNS, *extra_cols]
    prefixes = (
        chunks.selectExpr(
            "*",
            "size(followers) AS length",
            "posexplode(followers) AS (place, follower)",
        )
        .selectExpr("*", "length - place AS rest", "struct(level, follower) AS key")
        .filter(_meets_jaccard_threshold("rest", "rest + length", threshold))
    )

    def build_join_side(name: str, condition: Column) -> DataFrame:
        return prefixes.filter(condition).selectExpr(
            "key", *(f"{column} AS {name}_{column}" for column in columns)
        )

    # The shorter prefix applies only to unsplit sets, since only they are guaranteed to be no longer than the other side.
    small_side = build_join_side(
        "small",
        expr("level > 0") | _meets_jaccard_threshold("rest", "2 * length", threshold),
    )
    length_sum = "small_length + large_length"
    hamming = " + ".join(
        f"bit_count(small_{name} ^ large_{name})" for name in _SIGNATURE_COLUMNS
    )
    return (
        block_join(
            build_join_side("large", expr("level = own_level")), small_side, "key"
        )
        .filter(
            _meets_jaccard_threshold(
                f"least(small_rest, large_rest, ({length_sum} - ({hamming})) >> 1)",
                length_sum,
                threshold,
            )
        )
        .filter(
            _meets_jaccard_threshold("small_size", "small_size + large_size", threshold)
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small_word < large_word)"
        )
    )
