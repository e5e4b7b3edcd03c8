"""Phrase generation from contexts. Each function takes a model and uses only continuations with positive ``p``.

A partial phrase keeps its last two words in ``w1`` and ``w2``, so appending a word is a join on the context.
Phrases converge as they grow, so the join key can become arbitrarily skewed even if it starts out uniform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, lit, pmod, xxhash64

from gramloom.functions.numbers import integer_quotient
from gramloom.operators.groups import (
    aggregate_groups,
    running_totals,
    top_k_per_group,
    with_group_aggregates,
)
from gramloom.operators.lookups import SkewAwareJoiner, look_up
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    SUFFIX_COLUMNS,
    best_continuations,
    continuation_sort_order,
)
from gramloom.operators.tuning import can_broadcast
from gramloom.sources.scratch import materialize

# Integer sampling weight of a context's most likely word. Other words are scaled proportionally.
_WEIGHT_SCALE = 2**32


def generate_greedy_phrases(model: DataFrame, length: int) -> DataFrame:
    """Extend every context by appending the most likely word up to ``length`` times.

    The continuation depends only on the last two words, so one join can concatenate two half-length phrases.
    This path doubling makes the number of joins logarithmic in ``length``.
    """
    _require_positive(length=length)
    single_step = materialize(
        best_continuations(model.filter("p > 0")).selectExpr(
            *CONTEXT_COLUMNS,
            "struct(w3 AS phrase, 1 AS added, p AS probability, w2 AS w1, w3 AS w2) AS path",
        )
    )
    phrases = single_step
    for bit in f"{length:b}"[1:]:
        half_paths = phrases if phrases is single_step else materialize(phrases)
        phrases = _concat_paths(half_paths, half_paths)
        if bit == "1":
            phrases = _concat_paths(materialize(phrases), single_step)
    return phrases.select(
        *CONTEXT_COLUMNS, "path.phrase", "path.added", "path.probability"
    )


def _concat_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Append to each head path the tail that starts where it ends, if any. Both inputs must be materialized."""
    heads_by_end = heads.selectExpr(
        "struct(w1, w2) AS start", "path AS head", "path.w1", "path.w2"
    )
    concat_expr = """struct(concat(head.phrase, ' ', path.phrase) AS phrase, head.added + path.added AS added,
                     head.probability * path.probability AS probability, path.w1 AS w1, path.w2 AS w2)"""
    joined = look_up(heads_by_end, tails, CONTEXT_COLUMNS, spread_by=["start"])
    return joined.selectExpr(
        "start.*", f"IF(path IS NULL, head, {concat_expr}) AS path"
    )


def beam_search(
    model: DataFrame, start_contexts: DataFrame, length: int, width: int
) -> DataFrame:
    """Return the top ``width`` phrases of exactly ``length`` words for each ``pair_id`` in ``start_contexts``.

    Only a context's top ``width`` words can enter the beam, so the model is pruned to those before joining.
    """
    _require_positive(length=length, width=width)
    transitions = materialize(
        top_k_per_group(
            model.filter("p > 0"), CONTEXT_COLUMNS, continuation_sort_order(), width
        ).drop("rank")
    )
    beam = start_contexts.selectExpr(
        "pair_id",
        *CONTEXT_COLUMNS,
        "CAST(NULL AS STRING) AS phrase",
        "1D AS probability",
    )
    is_broadcastable = can_broadcast(start_contexts)
    for _ in range(length):
        candidates = (
            beam.join(transitions, CONTEXT_COLUMNS)
            if is_broadcastable
            else _join_transitions(
                beam, transitions, CONTEXT_COLUMNS, "inner", "pair_id"
            )
        )
        extended = candidates.selectExpr(
            "pair_id",
            "w2 AS w1",
            "w3 AS w2",
            "concat_ws(' ', phrase, w3) AS phrase",
            "probability * p AS probability",
        )
        beam = top_k_per_group(
            extended, ["pair_id"], [desc("probability"), "phrase"], width
        )
    return beam.select("pair_id", "rank", "phrase", "probability")


def sample_phrases(model: DataFrame, length: int, seed: int) -> DataFrame:
    """Extend every context by sampling up to ``length`` words, weighted by probability.

    Each draw is a hash of the seed, starting context and step, and all sums use integers, so the output is
    deterministic regardless of partitioning or task retries.
    """
    _require_positive(length=length)
    distributions, intervals = _build_sampling_tables(
        materialize(model.filter("p > 0"))
    )
    walks = distributions.selectExpr(
        "struct(w1, w2) AS start",
        "CAST(NULL AS STRING) AS phrase",
        *CONTEXT_COLUMNS,
        "urn",
    )
    for step in range(length):
        draw = pmod(xxhash64(lit(seed), lit(step), "start"), col("urn.tickets"))
        with_draws = walks.withColumns(
            {"ticket": draw, "slot": integer_quotient(draw, col("urn.slot_width"))}
        )
        candidates = _join_transitions(
            with_draws, intervals, [*CONTEXT_COLUMNS, "slot"], "left", "start"
        )
        walks = candidates.filter(
            "ticket IS NULL OR ticket BETWEEN first AND last"
        ).selectExpr(
            "start",
            "concat_ws(' ', phrase, w3) AS phrase",
            "IF(next_urn IS NULL, start.w1, w2) AS w1",
            "IF(next_urn IS NULL, start.w2, w3) AS w2",
            "next_urn AS urn",
        )
    return walks.select("start.*", "phrase")


def _join_transitions(
    phrases: DataFrame,
    transitions: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_column: str,
) -> DataFrame:
    """Join phrases to the materialized ``transitions``, salting hot keys by ``salt_column``.

    Phrases are materialized before a shuffle join, since hot key detection would otherwise recompute all earlier steps.
    """
    return look_up(
        phrases if can_broadcast(transitions) else materialize(phrases),
        transitions,
        keys,
        how,
        spread_by=[salt_column],
    )


def _build_sampling_tables(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build each context's distribution summary and each continuation's cumulative weight interval.

    The summary (``urn``) holds the total weight and bucket width, and an interval spans ``first`` to ``last``.
    A context's weight range is split into as many buckets (``slot``) as it has words, and a word is replicated to
    every bucket its interval overlaps. A draw scans one bucket, which averages two words regardless of context size.
    A finished walk has a null ``urn`` and is reset to its starting context so that finished walks do not cause skew.
    """
    with_max_p = with_group_aggregates(
        model, CONTEXT_COLUMNS, F.max("p").alias("top_p")
    )
    weight = ceil(expr("p / top_p") * _WEIGHT_SCALE)
    weighted = materialize(
        with_max_p.select(*CONTEXT_COLUMNS, "w3", weight.alias("weight"))
    )
    distribution_expr = expr(
        "struct(sum(weight) AS tickets, sum(weight) DIV count(*) + 1 AS slot_width) AS urn"
    )
    distributions = materialize(
        aggregate_groups(weighted, CONTEXT_COLUMNS, distribution_expr)
    )
    joiner = SkewAwareJoiner(weighted, CONTEXT_COLUMNS, SUFFIX_COLUMNS)
    weight_columns = {"end": col("weight")}
    cumulative = running_totals(
        joiner.look_up(weighted, distributions, CONTEXT_COLUMNS),
        CONTEXT_COLUMNS,
        ["w3"],
        weight_columns,
        census=weighted,
    )
    intervals = joiner.look_up(
        cumulative,
        distributions.toDF(*SUFFIX_COLUMNS, "next_urn"),
        SUFFIX_COLUMNS,
        "left",
    ).selectExpr(
        *CONTEXT_COLUMNS,
        "w3",
        "next_urn",
        "end - weight AS first",
        "end - 1 AS last",
        "explode(sequence((end - weight) DIV urn.slot_width, (end - 1) DIV urn.slot_width)) AS slot",
    )
    return distributions, materialize(intervals)


def _require_positive(**parameters: int) -> None:
    for name, value in parameters.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1")
