"""Keystroke counts for typing a text with autocomplete suggestions shown before every letter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from gramloom.functions.text import tokens
from gramloom.operators.groups import top_k_per_group
from gramloom.operators.lookups import look_up
from gramloom.operators.model import CONTEXT_COLUMNS, continuation_sort_order
from gramloom.operators.running_text import good_windows
from gramloom.operators.tuning import filter_without_pushdown
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

_INITIAL_PREFIX_LENGTHS = 4


def count_keystrokes(
    model: DataFrame, passages: DataFrame, words: WordFilter, k: int
) -> DataFrame:
    """Count each passage's valid ``words``, their ``letters``, and the minimum ``keystrokes`` needed to type them.

    A keystroke either types a letter or accepts one of the top ``k`` continuations matching the typed prefix.
    """
    windows = materialize(good_windows(passages, words, "passage_id"))
    trigram_savings = materialize(
        _count_saved_keystrokes(
            materialize(model), windows.select(*WORD_COLUMNS).distinct(), k
        )
    )
    window_savings = look_up(
        windows,
        trigram_savings,
        WORD_COLUMNS,
        "inner",
        spread_by=["passage_id", "position"],
    )
    passage_words = passages.select(
        "passage_id", explode(tokens(col("text"))).alias("word")
    )
    valid_words = filter_without_pushdown(passage_words, words.is_good("word"))
    partial_counts = (
        passages.selectExpr(
            "passage_id", "0 AS words", "0 AS letters", "0 AS keystrokes"
        )
        .union(
            valid_words.selectExpr("passage_id", "1", "length(word)", "length(word)")
        )
        .union(window_savings.selectExpr("passage_id", "0", "0", "-saved"))
    )
    return partial_counts.groupBy("passage_id").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _count_saved_keystrokes(model: DataFrame, trigrams: DataFrame, k: int) -> DataFrame:
    """Count the keystrokes ``saved`` by autocompleting each trigram's last word, omitting trigrams that save none.

    Most words are suggested after a few letters, so prefix lengths are searched in ranges that double in size. Each
    round covers only unresolved words and their competing candidates, which avoids exploding long words into all prefixes.
    """
    candidates = model
    unresolved = materialize(
        model.join(trigrams, list(WORD_COLUMNS), "left_semi").select(*WORD_COLUMNS)
    )
    savings = unresolved.withColumn("saved", lit(0)).limit(0)
    min_length = 0
    while not unresolved.isEmpty():
        max_length = 2 * min_length + _INITIAL_PREFIX_LENGTHS - 1
        prefix_expr = f"left(w3, {min_length}) AS stem"
        prefixes = materialize(
            unresolved.selectExpr(*CONTEXT_COLUMNS, prefix_expr).distinct()
        )
        candidates = look_up(
            candidates.selectExpr("*", prefix_expr),
            prefixes,
            prefixes.columns,
            "left_semi",
            spread_by=["w3"],
        )
        candidates = materialize(candidates.drop("stem"))
        with_lengths = materialize(
            unresolved.join(
                _find_min_prefix_lengths(candidates, min_length, max_length, k),
                list(WORD_COLUMNS),
                "left",
            )
        )
        savings = savings.union(
            with_lengths.selectExpr(
                *WORD_COLUMNS, "length(w3) - typed - 1 AS saved"
            ).filter("saved > 0")
        )
        unresolved = with_lengths.filter(
            f"typed IS NULL AND length(w3) > {max_length + 2}"
        ).drop("typed")
        min_length = max_length + 1
    return savings


def _find_min_prefix_lengths(
    model: DataFrame, min_length: int, max_length: int, k: int
) -> DataFrame:
    """Find the minimum prefix length (``typed``) in the given range that puts each continuation in the top ``k``."""
    lengths = expr(f"explode(sequence({min_length}, least(length(w3), {max_length})))")
    prefixed = model.withColumn("typed", lengths).withColumn(
        "prefix", expr("left(w3, typed)")
    )
    suggestions = top_k_per_group(
        prefixed, [*CONTEXT_COLUMNS, "prefix"], continuation_sort_order(), k
    )
    return suggestions.groupBy(*WORD_COLUMNS).agg(F.min("typed").alias("typed"))
