"""Matching of words at edit distance 1 (one insertion, deletion or substitution).

Two different words are one edit apart if and only if they share a *pattern*: a word with a wildcard (a space)
replacing one letter or inserted at one position. A pattern matches at most one word per letter of the alphabet, plus
the word without the wildcard, so joining on patterns finds all neighbours without hot keys or comparing unrelated words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, sha2, when

from gramloom.operators.counts import NgramCounts
from gramloom.operators.graphs import connected_components
from gramloom.operators.groups import argmax, with_group_aggregates
from gramloom.operators.lookups import look_up
from gramloom.operators.model import (
    CONTEXT_COLUMNS,
    best_continuations,
    compute_trigram_probabilities,
)
from gramloom.operators.running_text import good_windows
from gramloom.operators.tuning import broadcast_if_small, get_shuffle_partitions
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

_DIGEST_LENGTH = 64


def _max_matchable_length(words: DataFrame) -> int:
    """Return an upper bound on the length of words in a single-column DataFrame that can be one edit from another.

    Pattern generation is quadratic in word length, so this bound lets callers skip extremely long outliers.
    """
    lengths = (
        words.toDF("word")
        .distinct()
        .selectExpr("explode(array(length(word), length(word) + 1)) AS letters")
    )
    return (
        lengths.groupBy("letters")
        .count()
        .filter("count > 1")
        .agg(F.max("letters"))
        .first()[0]
        or 0
    )


def _compact_key(text: Column) -> Column:
    """Return a bounded-size key: the text if short, else its SHA-256, which is too long to collide with short text."""
    return when(length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _build_edit_patterns(words: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return compact keys for the distinct words and their patterns. Even positions insert, odd positions substitute."""
    distinct = words.select(column).filter(length(column) <= max_length).distinct()
    keyed = distinct.repartition(get_shuffle_partitions(words.sparkSession)).withColumn(
        "handle", _compact_key(col(column))
    )
    positions = keyed.withColumn(
        "place", expr(f"explode(sequence(0, 2 * length({column})))")
    )
    patterns = positions.selectExpr(
        "handle", f"overlay({column}, ' ', int(place DIV 2) + 1, place % 2) AS pattern"
    )
    return patterns.select(
        col("handle").alias(column), _compact_key(col("pattern")).alias("pattern")
    )


def _resolve_compact_keys(compact_keys: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the compact keys in every column with the original words from the single-column ``words``."""
    long_words = (
        words.toDF("spelling").filter(length("spelling") >= _DIGEST_LENGTH).distinct()
    )
    key_lookup = broadcast_if_small(
        materialize(long_words.withColumn("handle", _compact_key(col("spelling"))))
    )
    resolved = compact_keys
    for column in compact_keys.columns:
        resolved = resolved.join(
            key_lookup.withColumnRenamed("handle", column), column, "left"
        )
        resolved = resolved.withColumn(column, coalesce("spelling", column)).drop(
            "spelling"
        )
    return resolved.select(*compact_keys.columns)


def one_edit_neighbours(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pair each ``word`` in ``words`` with every ``neighbour`` in ``dictionary`` one edit away; both have one column."""
    max_length = _max_matchable_length(words.union(dictionary))
    query_patterns = _build_edit_patterns(words.toDF("word"), "word", max_length)
    dictionary_patterns = _build_edit_patterns(
        dictionary.toDF("neighbour"), "neighbour", max_length
    )
    # Force a sort-merge join: the planner sizes the exploded patterns like their input words and would broadcast them.
    matches = query_patterns.join(dictionary_patterns.hint("merge"), "pattern").filter(
        "word != neighbour"
    )
    return _resolve_compact_keys(
        matches.select("word", "neighbour").distinct(), words.union(dictionary)
    )


def filter_unknown_words(df: DataFrame, counts: NgramCounts, column: str) -> DataFrame:
    """Return the rows whose word in ``column`` has no positive count."""
    return look_up(
        df,
        counts.of(column).filter("total > 0"),
        [column],
        "left_anti",
        spread_by=df.columns,
    )


def propose_corrections(
    counts: NgramCounts, passages: DataFrame, word_filter: WordFilter
) -> DataFrame:
    """For each unknown word, return the most probable word one edit away, given the two preceding words."""
    windows = good_windows(passages, word_filter, "passage_id")
    unknown = windows.selectExpr(
        "passage_id", "position + 2 AS position", *CONTEXT_COLUMNS, "w3 AS word"
    )
    unknown = materialize(filter_unknown_words(unknown, counts, "word"))
    neighbours = one_edit_neighbours(
        unknown.select("word"), counts.of(*WORD_COLUMNS).select("w3")
    ).toDF("word", "w3")
    query_keys = [*CONTEXT_COLUMNS, "word"]
    queries = unknown.select(*query_keys).distinct()
    candidates = look_up(
        queries,
        materialize(neighbours),
        ["word"],
        "inner",
        spread_by=CONTEXT_COLUMNS,
        census=unknown,
    )
    observed = counts.attach(candidates, "n3", *WORD_COLUMNS, required=True)
    best = materialize(
        best_continuations(
            compute_trigram_probabilities(counts, observed).filter("p > 0"), query_keys
        )
    )
    corrected = look_up(
        unknown, best, query_keys, "inner", spread_by=["passage_id", "position"]
    )
    return corrected.selectExpr(
        "passage_id", "position", "word", "w3 AS correction", "p"
    )


def group_spelling_variants(counts: NgramCounts, min_length: int) -> DataFrame:
    """Group words of at least ``min_length`` letters into connected components of one-edit variants.

    Each word is returned with its group's most frequent word (``head``), size and total count. Words that share a
    pattern are all mutual neighbours, so an edge from each to the smallest is enough to connect them.
    """
    words = counts.of("word").filter(length("word") >= min_length)
    patterns = _build_edit_patterns(
        words, "word", _max_matchable_length(words.select("word"))
    )
    edges = patterns.select(
        "word", F.min("word").over(Window.partitionBy("pattern")).alias("smallest")
    )
    components = connected_components(edges).toDF("handle", "root")
    with_components = words.withColumn("handle", _compact_key(col("word"))).join(
        components, "handle", "left"
    )
    grouped = materialize(
        with_components.withColumn("root", coalesce("root", "handle"))
    )
    return with_group_aggregates(
        grouped,
        ["root"],
        argmax("word", col("total")).alias("head"),
        count("*").alias("members"),
        F.sum("total").alias("group_total"),
    ).select("word", "head", "members", "group_total")
