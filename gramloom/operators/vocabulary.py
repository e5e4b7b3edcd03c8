"""Build a vocabulary, encode counts by word ID, and find stop word candidates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from gramloom.operators.counts import NgramCounts
from gramloom.operators.groups import global_running_totals
from gramloom.operators.lookups import look_up
from gramloom.operators.words import MAX_ORDER, WORD_COLUMNS

UNKNOWN_WORD_ID = 0
NO_WORD_ID = -1

_ID_COLUMNS = ("id1", "id2", "id3")


def build_vocabulary(counts: NgramCounts, min_count: int = 1) -> DataFrame:
    """Assign a 1-based ``word_id``, by descending count, to each word that occurs at least ``min_count`` times.

    ``share`` is the word's fraction of the corpus, and ``coverage`` is the cumulative share up to and including it.
    """
    words = counts.of("word").filter(col("total") >= min_count)
    running_sums = {"word_id": lit(1), "covered": col("total")}
    ranked = global_running_totals(words, [desc("total"), "word"], running_sums)
    return counts.attach_corpus_total(ranked).selectExpr(
        "word", "word_id", "total", "total / c0 AS share", "covered / c0 AS coverage"
    )


def encode_counts(counts: NgramCounts, vocabulary: DataFrame) -> DataFrame:
    """Aggregate counts by word IDs ``id1`` to ``id3``, mapping out-of-vocabulary words to ``UNKNOWN_WORD_ID``.

    ``vocabulary`` should be materialized. Each order is encoded separately, so only populated word columns are joined.
    """

    def encode_order(word_cols: tuple[str, ...]) -> DataFrame:
        encoded = ngrams = counts.of(*word_cols)
        for word_col, id_col in zip(word_cols, _ID_COLUMNS, strict=False):
            word_ids = vocabulary.selectExpr(
                f"word AS {word_col}", f"word_id AS {id_col}"
            )
            encoded = look_up(
                encoded, word_ids, [word_col], spread_by=word_cols, census=ngrams
            ).fillna(UNKNOWN_WORD_ID, [id_col])
        padding = {
            id_col: lit(NO_WORD_ID).cast("bigint")
            for id_col in _ID_COLUMNS[len(word_cols) :]
        }
        return encoded.withColumns(padding).select(*_ID_COLUMNS, "total")

    all_orders = reduce(
        DataFrame.union,
        (encode_order(WORD_COLUMNS[:n]) for n in range(1, MAX_ORDER + 1)),
    )
    return all_orders.groupBy(*_ID_COLUMNS).agg(
        count("*").alias("ngrams"), F.sum("total").alias("total")
    )


def most_connected_words(counts: NgramCounts, k: int) -> DataFrame:
    """Return the ``k`` words with the most distinct predecessors and followers, as stop word candidates."""
    degrees = (
        counts.of("w1", "w2")
        .selectExpr("posexplode(array(w1, w2)) AS (side, word)")
        .groupBy("word")
        .agg(
            expr("count_if(side = 1) AS predecessors"),
            expr("count_if(side = 0) AS followers"),
        )
    )
    sort_key = expr("struct(-(predecessors + followers), -total, word)")
    top = counts.attach(degrees, "total", "word").orderBy(sort_key).limit(k)
    collected = top.agg(
        sort_array(collect_list(struct(sort_key.alias("order"), *top.columns))).alias(
            "top"
        )
    )
    entries = collected.selectExpr("posexplode(top) AS (index, entry)")
    return entries.selectExpr("index + 1 AS rank", "entry.*").drop("order")
