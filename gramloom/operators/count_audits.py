"""Data quality checks for n-gram count tables: profiling, key skew, missing subgrams and inconsistent counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from gramloom.functions.text import join_words
from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import look_up
from gramloom.operators.words import MAX_ORDER, WORD_COLUMNS
from gramloom.sources.scratch import materialize


def profile_ngram_orders(counts: DataFrame) -> DataFrame:
    """Summarize lines, distinct n-grams, singletons, and total and max count per order. Empty orders report zeros."""
    profile = counts.groupBy("n").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("ngrams"),
        expr("count_if(total = 1) AS singletons"),
        F.sum("total").alias("total"),
        F.max("total").alias("largest"),
    )
    orders = counts.sparkSession.range(1, MAX_ORDER + 1, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS n"
    )
    return orders.join(profile, "n", "left").fillna(0)


def find_hot_keys(counts: DataFrame, min_share: float) -> DataFrame:
    """Return the model's join keys (words and word pairs) that cover at least ``min_share`` of the bigrams or trigrams.

    ``role`` is ``first`` or ``second`` for a word in a bigram, and ``context`` or ``suffix`` for a pair in a trigram.
    Unless it is split across tasks, a skewed key limits effective parallelism to ``1 / share`` tasks.
    """
    bigram_keys = create_map(lit("first"), "w1", lit("second"), "w2")
    trigram_keys = create_map(
        lit("context"), join_words("w1", "w2"), lit("suffix"), join_words("w2", "w3")
    )
    keys = explode(when(col("n") == 2, bigram_keys).otherwise(trigram_keys)).alias(
        "role", "ngram"
    )
    key_counts = materialize(
        counts.filter("n > 1")
        .select(keys)
        .groupBy("role", "ngram")
        .agg(count("*").alias("ngrams"))
    )
    role_counts = key_counts.groupBy("role").agg(F.sum("ngrams").alias("total"))
    totals = role_counts.agg(
        map_from_entries(collect_list(struct("role", "total")))
    ).scalar()
    return key_counts.withColumn("share", col("ngrams") / totals[col("role")]).filter(
        col("share") >= min_share
    )


def find_missing_subgrams(counts: NgramCounts) -> DataFrame:
    """Return the subgrams that trigrams depend on but that are missing from the count table.

    Each row has the ``ngram``, its ``role``, and the number and summed count of the affected trigrams.
    """
    subgrams = counts.of(*WORD_COLUMNS).select(
        "total",
        col("w2").alias("middle"),
        col("w3").alias("last"),
        join_words("w1", "w2").alias("prefix"),
        join_words("w2", "w3").alias("suffix"),
    )
    required_subgrams = (
        subgrams.unpivot("total", None, "role", "ngram")
        .groupBy("ngram", "role")
        .agg(count("*").alias("trigrams"), F.sum("total").alias("weight"))
    )
    return required_subgrams.join(counts.spelt_out(max_order=2), "ngram", "left_anti")


def find_count_order_violations(counts: NgramCounts) -> DataFrame:
    """Return the n-grams whose count exceeds that of their prefix or suffix, which is impossible in real text."""
    ngrams = counts.table.filter("n > 1").select(
        join_words(*WORD_COLUMNS).alias("ngram"),
        "total",
        expr("IF(n = 2, w1, concat_ws(' ', w1, w2)) AS prefix"),
        join_words("w2", "w3").alias("suffix"),
    )
    subgram_counts = counts.spelt_out(max_order=2).toDF("subgram", "subgram_total")
    unpivoted_df = ngrams.unpivot(["ngram", "total"], None, "side", "subgram")
    joined_df = look_up(
        unpivoted_df, subgram_counts, ["subgram"], "inner", spread_by=["ngram"]
    )
    return joined_df.filter("total > subgram_total").select(
        "ngram", "side", "subgram", "total", "subgram_total"
    )
