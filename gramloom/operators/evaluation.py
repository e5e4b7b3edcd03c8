"""Model evaluation on held-out text and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from gramloom.functions.interpolation import bigram_score, trigram_score, unigram_score
from gramloom.functions.periods import decade_of, utc_day
from gramloom.functions.text import tokens, word_count
from gramloom.operators.counts import TRIGRAM_SUBGRAM_KEYS, NgramCounts
from gramloom.operators.lookups import SkewAwareJoiner, look_up
from gramloom.operators.model import CONTEXT_COLUMNS, known_contexts, ranked_model
from gramloom.operators.running_text import good_windows, token_ngrams
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

UNDATED_DECADE = -1


def score_passages(
    counts: NgramCounts, passages: DataFrame, words: WordFilter
) -> DataFrame:
    """Count each passage's valid trigram ``windows`` and those scoring 0, and sum the ``log_prob`` of the rest."""
    windows = materialize(good_windows(passages, words, "passage_id"))
    scores = counts.attach_all_counts(windows.select(*WORD_COLUMNS).distinct()).select(
        *WORD_COLUMNS, trigram_score().alias("q")
    )
    scored = look_up(
        windows,
        materialize(scores),
        WORD_COLUMNS,
        "inner",
        spread_by=["passage_id", "position"],
    )
    passage_totals = scored.groupBy("passage_id").agg(
        count("*").alias("windows"),
        expr("count_if(q = 0) AS zero_windows"),
        expr("sum(ln(q)) FILTER (WHERE q > 0) AS log_prob"),
    )
    return (
        passages.select("passage_id")
        .join(passage_totals, "passage_id", "left")
        .fillna(0)
    )


def _perplexity(probability: Column, weight: Column) -> Column:
    """Aggregate weighted perplexity over rows with positive probability, or null if their total weight is zero."""
    return exp(
        -try_divide(
            F.sum(weight * log(probability)), F.sum(when(probability > 0, weight))
        )
    )


def perplexity_by_decade(
    counts: NgramCounts, passages: DataFrame, words: WordFilter
) -> DataFrame:
    """Compute perplexity per n-gram order and publication decade, over windows that end in a known word."""
    with_decade = passages.withColumn(
        "decade", coalesce(decade_of(col("pub_year")), lit(UNDATED_DECADE))
    )
    windows = (
        good_windows(with_decade, words, "decade")
        .groupBy("decade", *WORD_COLUMNS)
        .count()
    )
    occurrences = col("count")
    return (
        counts.attach_all_counts(windows)
        .filter("n1 > 0")
        .groupBy("decade")
        .agg(
            F.sum(occurrences).alias("windows"),
            _perplexity(unigram_score(), occurrences).alias("unigram_ppl"),
            _perplexity(bigram_score(), occurrences).alias("bigram_ppl"),
            _perplexity(trigram_score(), occurrences).alias("trigram_ppl"),
        )
    )


def coverage_by_book(
    counts: NgramCounts, passages: DataFrame, words: WordFilter
) -> DataFrame:
    """Count each book's tokens, its valid n-grams of each order, and how many of those occur in the corpus."""
    book_passages = passages.filter("book_id IS NOT NULL")
    valid_ngrams = materialize(
        token_ngrams(book_passages, words, "book_id")
        .groupBy("book_id", "ngram")
        .count()
    )
    known_ngrams = counts.spelt_out().filter("total > 0")
    joined = look_up(
        valid_ngrams, known_ngrams, ["ngram"], spread_by=["book_id"]
    ).withColumn("n", word_count(col("ngram")))
    agg_exprs = []
    for n, name in enumerate(("words", "pairs", "triples"), start=1):
        agg_exprs.append(expr(f"sum(count) FILTER (WHERE n = {n}) AS {name}"))
        agg_exprs.append(
            expr(
                f"sum(count) FILTER (WHERE n = {n} AND total IS NOT NULL) AS known_{name}"
            )
        )
    token_counts = book_passages.groupBy("book_id").agg(
        F.sum(array_size(tokens(col("text")))).alias("tokens")
    )
    return token_counts.join(
        joined.groupBy("book_id").agg(*agg_exprs), "book_id", "left"
    ).fillna(0)


def leave_one_decade_out(decade_counts: NgramCounts) -> DataFrame:
    """Score each decade's trigrams using the counts from all other decades.

    To avoid building a model per fold, each n-gram is stored once with a map of per-decade counts (at most 1,000
    entries). A fold's training count is the overall count minus the held-out decade's count.
    """
    decade_map = map_from_entries(collect_list(struct("decade", "total")))
    totals_struct = struct(F.sum("total").alias("overall"), decade_map.alias("decades"))
    ngram_totals = NgramCounts.store(
        decade_counts.table.groupBy("n", *WORD_COLUMNS).agg(
            totals_struct.alias("total")
        )
    )
    trigrams = ngram_totals.of(*WORD_COLUMNS).selectExpr(
        *WORD_COLUMNS, "total.overall", "explode(total.decades) AS (decade, weight)"
    )
    for name, join_keys in TRIGRAM_SUBGRAM_KEYS.items():
        training_count = expr(
            "coalesce(total.overall, 0) - coalesce(total.decades[decade], 0)"
        )
        trigrams = look_up(
            trigrams,
            ngram_totals.of(*join_keys),
            join_keys,
            spread_by=WORD_COLUMNS,
            census=ngram_totals.of(*WORD_COLUMNS),
        )
        trigrams = trigrams.withColumn(name, training_count).drop("total")
    overall_c0 = decade_counts.of("w1").agg(expr("coalesce(sum(total), 0)")).scalar()
    training_columns = {"n3": expr("overall - weight"), "c0": overall_c0 - col("c0")}
    trigrams = decade_counts.attach_corpus_total(trigrams).withColumns(training_columns)
    return (
        trigrams.withColumn("q", trigram_score())
        .groupBy("decade")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(IF(n3 = 0, weight, 0)) AS unseen_weight"),
            expr("sum(IF(q = 0, weight, 0)) AS zero_weight"),
            _perplexity(col("q"), col("weight")).alias("perplexity"),
        )
    )


def daily_accuracy(counts: NgramCounts, requests: DataFrame) -> DataFrame:
    """Compute coverage, top-1 and top-5 hits, and mean reciprocal rank of users' chosen words per UTC day."""
    answered = requests.filter("requested_at IS NOT NULL AND chosen IS NOT NULL")
    selection_counts = materialize(
        answered.withColumns({"day": utc_day(col("requested_at")), "w3": col("chosen")})
        .groupBy("day", *WORD_COLUMNS)
        .agg(count_distinct("request_id").alias("times"))
    )
    ranked = selection_counts.join(ranked_model(counts), list(WORD_COLUMNS), "left")
    return (
        SkewAwareJoiner(selection_counts, CONTEXT_COLUMNS)
        .join(ranked, known_contexts(counts), CONTEXT_COLUMNS, "left")
        .groupBy("day")
        .agg(
            F.sum("times").alias("requests"),
            expr("sum(IF(candidates > 0, times, 0)) AS covered"),
            expr("sum(IF(rank = 1, times, 0)) AS top1"),
            expr("sum(IF(rank <= 5, times, 0)) AS top5"),
            expr("sum(coalesce(times / rank, 0)) / sum(times) AS mrr"),
        )
    )
