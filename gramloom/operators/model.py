"""The interpolated trigram model.

A *context* is two words ``w1 w2``. A counted trigram *continues* its context if its last two words are counted
as a bigram too. Continuations rank by descending probability, then by the bytes of the word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from gramloom.functions.interpolation import (
    bigram_score,
    interpolation_weight,
    trigram_probability,
)
from gramloom.functions.text import join_words, word_count
from gramloom.operators.counts import TRIGRAM_SUBGRAM_KEYS, NgramCounts, count_ngrams
from gramloom.operators.groups import (
    aggregate_groups,
    argmax,
    hot_group_condition,
    rank_presplit_groups,
    rank_within_groups,
    top_k_per_group,
    top_k_with_total,
)
from gramloom.operators.lookups import SkewAwareJoiner, look_up
from gramloom.operators.tuning import broadcast_if_small, can_broadcast
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import get_observed_metric

CONTEXT_COLUMNS = ["w1", "w2"]
SUFFIX_COLUMNS = ["w2", "w3"]


def continuation_sort_order() -> list[Column]:
    """The order of the continuations of one context."""
    return [desc("p"), asc("w3")]


def build_bigram_stats(counts: NgramCounts, drop_missing: bool = False) -> DataFrame:
    """Every counted bigram ``w2 w3`` with ``n1``, ``n2`` and ``c1``. Those of a hot word go to several tasks."""
    pairs = counts.of(*SUFFIX_COLUMNS, total="n2")
    return counts.attach_evenly(
        pairs, {"c1": ["w2"], "n1": ["w3"]}, required=["c1"] if drop_missing else []
    )


def continuations(counts: NgramCounts, drop_missing: bool = False) -> DataFrame:
    """Every continuation with its six counts and its probability ``p``.

    If the middle word or the context was never counted, ``p`` is 0; ``drop_missing`` leaves such rows out.
    """
    return _TrigramJoins(counts, drop_missing).continuations()


def probabilities(counts: NgramCounts, drop_missing: bool = False) -> DataFrame:
    """The model proper: ``w1``, ``w2``, ``w3`` and ``p``."""
    return continuations(counts, drop_missing).select(*counts.by, *WORD_COLUMNS, "p")


class _TrigramJoins:
    """The two joins that give the trigrams, the largest table, the counts of their parts.

    Both unigram counts ride along with the suffix bigram, so the trigrams are shuffled twice at most and never by a
    single word. One census finds the crowded suffixes and contexts, whose trigrams are dealt over several tasks. The
    context comes last, so that work within the other contexts needs no further shuffle.
    """

    def __init__(self, counts: NgramCounts, drop_missing: bool) -> None:
        self.context = [*counts.by, *CONTEXT_COLUMNS]
        suffix = [*counts.by, *SUFFIX_COLUMNS]
        self._how = "inner" if drop_missing else "left"
        self._pairs = counts.of(*CONTEXT_COLUMNS, total="c2")
        trigrams = counts.of(*WORD_COLUMNS, total="n3")
        self._lookups = SkewAwareJoiner(trigrams, suffix, self.context)
        evidence = build_bigram_stats(counts, drop_missing)
        with_suffix = self._lookups.look_up(
            trigrams, evidence, suffix, sized_as=self._pairs
        )
        self._with_suffix = counts.attach_corpus_total(with_suffix)

    def continuations(self) -> DataFrame:
        """All continuations, spread evenly."""
        return self._scored(
            self._lookups.look_up(
                self._with_suffix, self._pairs, self.context, self._how
            )
        )

    def within_contexts(
        self, work: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Apply ``work`` to the model of the ordinary contexts and to that of the hot ones, telling it which is hot."""
        columns = [*self.context, "w3", "p"]
        is_hot = hot_group_condition(self._lookups, self.context)
        if is_hot is None:
            return work(self.continuations().select(*columns), False)
        rows = materialize(self._with_suffix)
        ordinary = rows.filter(~is_hot).join(
            broadcast_if_small(self._pairs), self.context, self._how
        )
        hot_pairs = materialize(self._pairs.filter(is_hot))
        hot = look_up(
            rows.filter(is_hot), hot_pairs, self.context, self._how, spread_by=["w3"]
        )
        ordinary_model, hot_model = (
            self._scored(part).select(*columns) for part in (ordinary, hot)
        )
        return work(ordinary_model, False).unionByName(work(hot_model, True))

    def _scored(self, with_context: DataFrame) -> DataFrame:
        rows = with_context.fillna(0, ["c2"])
        return rows.select(
            *self.context,
            "w3",
            "n1",
            "n2",
            "n3",
            "c0",
            "c1",
            "c2",
            trigram_probability().alias("p"),
        )


def compute_trigram_probabilities(
    counts: NgramCounts, trigrams: DataFrame
) -> DataFrame:
    """Add ``p`` to those of some counted ``trigrams``, with their ``n3``, that are continuations.

    If they are few, the other counts are filtered by them as they are scanned, and no whole order is shuffled.
    """
    rows = chosen = materialize(trigrams)
    lookups = SkewAwareJoiner(
        chosen, *([*counts.by, *words] for words in TRIGRAM_SUBGRAM_KEYS.values())
    )
    for name, words in TRIGRAM_SUBGRAM_KEYS.items():
        keys = [*counts.by, *words]
        part = counts.of(*words, total=name)
        how = "inner" if words == SUFFIX_COLUMNS else "left"
        if can_broadcast(chosen) and not can_broadcast(part):
            part = materialize(part.join(broadcast(chosen), keys, "left_semi"))
        rows = lookups.look_up(rows, part, keys, how)
    complete = counts.attach_corpus_total(rows.fillna(0, list(TRIGRAM_SUBGRAM_KEYS)))
    return complete.select(*chosen.columns, trigram_probability().alias("p"))


def ranked_model(counts: NgramCounts, drop_missing: bool = False) -> DataFrame:
    """The model with each continuation's ``rank`` in its context."""
    joins = _TrigramJoins(counts, drop_missing)
    return joins.within_contexts(
        lambda model, hot: rank_presplit_groups(
            model, joins.context, continuation_sort_order(), hot
        )
    )


def explain_probabilities(counts: NgramCounts) -> DataFrame:
    """Each probability beside its counts, weights and relative frequencies; a frequency without divisor is null."""
    rows = continuations(counts)
    return rows.select(
        *(column for column in rows.columns if column != "p"),
        interpolation_weight(col("n2")).alias("k2"),
        interpolation_weight(col("n3")).alias("k3"),
        try_divide("n3", "c2").alias("trigram_ratio"),
        try_divide("n2", "c1").alias("bigram_ratio"),
        try_divide("n1", "c0").alias("unigram_ratio"),
        "p",
    )


def ranked_bigram_model(counts: NgramCounts) -> DataFrame:
    """The same interpolation for one word of history, ranked within ``w1``."""
    scored = counts.attach_corpus_total(build_bigram_stats(counts)).select(
        *counts.by,
        col("w2").alias("w1"),
        col("w3").alias("w2"),
        col("n2").alias("pair_total"),
        col("n1").alias("next_total"),
        when(expr("c0 = 0 OR c1 = 0"), 0.0).otherwise(bigram_score()).alias("p"),
    )
    return rank_within_groups(
        scored,
        [*counts.by, "w1"],
        [desc("p"), "w2"],
        census=counts.of(*CONTEXT_COLUMNS),
    )


def known_contexts(counts: NgramCounts) -> DataFrame:
    """The contexts that have a continuation, with their number of ``candidates``; needs no probabilities."""
    trigrams = counts.of(*WORD_COLUMNS)
    suffix = [*counts.by, *SUFFIX_COLUMNS]
    continued = look_up(
        trigrams, counts.of(*SUFFIX_COLUMNS), suffix, "left_semi", spread_by=["w1"]
    )
    return aggregate_groups(
        continued, [*counts.by, *CONTEXT_COLUMNS], count("*").alias("candidates")
    )


def best_continuations(
    model: DataFrame, keys: Sequence[str] = tuple(CONTEXT_COLUMNS)
) -> DataFrame:
    """The likeliest ``w3`` and its ``p`` per context, or per any other ``keys``."""
    return aggregate_groups(
        model, keys, argmax("w3", col("p")).alias("w3"), F.max("p").alias("p")
    )


def top_k_continuations(counts: NgramCounts, k: int) -> DataFrame:
    """The ``k`` likeliest continuations of every context, and how many ``candidates`` it has in all."""

    def cut(model: DataFrame, hot: bool) -> DataFrame:
        return top_k_with_total(
            model, CONTEXT_COLUMNS, item="w3", score="p", k=k, weight=lit(1), sliced=hot
        )

    top = _TrigramJoins(counts, drop_missing=False).within_contexts(cut)
    return top.select(
        *CONTEXT_COLUMNS, "rank", "w3", "p", col("group_total").alias("candidates")
    )


def filter_records_for_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """The raw records that the continuations of some listed pairs depend on, so that the others are never summed.

    Those are all unigrams, and the n-grams that extend a listed word or pair by one word. A list that is too long to
    broadcast would cost a shuffle of the records, and filters nothing.
    """
    if not can_broadcast(pairs):
        return records
    histories = pairs.select(
        explode(array(lit(""), *CONTEXT_COLUMNS, join_words(*CONTEXT_COLUMNS))).alias(
            "history"
        )
    )
    history = call_function(
        "substring_index", "ngram", lit(" "), word_count(col("ngram")) - 1
    )
    # As a generated column, the history is computed from the parsed n-gram instead of from the line once per mention.
    marked = records.withColumn("history", explode(array(history)))
    return marked.join(broadcast(histories), "history", "left_semi").select(
        *records.columns
    )


def filter_trigrams_for_pairs(counts: NgramCounts, pairs: DataFrame) -> DataFrame:
    """The counted trigrams, with ``n3``, whose context is listed. A short list is applied in the scan."""
    return look_up(
        counts.of(*WORD_COLUMNS, total="n3"),
        pairs.select(*CONTEXT_COLUMNS),
        CONTEXT_COLUMNS,
        "left_semi",
        spread_by=["w3"],
    )


def continuations_for_pairs(counts: NgramCounts, pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` likeliest continuations of each listed pair; a pair without any gets one row of rank 0."""
    return _top_k_per_pair(
        compute_trigram_probabilities(counts, filter_trigrams_for_pairs(counts, pairs)),
        pairs,
        k,
    )


def continuations_from_records(
    records: DataFrame, words: WordFilter, pairs: DataFrame, k: int
) -> DataFrame:
    """:func:`continuations_of_pairs` straight from raw records.

    Only :func:`records_for_pairs` are counted, so the stored trigrams need no second selection. The corpus total is
    summed by the tasks that store them.
    """
    needed = count_ngrams(filter_records_for_pairs(records, pairs), words)
    counts = NgramCounts.store(
        needed.observe(sums := Observation(), expr("sum(IF(n = 1, total, 0)) AS c0"))
    )
    rows = counts.attach_evenly(
        counts.of(*WORD_COLUMNS, total="n3"), TRIGRAM_SUBGRAM_KEYS, required=["n2"]
    )
    complete = rows.withColumn("c0", lit(get_observed_metric(sums, "c0")))
    return _top_k_per_pair(
        complete.select(*WORD_COLUMNS, trigram_probability().alias("p")), pairs, k
    )


def _top_k_per_pair(model: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    top = top_k_per_group(model, CONTEXT_COLUMNS, continuation_sort_order(), k)
    return pairs.join(top, CONTEXT_COLUMNS, "left").select(
        *pairs.columns, expr("coalesce(rank, 0) AS rank"), "w3", "p"
    )


def deduplicate_by_suffix(trigrams: DataFrame) -> DataFrame:
    """Of the trigrams that end in the same two words, only the one with the bytewise smallest ``w1``."""
    return _min_row_per_group(trigrams, SUFFIX_COLUMNS, "w1")


def deduplicate_ties(model: DataFrame) -> DataFrame:
    """One row per context and probability: the one with the bytewise smallest ``w3``."""
    return _min_row_per_group(model, [*CONTEXT_COLUMNS, "p"], "w3")


def _min_row_per_group(rows: DataFrame, keys: Sequence[str], word: str) -> DataFrame:
    others = [column for column in rows.columns if column not in (*keys, word)]
    smallest = aggregate_groups(
        rows, keys, F.min(struct(word, *others)).alias("_smallest")
    )
    return smallest.select(*keys, "_smallest.*").select(*rows.columns)
