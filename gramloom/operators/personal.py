"""Personalized suggestions based on each device's typing history.

The *history* of a request is what its device chose after the same two words, in requests that arrived strictly earlier.
A word with corpus probability ``p`` that accounts for ``h`` of those ``H`` choices scores ``(h + m p) / (H + m)``: the
corpus acts as a prior worth ``m`` choices, whose influence decreases as the history grows.

Requests are never joined to their history, which would be quadratic for a busy device. A word's *smoothed count*
``h + m p`` never decreases, so the best word at any time follows from the running maximum over the earlier choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gramloom.operators.groups import (
    RunningAggregate,
    running_aggregates,
    running_totals,
)
from gramloom.operators.lookups import SkewAwareJoiner, bloom_prefilter
from gramloom.operators.model import CONTEXT_COLUMNS
from gramloom.operators.suggestions import best_suggestions, explode_requested_prefixes
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources.scratch import materialize

# Requests with the same values in these columns share a history.
DEVICE_CONTEXT_COLUMNS = ["device_id", *CONTEXT_COLUMNS]

CORPUS_WEIGHT = 10.0


def personal_suggestions(
    model: DataFrame,
    requests: DataFrame,
    word_filter: WordFilter,
    corpus_weight: float = CORPUS_WEIGHT,
    past_choices: DataFrame | None = None,
    deduplicated: bool = False,
) -> DataFrame:
    """Return each distinct request's best ``suggestion`` matching the typed prefix and its ``score``, or nulls.

    Candidates are the continuations in the materialized ``model`` and the valid words in the request's history; ties go
    to the smallest word in byte order. ``corpus_weight`` is ``m``. A request without a device or a complete context has
    no history, and requests with the same arrival time are excluded from each other's history. ``past_choices`` is the
    output of :func:`count_choices` for all preceding requests and may contain partial counts that are not yet summed.
    Set ``deduplicated`` to skip deduplication if the requests are already distinct.
    """
    if corpus_weight <= 0:
        raise ValueError("corpus_weight must be positive")
    request_log = materialize(_prepare_request_log(requests, word_filter, deduplicated))
    corpus_sort_key = _candidate_sort_key(corpus_weight * col("p"), "suggestion")
    corpus_candidates = best_suggestions(model, request_log).select(
        "request_id", lit(0).alias("choices"), corpus_sort_key
    )

    recurring = _filter_recurring_contexts(request_log, past_choices)
    recurring_requests = recurring.filter("arrived_at IS NOT NULL")
    choices = recurring.filter("w3 IS NOT NULL").drop("typed")
    history_candidates = _running_best_candidate(
        _score_choices(model, choices, corpus_weight), recurring_requests
    )

    by_request = corpus_candidates.union(history_candidates).groupBy("request_id")
    best = by_request.agg(
        F.min("offer").alias("offer"), F.max("choices").alias("choices")
    )
    score = (0 - col("offer.demerit")) / (col("choices") + corpus_weight)
    return best.select(
        "request_id", col("offer.word").alias("suggestion"), score.alias("score")
    )


def count_choices(
    requests: DataFrame, word_filter: WordFilter, deduplicated: bool = False
) -> DataFrame:
    """Count how many ``times`` each device chose each valid word ``w3`` after each context."""
    choices = _prepare_request_log(requests, word_filter, deduplicated).dropna(
        subset=[*DEVICE_CONTEXT_COLUMNS, "arrived_at", "w3"]
    )
    return choices.groupBy(*DEVICE_CONTEXT_COLUMNS, "w3").agg(count("*").alias("times"))


def _prepare_request_log(
    requests: DataFrame, word_filter: WordFilter, deduplicated: bool
) -> DataFrame:
    typed = expr("coalesce(typed, '') AS typed")
    chosen_word = when(word_filter.is_good("chosen"), col("chosen"))
    request_log = requests.select(
        "request_id",
        *DEVICE_CONTEXT_COLUMNS,
        "arrived_at",
        typed,
        chosen_word.alias("w3"),
    )
    return request_log if deduplicated else request_log.distinct()


def _filter_recurring_contexts(
    request_log: DataFrame, past_choices: DataFrame | None
) -> DataFrame:
    """Keep the requests and untimestamped ``past_choices`` of device contexts in which a request follows a choice.

    No other request has a history. Device contexts are identified by a hash; collisions only let extra rows through.
    """
    df = request_log.dropna(subset=[*DEVICE_CONTEXT_COLUMNS, "arrived_at"]).withColumn(
        "times", lit(1)
    )
    if past_choices is not None:
        df = df.unionByName(
            bloom_prefilter(past_choices, df, DEVICE_CONTEXT_COLUMNS),
            allowMissingColumns=True,
        )
    hashed = df.withColumn("habit", xxhash64(*DEVICE_CONTEXT_COLUMNS))
    time_ranges = hashed.groupBy("habit").agg(
        expr("bool_or(arrived_at IS NULL) AS recalled"),
        expr("min(IF(w3 IS NULL, NULL, arrived_at)) AS first_choice"),
        expr("max(arrived_at) AS last_request"),
    )
    recurring = time_ranges.filter(
        "first_choice < last_request OR (recalled AND last_request IS NOT NULL)"
    )
    return bloom_prefilter(hashed, recurring, ["habit"]).drop("habit")


def _candidate_sort_key(smoothed_count: Column, word_column: str) -> Column:
    """Build a struct of the negated smoothed count and the word, so that the best candidate sorts first."""
    return when(
        isnotnull(word_column),
        struct((0 - smoothed_count).alias("demerit"), col(word_column).alias("word")),
    ).alias("offer")


def _score_choices(
    model: DataFrame, choices: DataFrame, corpus_weight: float
) -> DataFrame:
    """Add ``offer`` to each choice: the word's candidate sort key once that choice has been counted."""
    with_p = (
        SkewAwareJoiner(choices, WORD_COLUMNS)
        .look_up(
            choices, bloom_prefilter(model, choices, WORD_COLUMNS), WORD_COLUMNS, "left"
        )
        .fillna(0, ["p"])
    )
    with_totals = running_totals(
        with_p,
        [*DEVICE_CONTEXT_COLUMNS, "w3"],
        ["arrived_at", "request_id"],
        {"h": col("times")},
        choices,
    )
    return materialize(
        with_totals.select(
            *choices.columns,
            _candidate_sort_key(col("h") + corpus_weight * col("p"), "w3"),
        )
    )


def _running_best_candidate(choices: DataFrame, request_log: DataFrame) -> DataFrame:
    """Return up to two rows per ``request_id``, with the number of earlier ``choices`` and their best ``offer``.

    Choice and query events form one timeline per device context and prefix. A request queries its typed prefix for the
    best candidate, and the empty prefix, which matches every choice, for the count. Choices without a timestamp sort first.
    """
    event_columns = [*DEVICE_CONTEXT_COLUMNS, "arrived_at", "request_id"]
    query_events = request_log.selectExpr(
        *event_columns, "explode(array_distinct(array('', typed))) AS prefix", "typed"
    )
    with_prefixes = explode_requested_prefixes(
        choices,
        query_events.selectExpr(*DEVICE_CONTEXT_COLUMNS, "prefix AS typed"),
        DEVICE_CONTEXT_COLUMNS,
    )
    choice_events = with_prefixes.selectExpr(
        *event_columns, "typed AS prefix", "times", "offer"
    )
    events = choice_events.unionByName(
        query_events, allowMissingColumns=True
    ).withColumn("is_choice", isnull("typed"))
    aggregates = {
        "choices": RunningAggregate.sum(col("times")),
        "best": RunningAggregate.min(col("offer")),
    }
    order_by = ["arrived_at", "is_choice", "request_id"]
    query_results = running_aggregates(
        materialize(events), [*DEVICE_CONTEXT_COLUMNS, "prefix"], order_by, aggregates
    ).filter("NOT is_choice")
    return query_results.selectExpr(
        "request_id", "choices", "IF(prefix = typed, best, NULL) AS offer"
    )
