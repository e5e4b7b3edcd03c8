"""Rule-based quality filtering with thresholds that adapt to each language and source.

Normal values for one kind of text indicate low quality in another: source code is full of symbols, and German words
are long. Each document is therefore compared with the quartiles of its peer group, and fails if a signal is far outside
them. Unlike a fixed percentile cutoff, these outlier fences reject nothing in a clean group.

Texts are scanned once. Sketches, thresholds and results are all derived from a materialized table of counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform_values,
    when,
)

from gramloom.llm.keyed import KeyedTable, select_and_spread
from gramloom.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from gramloom.llm.text_statistics import text_statistics
from gramloom.operators.lookups import look_up
from gramloom.sources.scratch import materialize

# Fraction of a signal's ``min_spread`` that remains as a floor, no matter how large the peer group is.
_TAIL_FRACTION = 0.05

# Weight given to the parent scope's fences when a scope has ``min_peers`` documents.
_SHRINKAGE_AT_MIN_PEERS = 0.05


@dataclass(frozen=True)
class Signal:
    """A SQL ``formula`` over the counts from :func:`text_statistics`, where high values suggest low quality.

    With ``two_sided``, low values do too, and the spread is the interquartile range. For one-sided signals the spread
    extends down to the first percentile, since low-quality text does not distort the lower tail. ``min_spread`` is the
    floor on the spread when there are no peers. It decays to 5% of that value as the group grows, which stops a nearly
    uniform group from rejecting tiny deviations.

    ``items`` counts the words or lines that the signal covers. The fewer there are, the more one unusual item moves it.
    """

    name: str
    formula: str
    min_spread: float
    two_sided: bool = False
    items: str = "n_words"


SIGNALS = (
    Signal("mean_word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True),
    Signal("symbols_per_word", "try_divide(n_symbols, n_words)", 0.04),
    Signal("non_letter_share", "try_divide(n_non_letters, word_chars)", 0.1),
    Signal("capital_share", "try_divide(n_capitals, word_chars)", 0.07),
    Signal(
        "duplicate_line_share",
        "try_divide(n_dup_lines, n_lines)",
        0.125,
        items="n_lines",
    ),
    # One minus Herdan's C, which, unlike the type-token ratio, is nearly independent of text length.
    Signal("monotony", "1 - try_divide(ln(n_distinct_words), ln(n_words))", 0.04),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria that a document must meet.

    The base rules are ``min_words`` and ``max_repeat_percent``, the percentage of words in repeated windows. In
    addition, a signal may fall outside its quartiles by at most ``fence`` times its spread, plus a tolerance of
    ``fence`` divided by the document's word or line count. Only documents that pass the base rules count as peers.

    The fences of each language and source are shrunk towards those of the language, which in turn are shrunk towards
    the global ones. With ``n`` peers the shrinkage weight is ``0.05 ** (n / min_peers)``. It decays exponentially with
    group size, so there is no size at which the fences jump.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 4.0
    min_peers: int = 100
    signals: Sequence[Signal] = SIGNALS

    def __post_init__(self) -> None:
        if self.min_peers < 1:
            raise ValueError("min_peers must be at least 1")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the counts from :func:`text_statistics`, and the rule results.

    ``base_failed`` is true if a base rule fails; otherwise ``outliers`` lists the signals outside their fences.
    ``kept`` is true if neither applies. Null and empty texts fail the minimum word count. A null ``lang`` or ``source``
    is treated as a regular value. Fences are inclusive. Duplicate rows and rows with a null id all count as peers and
    are all evaluated. Other columns are dropped.
    """
    return _apply_rules(
        select_and_spread(docs, "doc_id", "text", "lang", "source"), "doc_id", rules
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    table = KeyedTable(docs)
    return table.without(
        _apply_rules(table.select("text", "lang", "source"), "key", rules).filter(
            "NOT kept"
        )
    )


def quality_thresholds(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``low`` and ``high`` fences used by :func:`evaluate_quality` per ``lang``, ``source`` and ``signal``.

    They exclude the per-document tolerance for a few unusual words or lines, which depends on document length.
    """
    fences = _compute_fences(
        _compute_metrics(
            select_and_spread(docs, "doc_id", "text", "lang", "source"), "doc_id", rules
        ),
        rules,
    )
    per_signal = fences.select("peers.*", explode("fences").alias("signal", "fence"))
    return per_signal.select("lang", "source", "signal", "fence.*")


def _apply_rules(texts: DataFrame, id_col: str, rules: QualityRules) -> DataFrame:
    metrics = _compute_metrics(texts, id_col, rules)
    with_fences = look_up(
        metrics,
        materialize(_compute_fences(metrics, rules)),
        ["peers"],
        spread_by=["row"],
    )
    outliers = [
        when(_is_outlier(signal, rules) & ~col("base_failed"), signal.name)
        for signal in rules.signals
    ]
    flagged = with_fences.withColumn(
        "outliers", array_compact(array(*outliers)).cast("array<string>")
    )
    return flagged.withColumn(
        "kept", expr("NOT base_failed AND size(outliers) = 0")
    ).drop("peers", "row", "fences")


def _is_outlier(signal: Signal, rules: QualityRules) -> Column:
    value = expr(signal.formula)
    fence = col("fences")[signal.name]
    tolerance = rules.fence / greatest(expr(signal.items), lit(1))
    return (value < fence["low"] - tolerance) | (value > fence["high"] + tolerance)


def _compute_metrics(texts: DataFrame, id_col: str, rules: QualityRules) -> DataFrame:
    """Compute and materialize per-text counts. ``peers`` is a struct so joins on language and source are null-safe."""
    counts = texts.select(
        id_col,
        struct("lang", "source").alias("peers"),
        inline(array(text_statistics(col("text")))),
    )
    num_words = col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    return materialize(
        counts.withColumns(
            {"base_failed": base_failed, "row": monotonically_increasing_id()}
        )
    )


def _compute_fences(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a map of ``fences`` by signal for each ``peers`` group, blended across its three scopes."""
    values = explode(
        _map_by_signal(
            rules, [expr(signal.formula).cast("double") for signal in rules.signals]
        )
    )
    signal_values = metrics.filter("NOT base_failed").select(
        "peers", values.alias("signal", "value")
    )
    sketches = materialize(
        build_sketches(signal_values, ["peers", "signal"], col("value"))
    )

    # A scope holds the grouping values of one rollup level: [lang, source], [lang], or [] for the whole table.
    group_scope = array("peers.lang", "peers.source")
    lang_scope = array("peers.lang")
    global_scope = array()
    exploded = sketches.withColumn(
        "scope", explode(array(group_scope, lang_scope, global_scope))
    )
    scope_fences = materialize(
        _scope_fences(merge_sketches(exploded, ["scope", "signal"]), rules)
    )

    groups = (
        sketches.select("peers")
        .distinct()
        .withColumn("scope", group_scope)
        .join(scope_fences, "scope", "left")
    )
    groups = groups.select(
        "peers", col("fences").alias("own"), lang_scope.alias("scope")
    )
    global_fences = scope_fences.filter("size(scope) = 0").select("fences").scalar()
    with_lang_fences = look_up(groups, scope_fences, ["scope"], spread_by=["peers"])
    blended = _shrink_fences(col("own"), _shrink_fences(col("fences"), col("overall")))
    return with_lang_fences.withColumn("overall", global_fences).select(
        "peers", blended.alias("fences")
    )


def _shrink_fences(fences: Column, parent: Column) -> Column:
    """Shrink each of a scope's fences towards the parent scope's, using its ``borrowed`` field as the weight."""

    def shrink(signal: Column, fence: Column) -> Column:
        bounds = {
            key: fence[key] + fence["borrowed"] * (parent[signal][key] - fence[key])
            for key in ("low", "high")
        }
        return struct(*(value.alias(key) for key, value in bounds.items()))

    return transform_values(fences, shrink)


def _scope_fences(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    quantiles = sketch_quantiles(
        sketches, ["scope", "signal"], {"p1": 0.01, "q1": 0.25, "q3": 0.75}
    )
    min_spread = _map_by_signal(
        rules, [lit(float(signal.min_spread)) for signal in rules.signals]
    )[col("signal")]
    two_sided = col("signal").isin(
        [signal.name for signal in rules.signals if signal.two_sided]
    )
    shrinkage = F.pow(lit(_SHRINKAGE_AT_MIN_PEERS), col("count") / rules.min_peers)
    spread = col("q3") - when(two_sided, col("q1")).otherwise(col("p1"))
    margin = rules.fence * greatest(
        spread, min_spread * (_TAIL_FRACTION + (1 - _TAIL_FRACTION) * shrinkage)
    )
    low = when(two_sided, col("q1") - margin)
    high = col("q3") + margin
    fence = struct(low.alias("low"), high.alias("high"), shrinkage.alias("borrowed"))
    return quantiles.groupBy("scope").agg(
        map_from_entries(collect_list(struct("signal", fence))).alias("fences")
    )


def _map_by_signal(rules: QualityRules, values: Sequence[Column]) -> Column:
    names = array(*(lit(signal.name) for signal in rules.signals))
    return map_from_arrays(
        names.cast("array<string>"), array(*values).cast("array<double>")
    )
