"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

A source with a target of 1.3 times its word count contributes every document once, plus an extra copy with probability
0.3. Independent sampling could miss the target widely. The pivotal method (Deville and Tillé, 1998) instead randomly
transfers expected word count between two undecided documents until one of them is selected or rejected. This preserves
each document's inclusion probability and the total word count. The remaining document is paired with the next one,
first within a small node and then up an aggregation tree, until one per source remains.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gramloom.llm.expressions import WORD_PATTERN, bind, null_to_empty
from gramloom.llm.keyed import KeyedTable
from gramloom.operators.groups import global_running_totals
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import broadcast_if_small
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned round-robin to the
    sources in code point order, with null last. The word budget, ``scale`` times the table's word count, is split by
    weight. Each source is capped at ``max_repeats`` times its own word count, and the excess is redistributed.
    ``fan_in`` is the average number of documents or residuals per node of the aggregation tree.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    scale: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.scale < 0
            or self.max_repeats < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mixture needs weights >= 0, scale >= 0, max_repeats >= 1 and fan_in >= 2"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each input row.

    A source's sampled word count differs from its ``target`` by at most half the size of one of its documents. Null is
    treated as a separate source. Null and empty texts have size 0 and no copies. Duplicate rows and rows with a null
    id are sampled like any others. The plan is deterministic for the same rows and seed, regardless of partitioning.
    Other columns are dropped.
    """
    return _build_plan(KeyedTable(docs), mixture).drop("key")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, with all its columns, according to its ``copies`` in :func:`plan_mix`."""
    table = KeyedTable(docs)
    return table.repeated(_build_plan(table, mixture))


def _build_plan(table: KeyedTable, mixture: Mixture) -> DataFrame:
    """Build the sampling plan. ``origin`` wraps the source in a struct to make it a null-safe join key."""
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    texts = table.select("doc_id", "source", "text")
    doc_sizes = materialize(
        texts.select(
            "key", "doc_id", struct("source").alias("origin"), word_count.alias("size")
        )
    )
    aggregates = [F.sum("size").alias("source_size"), count("*").alias("members")]
    sources = materialize(doc_sizes.groupBy("origin").agg(*aggregates))
    targets = materialize(
        _with_targets(materialize(_with_weights(sources, mixture.weights)), mixture)
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = look_up(
        doc_sizes, targets, ["origin"], "inner", spread_by=["key"]
    ).withColumn("rate", rate)
    max_docs_per_source = sources.agg(F.max("members")).first()[0] or 1
    extra_copies = _pivotal_sample(doc_rates, max_docs_per_source, mixture).withColumn(
        "extra", lit(1)
    )
    copies = expr("CAST(floor(rate) + coalesce(extra, 0) AS INT) AS copies")
    plan = doc_rates.join(extra_copies, "key", "left")
    return plan.select(
        "key", "doc_id", "origin.source", "size", "source_size", "target", copies
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = create_literal_df(
            sources.sparkSession, rows, "source STRING, weight DOUBLE"
        )
        weight_lookup = broadcast_if_small(
            weight_lookup.select(struct("source").alias("origin"), "weight")
        )
        return sources.join(weight_lookup, "origin", "left").fillna({"weight": 0.0})
    flattened = sources.withColumn("source", col("origin.source"))
    numbered = global_running_totals(
        flattened, [asc_nulls_last("source")], {"number": lit(1)}
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight = get(weight_array, ((col("number") - 1) % len(weights)).cast("int"))
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate target word counts by water-filling: equal words per unit of weight, up to each source's ceiling.

    Sources saturate in order of ceiling per weight. Assuming that all sources before a given one are saturated gives
    a lower bound on the water level. The bound is tight for some source, so the level is the maximum of these bounds.
    """
    ceiling = when(
        col("weight") > 0, mixture.max_repeats * col("source_size")
    ).otherwise(0)
    capped = sources.withColumn("ceiling", ceiling).withColumn(
        "full_at", try_divide("ceiling", "weight")
    )
    sum_columns = {"open_ceiling": col("ceiling"), "open_weight": col("weight")}
    unsaturated_totals = global_running_totals(
        capped, [desc("full_at"), "origin"], sum_columns
    )
    surplus = capped.agg(
        F.sum("ceiling") - mixture.scale * F.sum("source_size")
    ).scalar()
    levels = unsaturated_totals.select(
        try_divide(col("open_ceiling") - surplus, "open_weight").alias("level")
    )
    target = least(
        col("ceiling").cast("double"),
        levels.agg(F.max("level")).scalar() * col("weight"),
    )
    return capped.select("origin", "source_size", "members", target.alias("target"))


def _pivotal_sample(
    doc_rates: DataFrame, max_docs_per_source: int, mixture: Mixture
) -> DataFrame:
    """Return the ``key`` of each document selected for one extra copy beyond ``floor(rate)``."""
    leaf = pmod(
        xxhash64("key", lit(mixture.seed)), ceil(col("members") / mixture.fan_in)
    )
    mass = expr("(rate - floor(rate)) * size AS mass")
    undecided = doc_rates.select(
        "origin", leaf.alias("node"), "size", "key", mass
    ).filter("mass > 0")
    selected, width = [], max_docs_per_source
    while not selected or width > 1:
        draw = (
            pmod(xxhash64("key", lit(mixture.seed), lit(len(selected))), lit(2**53))
            / 2**53
        )
        candidates = sort_array(
            collect_list(struct("size", "key", "mass", draw.alias("draw"))), asc=False
        )
        nodes = undecided.groupBy("origin", "node").agg(candidates.alias("entrants"))
        node_results = materialize(
            nodes.select(
                "origin", "node", inline(array(_pivotal_step(col("entrants"))))
            )
        )
        selected.append(node_results.select(explode("taken").alias("key")))
        undecided = node_results.selectExpr(
            "origin", f"node DIV {mixture.fan_in} AS node", "size", "key", "mass"
        )
        width = math.ceil(width / mixture.fan_in)
    return reduce(
        DataFrame.union, selected, undecided.filter("2 * mass >= size").select("key")
    )


def _pivotal_step(candidates: Column) -> Column:
    """Reduce a node's candidates pairwise, largest first, to the selected keys (``taken``) and a single residual.

    A candidate's ``mass`` is its size times its inclusion probability. In each pair, one candidate receives the
    combined mass, capped at its size. It is chosen with the probability that leaves its expected mass unchanged.
    """

    def build_state(residual: Column, mass: Column, selected_keys: Column) -> Column:
        fields = {
            "size": residual["size"],
            "key": residual["key"],
            "mass": mass,
            "taken": selected_keys,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def merge(acc: Column, candidate: Column) -> Column:
        def transfer_mass(total: Column) -> Column:
            def allocate(receiver: Column, donor: Column) -> Column:
                saturated = build_state(
                    donor,
                    total - receiver["size"],
                    array_append(acc["taken"], receiver["key"]),
                )
                return when(total >= receiver["size"], saturated).otherwise(
                    build_state(receiver, total, acc["taken"])
                )

            max_mass = least(total, acc["size"])
            min_mass = greatest(total - candidate["size"], lit(0.0))
            acc_receives_mass = (
                candidate["draw"] * (max_mass - min_mass) < acc["mass"] - min_mass
            )
            return when(acc_receives_mass, allocate(acc, candidate)).otherwise(
                allocate(candidate, acc)
            )

        return bind(acc["mass"] + candidate["mass"], transfer_mass)

    initial_state = build_state(
        candidates[0], candidates[0]["mass"], array().cast("array<bigint>")
    )
    return aggregate(F.slice(candidates, 2, size(candidates)), initial_state, merge)
