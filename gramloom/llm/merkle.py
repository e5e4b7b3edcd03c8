"""Merkle forests built with window functions.

Each level of a forest is a table with one row per node: its ``tree``, its zero-based ``position``, the ``width`` of
the tree at that level, and its ``digest``. Until one node remains, each group of ``arity`` consecutive siblings gets a
parent, which is the SHA-256 of their concatenated hex digests. The last group may be smaller, down to a single node.

Windows are partitioned by aligned *blocks* of about a thousand nodes rather than by whole tree. Each block is a
subtree, so one shuffle computes all its levels, and only the block roots are passed to the next shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from gramloom.operators.groups import global_running_totals
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import broadcast_if_small
from gramloom.sources.scratch import materialize

# The left and right sibling digests at each level of the path from a node to the root.
PROOF_TYPE = "ARRAY<STRUCT<left: ARRAY<STRING>, right: ARRAY<STRING>>>"


@dataclass(frozen=True)
class TreeShape:
    """A parent has up to ``arity`` children. ``block_nodes`` caps the rows per window and does not affect digests."""

    arity: int = 2
    block_nodes: int = 1024

    def __post_init__(self) -> None:
        if not 2 <= self.arity <= self.block_nodes:
            raise ValueError("a tree needs 2 <= arity <= block_nodes")

    def block_levels(self, max_width: int) -> int:
        """Return the number of levels computed per shuffle for trees that are at most ``max_width`` nodes wide."""
        spans = (self.arity**levels for levels in itertools.count())
        return next(
            n
            for n, span in enumerate(spans)
            if span >= max_width or span * self.arity > self.block_nodes
        )


def sha256_concat(*parts: Column | str) -> Column:
    """Concatenate strings and string arrays and return their SHA-256 as lower-case hex."""
    return sha2(concat_ws("", *parts), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its inclusion proof. Return null if the leaf is null."""
    return when(
        leaf.isNotNull(),
        aggregate(
            proof, leaf, lambda node, step: sha256_concat(step.left, node, step.right)
        ),
    )


def proof_siblings(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered by level and then from left to right."""
    return flatten(transform(proof, lambda step: concat(step.left, step.right)))


def build_level(nodes: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position`` and ``width`` and materialize. ``tree`` must be non-null and ``order_by`` must have no ties.

    Rows are numbered over range partitions of the whole table, so even a dominant tree is spread across all tasks.
    """
    numbered = materialize(
        global_running_totals(nodes, ["tree", *order_by], {"place": lit(1)})
    )
    tree_stats = materialize(
        numbered.groupBy("tree").agg(
            F.min("place").alias("first"), count("*").alias("width")
        )
    )
    joined = look_up(numbered, tree_stats, ["tree"], "inner", spread_by=["place"])
    return materialize(
        joined.selectExpr(*nodes.columns, "place - first AS position", "width")
    )


def max_tree_width(level: DataFrame) -> int:
    """Return the largest node count of any tree at this level."""
    return level.agg(F.max("width")).first()[0] or 0


def build_proofs(
    level: DataFrame, blocks: DataFrame, max_width: int, shape: TreeShape
) -> DataFrame:
    """Add to each row of a complete level its ``proof`` and its block's other columns from :func:`build_block_proofs`.

    The join keys match the window partition keys, so proofs are assembled within each partition and never shuffled.
    """
    lookup = broadcast_if_small(blocks.withColumnRenamed("proof", "block_proof"))
    joined = _build_block_subtrees(
        level, shape.block_levels(max_width), shape.arity
    ).join(lookup, ["tree", "block"], "left")
    return joined.withColumn("proof", concat("proof", "block_proof")).drop(
        "block", "top", "block_proof"
    )


def build_block_proofs(
    level: DataFrame,
    max_width: int,
    shape: TreeShape,
    finalize_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize one row per ``tree`` and ``block`` of a level, with the ``proof`` from the block root upwards.

    ``finalize_roots`` receives the ``tree`` and ``digest`` of each root. For each ``tree``, it returns the rest of
    the ``proof`` and any extra columns to add to all nodes of that tree.
    """
    num_levels = shape.block_levels(max_width)
    span = shape.arity**num_levels
    root_rows = _build_block_subtrees(
        level.select("tree", "position", "width", "digest"), num_levels, shape.arity
    ).filter("top IS NOT NULL")
    parent_exprs = ["block AS position", f"(width - 1) DIV {span} + 1 AS width"]
    block_roots = materialize(
        root_rows.selectExpr("tree", *parent_exprs, "top AS digest")
    )
    max_width = -(-max_width // span)
    if max_width <= 1:
        return materialize(
            finalize_roots(block_roots.select("tree", "digest")).withColumn(
                "block", lit(0).cast("long")
            )
        )
    proofs = build_proofs(
        block_roots,
        build_block_proofs(block_roots, max_width, shape, finalize_roots),
        max_width,
        shape,
    )
    return materialize(
        proofs.withColumnRenamed("position", "block").drop("width", "digest")
    )


def _build_block_subtrees(level: DataFrame, num_levels: int, arity: int) -> DataFrame:
    """Add each node's ``block`` and in-block ``proof``, and set ``top`` to the block root on each block's first row.

    A parent is stored in the row of its first child, so siblings at each height are a fixed number of rows apart.
    """
    block_window = Window.partitionBy("tree", "block").orderBy("position")
    nodes = level.withColumns(
        {"block": expr(f"position DIV {arity**num_levels}"), "top": col("digest")}
    )
    steps = [f"step_{height}" for height in range(num_levels)]
    for height, step in enumerate(steps):
        nodes = nodes.withColumn(step, _siblings(arity**height, arity, block_window))
        parent = when(isnull(step), col("top")).otherwise(
            sha256_concat("top", f"{step}.right")
        )
        nodes = nodes.withColumn(
            "top", when(col("position") % arity ** (height + 1) == 0, parent)
        )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ancestor_steps = array(
        *(last(step, ignorenulls=True).over(running_window) for step in steps)
    ).cast(PROOF_TYPE)
    return (
        nodes.withColumn("proof", ancestor_steps)
        .withColumn("proof", array_compact("proof"))
        .drop(*steps)
    )


def _siblings(stride: int, arity: int, window: WindowSpec) -> Column:
    """Return the left and right siblings of the node in every ``stride``-th row; null for other rows and for roots."""
    index = expr(f"position DIV {stride}")
    num_nodes = expr(f"(width - 1) DIV {stride} + 1")
    slot = index % arity
    group_size = least(num_nodes - (index - slot), lit(arity))
    left = [
        when(slot >= offset, lag("top", offset * stride).over(window))
        for offset in range(arity - 1, 0, -1)
    ]
    right = [
        when(slot + offset < group_size, lead("top", offset * stride).over(window))
        for offset in range(1, arity)
    ]
    siblings = struct(
        array_compact(array(*left)).alias("left"),
        array_compact(array(*right)).alias("right"),
    )
    return when((col("position") % stride == 0) & (num_nodes > 1), siblings)
