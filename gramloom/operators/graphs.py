"""Iterative graph algorithms. State is checkpointed, so losing an executor recomputes at most a few iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from gramloom.operators.groups import get_hot_group_threshold
from gramloom.operators.lookups import SkewAwareJoiner, look_up, max_rows_per_slice
from gramloom.operators.tuning import choose_shuffle_partitions
from gramloom.sources.scratch import materialize

_ITERATIONS_PER_JOB = 4

# ID of the virtual node that represents all nodes.
_VIRTUAL_NODE_ID = -1


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and positive ``weight``.

    Teleportation and dangling nodes contribute equally to every node. A virtual node holds this uniform component,
    so each iteration is one join and one aggregation, with no global sum. Edges are partitioned once, with those of
    high-degree nodes split into several blocks, and only scores are shuffled afterwards.
    """
    spark = edges.sparkSession
    rows_per_block = min(
        get_hot_group_threshold(spark), max_rows_per_slice(spark, edges.count())
    )
    nodes = materialize(_index_nodes(edges, rows_per_block))
    num_nodes = max(nodes.count(), 1)
    virtual_node_expr = f"named_struct('id', {_VIRTUAL_NODE_ID}L, 'blocks', {num_nodes // rows_per_block + 1}L)"
    transitions = (
        _build_transitions(edges, nodes, virtual_node_expr, num_nodes)
        .repartition(choose_shuffle_partitions(edges), "id", "block")
        .persist()
    )
    teleport = when(
        col("place.id") == _VIRTUAL_NODE_ID, (1 - damping) / num_nodes
    ).otherwise(0.0)
    scores = spark.range(1, numPartitions=1).select(
        expr(virtual_node_expr).alias("place"), lit(1 / num_nodes).alias("amount")
    )
    try:
        for iteration in range(1, iterations + 1):
            block_scores = scores.selectExpr(
                "place.id", "explode(sequence(0, place.blocks - 1)) AS block", "amount"
            )
            contributions = transitions.join(
                block_scores.hint("shuffle_hash"), ["id", "block"]
            ).groupBy("place")
            scores = contributions.agg(
                (teleport + damping * expr("sum(amount * chance)")).alias("amount")
            )
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    uniform_score = (
        scores.filter(col("place.id") == _VIRTUAL_NODE_ID).agg(F.sum("amount")).scalar()
    )
    score = uniform_score + coalesce("amount", lit(0.0))
    return nodes.join(scores, "place", "left").select("node", score.alias("score"))


def _index_nodes(edges: DataFrame, rows_per_block: int) -> DataFrame:
    """Return each ``node`` with its ``outgoing`` weight and a ``place`` struct of its ID and edge block count."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outgoing"), count("weight").alias("degree")
    )
    index_expr = f"struct(monotonically_increasing_id() AS id, degree DIV {rows_per_block} + 1 AS blocks) AS place"
    return degrees.selectExpr("node", "outgoing", index_expr)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, virtual_node_expr: str, num_nodes: int
) -> DataFrame:
    """Build the transition probabilities (``chance``) from each source ``id`` and ``block`` to a target ``place``.

    Dangling nodes transition to the virtual node, whose transitions are the sum of all nodes' transitions.
    A zero-probability self-loop keeps it from dropping out of the join when the graph has no dangling nodes.
    """
    sources = nodes.selectExpr("node AS source", "outgoing", "place AS origin")
    joiner = SkewAwareJoiner(edges, ["source"], ["target"])
    targets = nodes.selectExpr("node AS target", "place")
    indexed_edges = joiner.look_up(
        joiner.look_up(edges, sources, ["source"]), targets, ["target"]
    )
    dangling_transitions = sources.filter("outgoing IS NULL").select(
        "origin", expr(virtual_node_expr), lit(1 / num_nodes)
    )
    node_transitions = indexed_edges.selectExpr(
        "origin", "place", "weight / outgoing AS chance"
    ).union(dangling_transitions)
    self_loop = edges.sparkSession.range(1, numPartitions=1).selectExpr(
        virtual_node_expr, virtual_node_expr, "0D"
    )
    virtual_transitions = (
        node_transitions.union(self_loop)
        .groupBy("place")
        .agg(F.sum("chance").alias("chance"))
    )
    return node_transitions.union(
        virtual_transitions.selectExpr(virtual_node_expr, "place", "chance")
    ).selectExpr(
        "origin.id",
        "pmod(xxhash64(place.id), origin.blocks) AS block",
        "place",
        "chance",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest member, ``root``. ``edges`` must have two columns.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). These halve long chains without adding
    edges, so the iteration count is logarithmic in component size. Edges of high-degree nodes, such as the root of
    a giant component, are distributed across many tasks.
    """
    src_column, dst_column = edges.columns
    oriented_edges = edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    current_edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum root that each edge's ``endpoint`` points to, or null if there is none.

    ``edges`` must be materialized and directed from the larger ``node`` to the smaller ``root``.
    """
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint, "lowest")
    )
    return look_up(edges, min_neighbours, [endpoint], spread_by=edges.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbour, if it has a smaller one."""
    return with_min_neighbour(edges, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_min_neighbour(edges, "node")
    return edges_with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, member)")
    return (
        endpoints.groupBy("member")
        .agg(expr("min(side) = 0 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
