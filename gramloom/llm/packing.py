"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are randomly assigned to shards of bounded size, so each shard covers the full length distribution. Each shard
is packed by an island-model grouping genetic algorithm, with the islands evolving in separate tasks. Between epochs, a
shuffle migrates each island's best packing to the next island in a ring topology. The search uses only piece lengths.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gramloom.llm.grouping_genetic import Island
from gramloom.operators.tuning import broadcast_if_small, get_shuffle_partitions
from gramloom.sources.scratch import materialize

_INDIVIDUAL_SCHEMA = "shard BIGINT, island BIGINT, lengths ARRAY<BIGINT>, packing ARRAY<BIGINT>, cost ARRAY<BIGINT>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each of a shard's ``islands`` keeps ``population`` packings and produces
    ``generations`` offspring in each of its ``epochs``. A shard holds ``shard_pieces`` pieces on average, and wastes
    about half a sequence of capacity at its end.
    """

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "shard_pieces, islands, population and epochs must be at least 1"
            )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Every row, including duplicates, is a separate piece. Input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. ``length`` must be between 1 and ``capacity``. Pieces within
    a sequence are ordered longest first.

    Pieces of equal length are interchangeable and are placed in input order. The result is therefore deterministic for
    the same rows and partitioning; a different partitioning gives different sequences of comparable quality.
    """
    input_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    wrapped = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), col("length").cast("long")
    )
    indexed = materialize(wrapped.withColumn("item", monotonically_increasing_id()))
    items = indexed.select("item", "length")
    num_invalid, num_partial = items.agg(
        count_if(~col("length").between(1, capacity).eqNullSafe(True)),
        count_if(col("length") < capacity),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}"
        )

    num_shards = max(math.ceil(num_partial / config.shard_pieces), 1)
    placements = materialize(
        _assign_placements(
            items.filter(col("length") < capacity), num_shards, capacity, config
        )
    )
    joined = indexed.join(broadcast_if_small(placements), "item", "left")
    packed = joined.select(
        "piece.*", coalesce("sequence_id", "item"), coalesce("offset", lit(0))
    )
    return packed.toDF(*input_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed, tokenized pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved. Empty input produces no sequences.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", token_ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
        )
    )


def _assign_placements(
    items: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each ``item``. A sequence takes the id of its first item."""
    shard = pmod(xxhash64("item", lit(config.seed)), lit(num_shards)).alias("shard")
    members = sort_array(collect_list(struct("length", "item")), asc=False)
    shards = materialize(items.groupBy(shard).agg(members.alias("members")))
    solutions = shards.join(
        _find_best_packings(shards, num_shards, capacity, config), "shard"
    )
    exploded = solutions.select("shard", inline(arrays_zip("members", "packing")))
    binned = exploded.select("shard", "packing", "members.*")
    sequence_window = Window.partitionBy("shard", "packing").orderBy(
        desc("length"), "item"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    return binned.select(
        "item",
        first("item").over(sequence_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def _find_best_packings(
    shards: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    num_partitions = min(
        get_shuffle_partitions(shards.sparkSession), num_shards * config.islands
    )
    individuals = shards.selectExpr(
        "shard",
        f"explode(sequence(0L, {config.islands - 1})) AS island",
        "members.length AS lengths",
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_step(epoch, capacity, config), _INDIVIDUAL_SCHEMA
        )
    return individuals.groupBy("shard").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )


def _make_epoch_step(epoch: int, capacity: int, config: EvolutionConfig):
    """Build a function that evolves an island for one epoch and copies its best individual to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        if epoch == 0:
            population = island.founders(config.population)
        else:
            population = sorted(
                (packing.values.to_numpy() for packing in table["packing"]),
                key=np.ndarray.tobytes,
            )
        fittest = island.evolve(population, config.generations, config.population)
        assignments = [
            *((island_id, packing) for packing in fittest),
            ((island_id + 1) % config.islands, fittest[0]),
        ]
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard,
                    "island": target,
                    "lengths": lengths,
                    "packing": packing,
                    "cost": island.cost(packing),
                }
                for target, packing in assignments
            ]
        )

    return evolve_island
