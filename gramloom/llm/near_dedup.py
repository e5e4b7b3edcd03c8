"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a sharded byte-position index.

A single index over all fingerprints would make 1/32 of all pairs candidates, so it is sharded by *anchors*: sets of
byte positions, chosen so that two fingerprints with enough shared bytes match on at least one full anchor. A shard
holds the fingerprints with the same value for one anchor, and its index counts matches on the other bytes. With
two-byte anchors, about one pair in 700,000 is a candidate, and the count filter passes 1% of those on to verification.
No matching pair is missed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gramloom.llm.batches import map_rows
from gramloom.llm.byte_index import FINGERPRINT_BYTES, covering_masks, link_cells
from gramloom.llm.expressions import null_to_empty
from gramloom.llm.keyed import KeyedTable
from gramloom.operators.graphs import connected_components
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import broadcast_if_small, get_shuffle_partitions
from gramloom.sources.scratch import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents are linked if their fingerprints, computed over shingles of ``shingle_words`` words,
    have a Hamming distance of at most ``max_distance``.

    The other settings affect only performance. Index shards larger than ``block_rows`` are split. Each increment of
    ``anchor_bytes`` reduces the candidate pairs about a hundredfold and triples the shuffled entries; a third byte
    pays off from tens of millions of documents upwards.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_rows: int = 4096
    anchor_bytes: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_rows, self.anchor_bytes) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BYTES
        ):
            raise ValueError(
                f"SimHash needs 0 <= max_distance < {FINGERPRINT_BYTES}, and its other settings at least 1"
            )

    def anchor_masks(self) -> list[int]:
        """Return the anchor bit masks. Each leaves at least one byte shared by linked fingerprints for the index."""
        shared_bytes = FINGERPRINT_BYTES - self.max_distance
        return covering_masks(shared_bytes, min(self.anchor_bytes, shared_bytes - 1))


def find_near_copies(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed), ``component_id``, ``group_size`` and ``kept`` for each input row.

    Linked documents form connected components. A component's id is its smallest ``doc_id``, or null if all its ids
    are null. Exactly one row with that id is marked ``kept``, even if there are duplicate rows. Null texts and texts
    without words have fingerprint 0 and are linked like any others. Other columns are dropped.
    """
    return _mark_near_duplicates(KeyedTable(docs), settings).drop("key")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return the row that :func:`find_near_copies` marks as ``kept`` in each component, with all its columns."""
    table = KeyedTable(docs)
    return table.without(_mark_near_duplicates(table, settings).filter("NOT kept"))


def simhash(content: bytes, shingle_words: int) -> int:
    """Compute the signed fingerprint of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = content.lower().split()
    shifted = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))),
        np.uint8,
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    return map_rows(
        texts.select(
            "key", "doc_id", null_to_empty("text").cast("binary").alias("content")
        ),
        lambda rows: (
            (key, doc_id, simhash(content, shingle_words))
            for key, doc_id, content in rows
        ),
        "key BIGINT, doc_id BIGINT, fingerprint BIGINT",
    )


def _mark_near_duplicates(table: KeyedTable, settings: SimHash) -> DataFrame:
    """Label each row with its component. Fingerprints are deduplicated first, so exact duplicates are indexed once."""
    fingerprints = materialize(
        _compute_fingerprints(table.select("doc_id", "text"), settings.shingle_words)
    )
    aggregates = [
        F.min("owner").alias("owner"),
        F.min("least_id").alias("least_id"),
        F.sum("size").alias("size"),
    ]
    singletons = fingerprints.selectExpr(
        "fingerprint", "key AS owner", "doc_id AS least_id", "1L AS size"
    )
    distinct = materialize(singletons.groupBy("fingerprint").agg(*aggregates))

    labelled = materialize(
        _with_roots(
            distinct, link_fingerprints(distinct.select("fingerprint"), settings)
        )
    )
    groups = materialize(labelled.groupBy("root").agg(*aggregates).filter("size > 1"))
    members = look_up(
        labelled.select("fingerprint", "root"),
        groups,
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    )
    return look_up(
        fingerprints,
        materialize(members.drop("root")),
        ["fingerprint"],
        spread_by=["key"],
    ).selectExpr(
        "key",
        "doc_id",
        "fingerprint",
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(size, 1L) AS group_size",
        "coalesce(owner = key, true) AS kept",
    )


def link_fingerprints(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return the component ``root`` of each non-root ``node``, given materialized, distinct ``fingerprint`` values.

    An oversized shard is first searched block by block, which connects most of a large near-duplicate cluster. Its
    blocks are then searched in pairs, skipping pairs that lie entirely within its largest component.
    """
    entries = _assign_shards(
        fingerprints.withColumn("root", col("fingerprint")), settings
    )
    shard_sizes = (
        entries.groupBy("shard").count().filter(col("count") > settings.block_rows)
    )
    oversized = materialize(
        shard_sizes.select(
            "shard", ceil(col("count") / settings.block_rows).alias("blocks")
        )
    )
    with_block_counts = look_up(
        entries, oversized, ["shard"], spread_by=["fingerprint"]
    )
    cells = with_block_counts.withColumn(
        "cell", xxhash64("shard", _assign_block(coalesce("blocks", lit(1))))
    )
    components = connected_components(materialize(_find_links(cells, settings)))
    if oversized.isEmpty():
        return components
    labelled = _assign_shards(
        materialize(_with_roots(fingerprints, components)), settings
    )
    members = materialize(
        look_up(labelled, oversized, ["shard"], "left_semi", spread_by=["fingerprint"])
    )
    return connected_components(
        components.union(
            materialize(_find_links(_assign_block_pairs(members, settings), settings))
        )
    )


def _with_roots(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    roots = broadcast_if_small(components.withColumnRenamed("node", "fingerprint"))
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _assign_shards(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Assign each fingerprint to one shard per anchor. A hash collision only causes shards to be searched together."""
    exploded = fingerprints.withColumn(
        "mask", explode(lit(settings.anchor_masks()).cast("array<bigint>"))
    )
    return exploded.withColumn("shard", expr("xxhash64(mask, fingerprint & mask)"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("shard", "fingerprint"), num_blocks)


def _assign_block_pairs(members: DataFrame, settings: SimHash) -> DataFrame:
    """Replicate the members of oversized shards into one ``cell`` per pair of blocks that may contain a new link.

    Members of the shard's largest component go in the last blocks, which need not be compared with each other.
    """
    component_sizes = members.groupBy("shard", "root").count()
    plans = component_sizes.groupBy("shard").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / settings.block_rows).alias("loose"),
        ceil(F.max("count") / settings.block_rows).alias("settled"),
    )
    joined = look_up(
        members,
        materialize(plans.filter("loose > 0")),
        ["shard"],
        "inner",
        spread_by=["fingerprint"],
    )
    other_blocks = col("loose")
    largest_blocks = col("settled")
    in_largest = col("root") == col("largest")
    block = when(in_largest, other_blocks + _assign_block(largest_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    paired = joined.withColumn("block", block).withColumn(
        "other", explode(paired_blocks)
    )
    return paired.withColumn(
        "cell", xxhash64("shard", least("block", "other"), greatest("block", "other"))
    )


def _find_links(cells: DataFrame, settings: SimHash) -> DataFrame:
    entries = cells.select("cell", "mask", "fingerprint", "root")
    partitioned = entries.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    max_distance = settings.max_distance
    return partitioned.mapInArrow(
        lambda batches: link_cells(batches, max_distance), "node BIGINT, root BIGINT"
    )
