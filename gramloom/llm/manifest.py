"""Merkle manifests: a single digest for a whole dataset, with a short inclusion proof for each row.

Each row is a leaf. The leaves of a group, such as a language, are ordered by id and form a tree whose root is the
group's *subroot*. The subroots, ordered by group with null first, form a top-level tree that gives the dataset *root*.

Storing full proofs would take ``log n`` digests per row. A manifest therefore stores only the leaves and one proof per
block of leaves, and computes the row-level proofs on demand.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from gramloom.llm.keyed import select_and_spread
from gramloom.llm.merkle import (
    PROOF_TYPE,
    TreeShape,
    build_level,
    sha256_concat,
    root_from_proof,
    build_proofs,
    build_block_proofs,
    max_tree_width,
)
from gramloom.operators.lookups import look_up, salted_join
from gramloom.sources import files
from gramloom.sources.scratch import materialize

_ENTRY_COLUMNS = ("id.value AS doc_id", "digest AS leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class LeafFormat:
    """Defines a leaf as the SHA-256 of a row's ``id_column`` and ``fields``; ``group_column`` determines its tree.

    A null is encoded as ``-``, and any other value as its UTF-8 byte length, a colon and its text. This distinguishes
    null from the empty string and makes field boundaries unambiguous.
    """

    id_column: str = "doc_id"
    fields: Sequence[str] = ("source", "lang", "n_chars", "text")
    group_column: str = "lang"

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``tree``, ``id`` and ``digest``. The first two are structs, for null-safe joins."""
        selected = select_and_spread(
            docs, self.group_column, self.id_column, *self.fields
        )
        field_names = [f"field_{i}" for i in range(len(self.fields) + 1)]
        return selected.toDF("group", *field_names).select(
            struct(col("group").alias("value")).alias("tree"),
            struct(col(field_names[0]).alias("value")).alias("id"),
            sha256_concat(
                *(_length_prefixed(col(name).cast("string")) for name in field_names)
            ).alias("digest"),
        )


@dataclass(frozen=True, eq=False)
class Manifest:
    """The materialized ``leaves`` of a dataset and the proofs of their ``blocks``."""

    leaves: DataFrame
    blocks: DataFrame
    leaf_format: LeafFormat
    shape: TreeShape

    @cached_property
    def root(self) -> str | None:
        """The root digest to publish with the dataset, or None if the dataset is empty."""
        return self.blocks.agg(first("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the leaf-to-root inclusion ``proof`` for each leaf."""
        return self._proved(self.leaves).selectExpr(*_ENTRY_COLUMNS)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from the row in ``docs`` that has the same id.

        ``verified`` is true if it equals the root. An id missing from ``docs`` has a null ``folded_root`` and fails
        verification. Id matching is null-safe. If several rows share an id, an entry uses an unchanged row if there
        is one, and otherwise the row with the smallest leaf digest. Duplicate counts are not compared.
        """
        actual = materialize(
            self.leaf_format.leaves(docs).select("id", "digest").distinct()
        )
        versions = actual.groupBy("id").agg(
            F.min("digest").alias("found"), count("*").alias("versions")
        )
        versions = materialize(versions)
        matched = salted_join(self.leaves, versions, ["id"], spread_by=["position"])
        if not (duplicate_ids := versions.filter("versions > 1")).isEmpty():
            candidates = salted_join(
                actual, duplicate_ids, ["id"], "left_semi", spread_by=["digest"]
            )
            unchanged = candidates.selectExpr("digest", "digest AS unchanged")
            matched = salted_join(
                matched,
                unchanged,
                ["digest"],
                spread_by=["position"],
                census=self.leaves,
            )
            matched = matched.withColumn("found", coalesce("unchanged", "found"))
        recomputed = self._proved(matched).withColumn(
            "folded_root", root_from_proof(col("found"), col("proof"))
        )
        return recomputed.selectExpr(
            *_ENTRY_COLUMNS, "folded_root", "folded_root <=> root AS verified"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for the new or modified rows of ``docs``, which are not in the manifest."""
        actual = materialize(self.leaf_format.leaves(docs).distinct())
        known = self.leaves.select("digest").distinct()
        return actual.join(known, "digest", "left_anti").selectExpr(*_ENTRY_COLUMNS[:2])

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` that changed since a ``previous`` release, with counts of ``added`` and ``removed``
        leaves; an updated row has one of each. No text is read, and trees with equal subroots are not shuffled.

        Id matching is null-safe, and a difference in a row's duplicate count is reported as a change.
        """
        if self._hashed_columns() != previous._hashed_columns():
            raise ValueError("the manifests hash different columns")
        subroots = [
            manifest.blocks.select("tree", "subroot").distinct()
            for manifest in (self, previous)
        ]
        unchanged_trees = materialize(DataFrame.intersect(*subroots).select("tree"))
        combined = self.leaves.withColumn("sign", lit(1)).unionByName(
            previous.leaves.withColumn("sign", lit(-1))
        )
        candidates = look_up(
            combined, unchanged_trees, ["tree"], "left_anti", spread_by=["position"]
        )
        deltas = (
            candidates.groupBy("id", "digest")
            .agg(F.sum("sign").alias("more"))
            .filter("more != 0")
        )
        aggregates = expr("sum(greatest(more, 0)) AS added"), expr(
            "sum(greatest(-more, 0)) AS removed"
        )
        return deltas.groupBy(col("id.value").alias("doc_id")).agg(*aggregates)

    def write(self, path: str) -> None:
        """Write the manifest to a directory that does not contain one. Metadata is written last to mark completion."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.blocks.write.parquet(f"{path}/blocks")
        metadata = {
            "root": self.root,
            "leaf_format": asdict(self.leaf_format),
            "shape": asdict(self.shape),
        }
        files.write_side_file(
            self.leaves.sparkSession, f"{path}/manifest.json", json.dumps(metadata)
        )

    def _hashed_columns(self) -> list[str]:
        return [self.leaf_format.id_column, *self.leaf_format.fields]

    def _proved(self, leaves: DataFrame) -> DataFrame:
        return build_proofs(
            leaves, self.blocks, max_tree_width(self.leaves), self.shape
        )


def build_manifest(
    docs: DataFrame,
    leaf_format: LeafFormat = LeafFormat(),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest by hashing every row, including its full text, in one scan. Only digests are shuffled.

    Null and empty values produce different leaves, and null is a separate group. Rows with a null id sort last in
    their tree, ties on id are broken by leaf digest, and each duplicate row gets its own leaf. A single leaf is its
    own subroot, and a single subroot is the root. An empty table has no leaves and no root. Columns not listed in
    ``leaf_format`` are ignored, and all digests are independent of row order and partitioning.
    """
    hashed = materialize(
        leaf_format.leaves(docs).withColumn("copy", monotonically_increasing_id())
    )
    leaves = build_level(hashed, [asc_nulls_last("id.value"), "digest", "copy"]).drop(
        "copy"
    )
    blocks = build_block_proofs(
        leaves, max_tree_width(leaves), shape, partial(_join_subroots, shape=shape)
    )
    return Manifest(leaves, blocks, leaf_format, shape)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest saved by :meth:`Manifest.write`. Check its ``root`` against the published one before use."""
    metadata = json.loads(files.read_first_line(spark, f"{path}/manifest.json"))
    leaves, blocks = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "blocks")
    )
    return Manifest(
        leaves,
        blocks,
        LeafFormat(**metadata["leaf_format"]),
        TreeShape(**metadata["shape"]),
    )


def _length_prefixed(text: Column) -> Column:
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _join_subroots(subroots: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each ``tree`` with its ``subroot``, the ``root`` and the ``proof`` between them, for any tree count."""

    def finalize_root(roots: DataFrame) -> DataFrame:
        return roots.select(
            "tree", col("digest").alias("root"), array().cast(PROOF_TYPE).alias("proof")
        )

    level = build_level(
        subroots.selectExpr("0 AS tree", "tree AS group", "digest"), ["group"]
    )
    max_width = max_tree_width(level)
    proofs = build_proofs(
        level,
        build_block_proofs(level, max_width, shape, finalize_root),
        max_width,
        shape,
    )
    return proofs.selectExpr("group AS tree", "digest AS subroot", "root", "proof")
