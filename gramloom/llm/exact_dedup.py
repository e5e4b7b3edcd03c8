"""Exact deduplication using radix tries that compare full byte strings.

Each task first combines duplicates map-side in a trie, so even a text that makes up a third of the corpus is shuffled
only a few times per task. The distinct strings are then partitioned by length and content hash, and a second trie picks
the row to keep (the ``owner``) for each. Rows are joined to their duplicate group on SHA-256, so a group's members are
never collected into a list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lower, sha2, unhex, xxhash64

from gramloom.llm.batches import map_rows
from gramloom.llm.expressions import null_to_empty
from gramloom.llm.keyed import KeyedTable
from gramloom.llm.radix_trie import Entry, combine_with_spill, combine_in_memory
from gramloom.operators.lookups import look_up
from gramloom.sources import files
from gramloom.sources.scratch import materialize, new_scratch_path

TRIE_BYTES = 64 * 2**20

KeepPolicy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is marked ``kept``: the one
    with the smallest or largest id, depending on ``keep``. Null ids rank last, and ties still keep exactly one row.
    Other columns are dropped. Each task holds about ``trie_bytes`` of text in memory and spills the rest to the shared
    checkpoint directory.
    """
    marked_docs = _mark_duplicates(_build_keyed_table(docs, keep), trie_bytes)
    return marked_docs.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all their original columns."""
    table = _build_keyed_table(docs, keep)
    return table.without(_mark_duplicates(table, trie_bytes).filter("NOT kept"))


def _build_keyed_table(docs: DataFrame, keep: KeepPolicy) -> KeyedTable:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return KeyedTable(docs, descending=keep == "largest")


def _mark_duplicates(table: KeyedTable, trie_bytes: int) -> DataFrame:
    contents = table.select("doc_id", "text").select(
        null_to_empty("text").cast("binary").alias("content"), "key", "doc_id"
    )
    duplicate_groups = materialize(_find_duplicate_groups(contents, trie_bytes))
    digests = materialize(
        contents.select("key", "doc_id", unhex(sha2("content", 256)).alias("digest"))
    )
    return look_up(digests, duplicate_groups, ["digest"], spread_by=["key"]).selectExpr(
        "key",
        "doc_id",
        "digest",
        "IF(owner IS NULL, doc_id, owner_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(owner = key, true) AS kept",
    )


def _find_duplicate_groups(contents: DataFrame, trie_bytes: int) -> DataFrame:
    """Return ``digest``, ``owner``, ``owner_id`` and ``copies`` for each text that occurs in more than one row."""
    spill_uri = files.qualify_path(
        contents.sparkSession, new_scratch_path(contents.sparkSession)
    )

    def iter_duplicate_groups(entries: Iterator[Entry]) -> Iterator[tuple]:
        for content, owner_key, owner_id, group_size in combine_with_spill(
            entries, trie_bytes, spill_uri
        ):
            if group_size > 1:
                yield hashlib.sha256(content).digest(), owner_key, owner_id, group_size

    combined = map_rows(
        contents.withColumn("copies", lit(1)),
        lambda entries: combine_in_memory(entries, trie_bytes),
        "content BINARY, owner BIGINT, owner_id BIGINT, copies BIGINT",
    )
    partitioned = combined.repartition(length("content"), xxhash64("content"))
    return map_rows(
        partitioned,
        iter_duplicate_groups,
        "digest BINARY, owner BIGINT, owner_id BIGINT, copies BIGINT",
    )
