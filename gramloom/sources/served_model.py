"""Model storage optimized for looking up a few contexts at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gramloom.operators.lookups import bloom_prefilter

_SHARD_EXPR = "int(pmod(xxhash64(w1, w2), 1048576)) AS shard"

# A batch with more shards than this would read nearly every Parquet page anyway.
_MAX_FILTER_SHARDS = 4096

# Each shard in the filter reads one page from every file, so pages are kept small.
_PAGE_ROWS = 1000


class ServedModel:
    """Stores ``w1``, ``w2``, ``w3`` and ``p`` sorted by a hash of the context to enable Parquet page skipping.

    Rows are sorted within partitions: a global sort would recompute the model for sampling and then shuffle it.
    """

    def __init__(self, model: DataFrame, path: str) -> None:
        sharded_df = model.selectExpr("*", _SHARD_EXPR).sortWithinPartitions("shard")
        sharded_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            path, mode="overwrite"
        )
        self._stored = model.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def for_contexts(self, contexts: DataFrame) -> DataFrame:
        """Return a subset of the model that includes all continuations of each ``w1``, ``w2`` in ``contexts``."""
        shards = (
            contexts.selectExpr(_SHARD_EXPR)
            .distinct()
            .limit(_MAX_FILTER_SHARDS + 1)
            .collect()
        )
        if len(shards) > _MAX_FILTER_SHARDS:
            return bloom_prefilter(self._stored.drop("shard"), contexts, ["w1", "w2"])
        shard_list_sql = ", ".join(str(row.shard) for row in shards) or "NULL"
        return self._stored.filter(f"shard IN ({shard_list_sql})").drop("shard")
