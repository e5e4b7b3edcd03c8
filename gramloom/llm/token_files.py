"""Write a corpus as token id files in document order, and read documents or sequences back.

Texts are shuffled once, to range-partition them by id. Each task tokenizes its partition and streams it to files in the
:mod:`gramloom.llm.token_format` format. Global offsets are then computed from a running total over the files, so tasks
run independently and token ids are never shuffled.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence
from tokenizers import Tokenizer

from gramloom.llm.batches import chunks, map_rows, release_memory, row_bytes, share
from gramloom.llm.expressions import null_to_empty
from gramloom.llm.keyed import KeyedTable, select_and_spread
from gramloom.llm.token_format import TokenFileWriter, TokenLayout, open_token_file
from gramloom.llm.tokenizing import ID_TYPE, CachingEncoder
from gramloom.operators.groups import global_running_totals
from gramloom.operators.tuning import get_shuffle_partitions, choose_shuffle_partitions
from gramloom.sources import files
from gramloom.sources.scratch import materialize

_TEXT_BATCH_BYTES = 4 * 2**20

# Requested sequences are partitioned and joined to their files in buckets of this many consecutive ids.
_SEQUENCES_PER_RANGE = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Write the token ids of ``docs`` in ascending ``doc_id`` order and return the index (:func:`read_token_index`).

    Each document is stored as the ids of its full text, without special tokens, followed by ``end_id``; a null or empty
    text is stored as ``end_id`` alone. Null document ids sort last, ties are broken by a hash of the text, and
    duplicate rows are all written. Other columns are ignored, and an empty table produces no token files.

    ``folder`` must not already contain an index, and must be writable from Python on the executors. Only files listed
    in the index are valid, as a failed task may leave orphan files. ``tokenizer_path`` points to a ``tokenizers`` JSON
    file, which only needs to be accessible from the driver.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        end_id, layout.pad_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    if end_id < 0 or max_token_id > np.iinfo(ID_TYPE).max:
        raise ValueError("token ids must be unsigned 32-bit numbers")
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder}/index")
    id_type = np.dtype("<u2") if max_token_id < 2**16 else ID_TYPE
    writer = _RangeWriter(
        files.qualify_path(spark, folder),
        share(spark, CachingEncoder(tokenizer_json)),
        end_id,
        layout,
        id_type,
    )

    texts = (
        KeyedTable(select_and_spread(docs, "doc_id", "text"))
        .select("doc_id", "text")
        .withColumn("text", null_to_empty("text"))
    )
    sorted_texts = texts.repartitionByRange(
        choose_shuffle_partitions(docs), "key"
    ).sortWithinPartitions("key")
    written = materialize(
        map_rows(
            sorted_texts,
            writer.write_all,
            "file STRING, documents BIGINT, tokens BIGINT",
        )
    )
    stats = written.withColumn(
        "sequences", F.expr(f"(tokens - 1) DIV {layout.sequence_tokens} + 1")
    )
    totals = global_running_totals(
        stats, ["file"], {"token_end": col("tokens"), "sequence_end": col("sequences")}
    )
    offset_exprs = [
        "token_end - tokens AS first_token",
        "sequence_end - sequences AS first_sequence",
    ]
    totals.selectExpr(*stats.columns, *offset_exprs).write.parquet(f"{folder}/index")
    return read_token_index(spark, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` URI with ``documents``, ``tokens``, ``sequences``, ``first_token`` and ``first_sequence``.

    Both offsets are zero-based and corpus-wide; ``first_token`` excludes padding. The folder may have been moved.
    """
    index = spark.read.parquet(f"{folder}/index")
    return index.withColumn(
        "file", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def read_documents(index: DataFrame) -> DataFrame:
    """Read each document in the indexed files as ``doc_id``, ``start`` (its corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reading fails if a file's token count differs from the index.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for uri, first_token, remaining_tokens in rows:
            with open_token_file(uri) as reader:
                for doc_id, start, ids in reader.documents():
                    remaining_tokens -= len(ids)
                    yield doc_id, first_token + start, len(ids), ids.astype(
                        ID_TYPE
                    ).tobytes()
            if remaining_tokens:
                raise ValueError(
                    f"{uri} differs from its index by {abs(remaining_tokens)} tokens"
                )

    n_partitions = max(
        min(index.count(), get_shuffle_partitions(index.sparkSession)), 1
    )
    partitioned = index.select("file", "first_token", "tokens").repartitionByRange(
        n_partitions, "first_token"
    )
    return map_rows(
        partitioned,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def read_sequences(index: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the ``ids`` and ``mask`` of each distinct ``sequence_id`` in ``requested``, reading only their batches.

    Null or out-of-range sequence ids produce no row.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for uri, file_rows in itertools.groupby(rows, key=itemgetter(0)):
            with open_token_file(uri) as reader:
                for _, first_sequence, sequence_id in file_rows:
                    ids, mask = reader[sequence_id - first_sequence]
                    yield sequence_id, ids.astype(ID_TYPE).tobytes(), mask.to_numpy(
                        zero_copy_only=False
                    )

    bounds = (
        f"({expr}) DIV {_SEQUENCES_PER_RANGE}"
        for expr in ("first_sequence", "first_sequence + sequences - 1")
    )
    file_buckets = index.withColumn("stretch", explode(sequence(*map(F.expr, bounds))))
    sequence_ids = (
        select_and_spread(requested, "sequence_id")
        .distinct()
        .selectExpr("*", f"sequence_id DIV {_SEQUENCES_PER_RANGE} AS stretch")
    )
    joined = sequence_ids.repartition(
        get_shuffle_partitions(index.sparkSession), "stretch"
    ).join(file_buckets, "stretch")
    matched = joined.filter(
        "sequence_id BETWEEN first_sequence AND first_sequence + sequences - 1"
    )
    locations = matched.select(
        "file", "first_sequence", "sequence_id"
    ).sortWithinPartitions("sequence_id")
    return map_rows(
        locations, read_partition, "sequence_id BIGINT, ids BINARY, mask ARRAY<BOOLEAN>"
    )


@dataclass(frozen=True)
class _RangeWriter:
    folder_uri: str
    encoder: Broadcast[CachingEncoder]
    end_id: int
    layout: TokenLayout
    id_type: np.dtype

    def write_all(self, rows: Iterator[tuple]) -> Iterator[tuple[str, int, int]]:
        """Stream a sorted partition to files. File names sort by first key and are unique across task attempts."""
        documents = self._encoded(rows)
        for key, *first_document in documents:
            file_name = f"part-{key + 2**63:016x}-{uuid.uuid4().hex}.arrow"
            file_system, folder = FileSystem.from_uri(self.folder_uri)
            file_system.create_dir(folder)
            with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
                writer = TokenFileWriter(sink, self.layout, self.id_type)
                writer.append(*first_document)
                while writer.tokens < self.layout.file_tokens and (
                    document := next(documents, None)
                ):
                    writer.append(*document[1:])
                writer.finish()
            yield file_name, writer.documents, writer.tokens

    def _encoded(
        self, rows: Iterator[tuple]
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for chunk in chunks(rows, row_bytes, _TEXT_BATCH_BYTES):
            keys, doc_ids, texts = zip(*chunk)
            terminated_ids = (
                np.append(ids, np.uint32(self.end_id))
                for ids in self.encoder.value.encode(texts)
            )
            yield from zip(keys, doc_ids, terminated_ids)
            release_memory()
