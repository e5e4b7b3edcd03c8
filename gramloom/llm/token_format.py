"""Arrow file format for token ids, giving training loaders random access to sequences without a full scan or copy.

Each file is an uncompressed Arrow IPC stream followed by a footer that indexes its record batches. Documents are
concatenated and split into fixed-length sequences, one per row. Only the last batch may be shorter than the others, and
only the last sequence is padded.

==============  ==================================================================================================
``ids``         a fixed-size list of unsigned integers, 16-bit if the vocabulary fits
``mask``        a fixed-size list of booleans: true for a token, false for padding
``documents``   the ``doc_id``, ``offset`` and total ``length`` of each document that starts in the sequence
==============  ==================================================================================================

The end-of-document id can also appear inside a text, so readers use ``documents`` to find document boundaries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_DOCUMENTS_TYPE = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("length", pa.int64())])
)


@dataclass(frozen=True)
class TokenLayout:
    """Size settings for token files. Each batch holds ``batch_sequences`` sequences of ``sequence_tokens`` ids. A file
    rolls over after the document that brings it to ``file_tokens``, so documents never span files.
    """

    sequence_tokens: int = 2048
    batch_sequences: int = 128
    file_tokens: int = 2**28
    pad_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.sequence_tokens, self.batch_sequences, self.file_tokens) < 1
            or self.pad_id < 0
        ):
            raise ValueError(
                "sequence_tokens, batch_sequences and file_tokens must be positive, and pad_id unsigned"
            )


class TokenFileWriter:
    """Streaming writer for a single token file. Buffers at most one batch plus the latest document."""

    def __init__(
        self, sink: pa.NativeFile, layout: TokenLayout, id_type: np.dtype
    ) -> None:
        self.documents = self.tokens = 0
        self._layout, self._id_type = layout, id_type
        ids_type, mask_type = (
            pa.list_(t, layout.sequence_tokens)
            for t in (pa.from_numpy_dtype(id_type), pa.bool_())
        )
        self._schema = pa.schema(
            {"ids": ids_type, "mask": mask_type, "documents": _DOCUMENTS_TYPE}
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._written = 0
        self._held_ids = []
        self._held_documents = deque()

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document, which must contain at least one token id."""
        self._held_ids.append(ids.astype(self._id_type))
        self._held_documents.append((self.tokens, doc_id, len(ids)))
        self.documents, self.tokens = self.documents + 1, self.tokens + len(ids)
        self._write_batches(self._layout.sequence_tokens * self._layout.batch_sequences)

    def finish(self) -> None:
        """Flush buffered tokens and write the footer. The file is unreadable until this is called."""
        self._write_batches(1)
        self._file.close()

    def _write_batches(self, min_tokens: int) -> None:
        if self.tokens - self._written < min_tokens:
            return
        buffered = np.concatenate(self._held_ids)
        while len(buffered) >= min_tokens:
            ids, buffered = np.split(
                buffered, [self._layout.sequence_tokens * self._layout.batch_sequences]
            )
            self._file.write_batch(self._batch(ids))
            self._written += len(ids)
        self._held_ids = [buffered.copy()]

    def _batch(self, ids: np.ndarray) -> pa.RecordBatch:
        seq_len = self._layout.sequence_tokens
        padded = np.pad(
            ids, (0, -len(ids) % seq_len), constant_values=self._layout.pad_id
        )
        mask = np.pad(np.ones(len(ids), bool), (0, -len(ids) % seq_len))
        docs_by_sequence = [[] for _ in range(len(padded) // seq_len)]
        while self._held_documents and self._held_documents[0][0] < self._written + len(
            ids
        ):
            start, doc_id, length = self._held_documents.popleft()
            seq_idx, offset = divmod(start - self._written, seq_len)
            docs_by_sequence[seq_idx].append((doc_id, offset, length))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
            for values in (padded, mask)
        ]
        return pa.record_batch(
            [*columns, pa.array(docs_by_sequence, _DOCUMENTS_TYPE)], schema=self._schema
        )


class TokenFile:
    """Random-access reader for a token file. Sequences are zero-copy views when the source is memory-mapped."""

    def __init__(self, source: pa.NativeFile) -> None:
        reader = pa.ipc.open_file(source)
        self._batch = lru_cache(maxsize=2)(reader.get_batch)
        self._batches = reader.num_record_batches
        self._batch_sequences = self._batch(0).num_rows
        self._sequences = (self._batches - 1) * self._batch_sequences + self._batch(
            self._batches - 1
        ).num_rows
        self.sequence_tokens = reader.schema.field("ids").type.list_size

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of the sequence at index ``number``."""
        batch_idx, row = divmod(range(self._sequences)[number], self._batch_sequences)
        return (
            self._batch(batch_idx)["ids"][row].values.to_numpy(),
            self._batch(batch_idx)["mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within the file and token ids, in file order."""
        for batch_idx in range(self._batches):
            docs_by_sequence = self._batch(batch_idx)["documents"].to_pylist()
            for seq_idx, docs in enumerate(
                docs_by_sequence, start=batch_idx * self._batch_sequences
            ):
                for document in docs:
                    start = seq_idx * self.sequence_tokens + document["offset"]
                    yield document["doc_id"], start, self._tokens(
                        start, start + document["length"]
                    )

    def _tokens(self, start: int, end: int) -> np.ndarray:
        tokens_per_batch = self._batch_sequences * self.sequence_tokens
        batch_indices = range(
            start // tokens_per_batch, (end - 1) // tokens_per_batch + 1
        )
        batches = (
            (self._batch(i)["ids"].values.to_numpy(), i * tokens_per_batch)
            for i in batch_indices
        )
        return np.concatenate(
            [ids[max(start - offset, 0) : end - offset] for ids, offset in batches]
        )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file. Local files are memory-mapped; remote files are read one batch at a time."""
    file_system, path = FileSystem.from_uri(uri)
    opener = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file
    )
    with opener(path) as source:
        yield TokenFile(source)
