"""Compressed radix (Patricia) trie that deduplicates byte strings within a task, keeping the smallest key of each."""

from __future__ import annotations

import heapq
import itertools
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem

from gramloom.llm.batches import chunks, row_bytes, iter_rows

# (byte string, smallest key seen, id associated with that key, occurrence count)
Entry = tuple[bytes, int, "int | None", int]

_RUN_SCHEMA = pa.schema(
    {
        "content": pa.large_binary(),
        "key": pa.int64(),
        "id": pa.int64(),
        "copies": pa.int64(),
    }
)
_SPILL_BATCH_BYTES = 2**18

# Maximum number of runs read at once. Each holds an open file and one batch in memory.
MERGE_FAN_IN = 64

# Approximate memory footprint of a node, excluding its label.
_NODE_OVERHEAD_BYTES = 320


class _Node:
    __slots__ = ("label", "children", "terminal")

    def __init__(
        self, label: bytes, children: dict[int, _Node], terminal: tuple | None
    ) -> None:
        self.label = label
        self.children = children
        self.terminal = terminal


class RadixTrie:
    """Maps byte strings to their smallest key, id and count. Strings sharing a first byte form a removable subtree."""

    def __init__(self) -> None:
        self._subtrees: dict[bytes, _Node] = {}
        self._subtree_bytes: dict[bytes, int] = defaultdict(int)
        self.memory_bytes = 0

    def insert(
        self, content: bytes, key: int, record_id: int | None, copies: int
    ) -> None:
        """Add ``copies`` to the count at the string's terminal node, keeping the smallest key and its id."""
        prefix = content[:1]
        if prefix not in self._subtrees:
            self._subtrees[prefix] = _Node(prefix, {}, None)
        node, added_bytes = _find_or_create_node(self._subtrees[prefix], content)
        min_key, min_key_id, count = node.terminal or (key, record_id, 0)
        node.terminal = (
            (key, record_id, count + copies)
            if key < min_key
            else (min_key, min_key_id, count + copies)
        )
        self._subtree_bytes[prefix] += added_bytes
        self.memory_bytes += added_bytes

    def prefixes(self) -> list[bytes]:
        """Return the subtree prefixes in descending order of memory usage."""
        return sorted(self._subtrees, key=self._subtree_bytes.get, reverse=True)

    def take(self, prefix: bytes) -> Iterator[Entry]:
        """Remove a subtree and return its entries in byte order."""
        self.memory_bytes -= self._subtree_bytes.pop(prefix, 0)
        return (
            _walk(self._subtrees.pop(prefix)) if prefix in self._subtrees else iter(())
        )


def _find_or_create_node(node: _Node, content: bytes) -> tuple[_Node, int]:
    """Return the node where ``content`` ends, creating it if needed, and the estimated bytes allocated."""
    position = added_bytes = 0
    while True:
        if not content.startswith(node.label, position):
            prefix_length = _common_prefix_length(node.label, content, position)
            child = _Node(node.label[prefix_length:], node.children, node.terminal)
            node.label, node.children, node.terminal = (
                node.label[:prefix_length],
                {child.label[0]: child},
                None,
            )
            added_bytes += _NODE_OVERHEAD_BYTES
        position += len(node.label)
        if position == len(content):
            return node, added_bytes
        if content[position] not in node.children:
            node.children[content[position]] = _Node(content[position:], {}, None)
            added_bytes += _NODE_OVERHEAD_BYTES + len(content) - position
        node = node.children[content[position]]


def _common_prefix_length(label: bytes, content: bytes, position: int) -> int:
    """Return the common prefix length of ``label`` and ``content[position:]``. ``label`` must not match in full."""
    view, low, high = memoryview(label), 0, len(label)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if content.startswith(view[:mid], position) else (low, mid)
        )
    return low


def _walk(root: _Node) -> Iterator[Entry]:
    path, stack = bytearray(), [(0, root)]
    while stack:
        depth, node = stack.pop()
        path[depth:] = node.label
        if node.terminal:
            yield (bytes(path), *node.terminal)
        stack.extend(
            (len(path), node.children[byte])
            for byte in sorted(node.children, reverse=True)
        )


def combine_in_memory(
    entries: Iterable[Entry], max_memory_bytes: int
) -> Iterator[Entry]:
    """Partially aggregate duplicate strings, flushing the largest subtree whenever the memory limit is exceeded."""
    trie = RadixTrie()
    for entry in entries:
        trie.insert(*entry)
        while trie.memory_bytes > max_memory_bytes:
            yield from trie.take(trie.prefixes()[0])
    for prefix in trie.prefixes():
        yield from trie.take(prefix)


def combine_with_spill(
    entries: Iterable[Entry], max_memory_bytes: int, spill_uri: str
) -> Iterator[Entry]:
    """Fully aggregate duplicate strings, spilling the largest subtree whenever the memory limit is exceeded.

    Each spill is a sorted run. A final streaming merge combines the runs of each subtree, in multiple passes if
    needed. Runs are written to a temporary directory under ``spill_uri``, which is deleted afterwards.
    """
    trie = RadixTrie()
    runs = _SpilledRuns(f"{spill_uri}/{uuid.uuid4().hex}")
    try:
        for entry in entries:
            trie.insert(*entry)
            while trie.memory_bytes > max_memory_bytes:
                spill_prefix = trie.prefixes()[0]
                runs.write(spill_prefix, trie.take(spill_prefix))
        for prefix in sorted({*trie.prefixes(), *runs.paths}):
            yield from _merged([trie.take(prefix), *runs.read(prefix)])
    finally:
        runs.discard()


def _merged(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, yielding each distinct string with its smallest key and total count."""
    for _, group in itertools.groupby(
        heapq.merge(*runs, key=itemgetter(0, 1)), key=itemgetter(0)
    ):
        content, key, record_id, copies = next(group)
        yield content, key, record_id, copies + sum(entry[3] for entry in group)


class _SpilledRuns:
    """Spill files for one task attempt. The file system is not accessed until the first run is written."""

    def __init__(self, folder_uri: str) -> None:
        self._folder_uri = folder_uri
        self._file_system = self._folder = None
        self.paths: dict[bytes, list[str]] = {}

    def write(self, prefix: bytes, entries: Iterable[Entry]) -> None:
        if self._folder is None:
            self._file_system, folder = FileSystem.from_uri(self._folder_uri)
            self._file_system.create_dir(folder)
            self._folder = folder
        paths = self.paths.setdefault(prefix, [])
        paths.append(f"{self._folder}/subtree-{prefix.hex()}-{uuid.uuid4().hex}.arrow")
        with self._file_system.open_output_stream(paths[-1]) as file, pa.ipc.new_stream(
            file, _RUN_SCHEMA
        ) as writer:
            for chunk in chunks(entries, row_bytes, _SPILL_BATCH_BYTES):
                writer.write_batch(
                    pa.record_batch(
                        [list(column) for column in zip(*chunk)], schema=_RUN_SCHEMA
                    )
                )

    def read(self, prefix: bytes) -> list[Iterator[Entry]]:
        """Return a subtree's runs, first merging the oldest until at most ``MERGE_FAN_IN`` remain."""
        paths = self.paths.get(prefix, [])
        while len(paths) > MERGE_FAN_IN:
            oldest_paths = [paths.pop(0) for _ in range(MERGE_FAN_IN)]
            self.write(prefix, _merged(map(self._entries, oldest_paths)))
            for path in oldest_paths:
                self._file_system.delete_file(path)
        return [self._entries(path) for path in paths]

    def discard(self) -> None:
        if self._folder is not None:
            self._file_system.delete_dir(self._folder)

    def _entries(self, path: str) -> Iterator[Entry]:
        with self._file_system.open_input_stream(path) as file:
            yield from iter_rows(pa.ipc.open_stream(file))
