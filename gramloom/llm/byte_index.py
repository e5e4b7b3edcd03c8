"""Byte-position inverted index for linking near-duplicate 64-bit fingerprints within a task's cells.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their 8 bytes, so they match in at least
``8 - d`` byte positions. The index holds a posting list per cell and (position, byte). Scanning these lists counts the
matching bytes of each pair. Pairs below the minimum are pruned, and the rest are verified by exact Hamming distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

FINGERPRINT_BYTES = 8

_MAX_BATCH_PAIRS = 2**19

# Posting lists longer than this come from large clusters of near duplicates. Each of their entries is first compared
# with a window of following entries, one pass per window size. This connects most of the cluster, and pairs that are
# already connected are skipped when counting matches.
_LONG_POSTING_LIST_SIZE = 64
_LONG_LIST_WINDOWS = (1, 16)


def covering_masks(shared_bytes: int, anchor_bytes: int) -> list[int]:
    """Return signed masks of ``anchor_bytes`` positions such that any ``shared_bytes`` positions contain a mask."""
    uncovered = [
        set(positions)
        for positions in itertools.combinations(range(FINGERPRINT_BYTES), shared_bytes)
    ]
    anchors = [
        set(positions)
        for positions in itertools.combinations(range(FINGERPRINT_BYTES), anchor_bytes)
    ]
    masks = []
    while uncovered:
        best_anchor = max(
            anchors,
            key=lambda anchor: sum(anchor <= positions for positions in uncovered),
        )
        uncovered = [
            positions for positions in uncovered if not best_anchor <= positions
        ]
        mask = bytes(
            255 * (position in best_anchor) for position in range(FINGERPRINT_BYTES)
        )
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def link_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the fingerprints within ``max_distance`` in each cell, at most one edge per row.

    Input rows are (cell, mask, fingerprint, root), sorted by cell. Fingerprints in a cell match on the masked bytes,
    and those with the same root are already connected.
    """
    for cells, masks, fingerprints, roots in _rebatch_by_cell(batches):
        _, first_rows, root_indices = np.unique(
            roots, return_index=True, return_inverse=True
        )
        labels = _connected_components(
            cells,
            masks.view(np.uint64),
            fingerprints.view(np.uint64),
            first_rows[root_indices],
            max_distance,
        )
        relabelled_rows = first_rows[labels[first_rows] != first_rows]
        yield pa.record_batch(
            {"node": roots[relabelled_rows], "root": roots[labels[relabelled_rows]]}
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays, rebatched so that no cell is split across batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.array([column.to_numpy() for column in batch.columns])]
        )
        last_cell_start = (
            np.searchsorted(buffer[0], buffer[0, -1]) if buffer.size else 0
        )
        if last_cell_start:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _connected_components(
    cells: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    labels: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    terms, rows = _build_postings(cells, masks, fingerprints)
    in_long_list = np.bincount(terms)[terms] > _LONG_POSTING_LIST_SIZE
    for window_size in _LONG_LIST_WINDOWS:
        for left, right, _ in _count_cooccurrences(
            terms[in_long_list], rows[in_long_list], labels, window_size
        ):
            labels = _unite(
                labels, *_filter_by_distance(fingerprints, left, right, max_distance)
            )
    min_matches = (
        FINGERPRINT_BYTES - max_distance - np.bitwise_count(masks).astype(int) // 8
    )
    for left, right, match_counts in _count_cooccurrences(terms, rows, labels, None):
        is_candidate = match_counts >= min_matches[left]
        labels = _unite(
            labels,
            *_filter_by_distance(
                fingerprints, left[is_candidate], right[is_candidate], max_distance
            ),
        )
    return labels


def _filter_by_distance(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[within_distance], right[within_distance]


def _build_postings(
    cells: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the inverted index as (term, row) pairs, where a term encodes a cell, an unmasked position and a byte.

    Terms that occur in only one row cannot produce a match and are dropped.
    """
    shifts = np.arange(FINGERPRINT_BYTES, dtype=np.uint64) * 8
    rows, positions = np.nonzero((masks[:, None] >> shifts) & 255 == 0)
    byte_values = ((fingerprints[rows] >> shifts[positions]) & 255).astype(np.int64)
    cell_indices = np.unique(cells, return_inverse=True)[1]
    terms = (cell_indices[rows] * FINGERPRINT_BYTES + positions) * 256 + byte_values
    _, term_ids, term_counts = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = term_counts[term_ids] > 1
    return term_ids[is_shared], rows[is_shared]


def _count_cooccurrences(
    terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, window_size: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of rows with different labels and their posting list co-occurrence counts, in bounded batches.

    Posting lists are sorted by label and each entry is paired only with larger labels. All occurrences of a pair
    therefore have the same left row, so batching by that row never splits a count across batches.
    """
    num_rows = len(labels)
    order = np.argsort(terms * num_rows + labels[rows])
    terms, rows = terms[order], rows[order]
    sort_keys = terms * num_rows + labels[rows]
    first_candidate = np.searchsorted(sort_keys, sort_keys, "right")
    candidate_counts = np.minimum(
        np.searchsorted(terms, terms, "right") - first_candidate,
        window_size or num_rows,
    )
    batch_ids = (
        np.cumsum(np.bincount(rows, candidate_counts, num_rows)) // _MAX_BATCH_PAIRS
    )[rows]
    for batch_id in np.unique(batch_ids[candidate_counts > 0]):
        entries = np.flatnonzero(batch_ids == batch_id)
        counts = candidate_counts[entries]
        candidates = np.arange(counts.sum()) + np.repeat(
            first_candidate[entries] - np.cumsum(counts) + counts, counts
        )
        pairs, match_counts = np.unique(
            np.repeat(rows[entries], counts) * num_rows + rows[candidates],
            return_counts=True,
        )
        yield pairs // num_rows, pairs % num_rows, match_counts


def _unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of linked rows with union-find: point larger labels at smaller ones and compress paths."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
