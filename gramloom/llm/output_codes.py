"""Error-correcting output codes (Dietterich and Bakiri, 1995) with loss-weighted decoding (Escalera et al., 2008)."""

from __future__ import annotations

import math

import numpy as np

_MAX_EXHAUSTIVE_CLASSES = 5
_BITS_PER_DOUBLING = 8

# Random search budget: the maximum number of candidate codes, and of codeword pairs compared across them.
_RANDOM_TRIES, _PAIRS_TO_COMPARE = 100, 2**25


def build_code_matrix(num_classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per class, where each column is a binary split of the classes.

    A small number of classes gets an exhaustive code. Otherwise, sample random balanced codes and pick the one with
    the largest minimum Hamming distance. That distance varies little between long codes, so fewer are sampled.
    """
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_classes)[:, None] & 1)
    num_bits = math.ceil(_BITS_PER_DOUBLING * math.log2(num_classes))
    balanced = np.tile(1 - 2 * (np.arange(num_classes)[:, None] % 2), num_bits)
    rng = np.random.default_rng(num_classes)
    candidates = (
        rng.permuted(balanced, axis=0)
        for _ in range(min(_RANDOM_TRIES, _PAIRS_TO_COMPARE // num_classes**2))
    )
    best_code = max(candidates, key=minimum_distance, default=None)
    return rng.permuted(balanced, axis=0) if best_code is None else best_code


def minimum_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min())


def weighted_losses(
    margins: np.ndarray, code: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    """Return the weighted mean logistic loss of the per-bit ``margins`` against each codeword.

    For each class, a bit is weighted by its prediction ``accuracy`` on that class.
    """
    return (
        np.logaddexp(0, -code * margins)
        * accuracy
        / accuracy.sum(axis=1, keepdims=True)
    ).sum(axis=1)
