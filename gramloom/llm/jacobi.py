"""Eigendecomposition of a scatter matrix using the Cholesky-Jacobi method (Veselić and Hari, 1989).

Given ``scatter = L L'``, rotating pairs of columns of ``L`` until all are orthogonal leaves the product unchanged. The
squared column norms are then the eigenvalues, and the normalized columns are the eigenvectors. Small eigenvalues are
computed to high relative accuracy regardless of how the dimensions are scaled, which matters because whitening divides
by their square roots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A dimension whose residual is at most this fraction of its scatter is treated as linearly dependent on the earlier
# pivots, since the residual is only rounding error.
_RANK_TOLERANCE = 1e-11

_MAX_SWEEPS = 60


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(scatter)[0])
    if not columns.size:
        return np.zeros(0), columns
    norms = np.linalg.norm(columns, axis=0)
    signs = np.sign(
        np.take_along_axis(
            columns, np.abs(columns).argmax(axis=0, keepdims=True), axis=0
        )
    )
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (columns * signs / norms)[:, descending_order]


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return a Cholesky factor ``L`` with ``L L' = scatter``, and the pivot indices.

    ``L`` has one column per pivot, and its pivot rows form a lower triangular matrix. Each pivot is the dimension with
    the largest residual diagonal entry, and the number of pivots is the rank.
    """
    factor, pivots = np.zeros(scatter.shape), []
    residuals = scatter.diagonal().astype(float)
    while (is_independent := residuals > _RANK_TOLERANCE * scatter.diagonal()).any():
        pivot = int(np.argmax(residuals * is_independent))
        partial_factor = factor[:, : len(pivots)]
        column = (scatter[:, pivot] - partial_factor @ partial_factor[pivot]) / np.sqrt(
            residuals[pivot]
        )
        column[pivots] = 0
        factor[:, len(pivots)] = column
        residuals -= column**2
        residuals[pivot] = 0
        pivots.append(pivot)
    return factor[:, : len(pivots)], pivots


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns with one-sided Jacobi rotations, sweeping over all pairs until convergence."""
    columns = factor.T.copy()
    tolerance = max(len(factor), 4) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _rotate(columns, left, right, tolerance)
            for left, right in _disjoint_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _disjoint_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all column pairs in round-robin order. Pairs in a round are disjoint, so they can be rotated at once."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise the given pairs in place using the smaller rotation angle, and return the number rotated."""
    first, second = columns[left], columns[right]
    first_norm_sq = np.vecdot(first, first)
    second_norm_sq = np.vecdot(second, second)
    dot_product = np.vecdot(first, second)
    needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(first_norm_sq) * np.sqrt(
        second_norm_sq
    )
    cotangent = (second_norm_sq - first_norm_sq)[needs_rotation, None] / (
        2 * dot_product[needs_rotation, None]
    )
    tangent = np.copysign(1 / (np.abs(cotangent) + np.hypot(1, cotangent)), cotangent)
    cosine = 1 / np.hypot(1, tangent)
    columns[left[needs_rotation]] = cosine * (
        first[needs_rotation] - tangent * second[needs_rotation]
    )
    columns[right[needs_rotation]] = cosine * (
        second[needs_rotation] + tangent * first[needs_rotation]
    )
    return int(needs_rotation.sum())
