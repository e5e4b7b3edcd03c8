"""A binary linear-chain conditional random field (CRF) over concatenated chains.

A labelling scores the potential ``unary[t]`` for every item labelled 1, plus ``pairwise[t]`` wherever item ``t`` has
the same label as its predecessor. Both potentials are linear in the features. With binary labels, each message is a
single log-odds value.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Chains:
    """Node features, incoming edge features and position within the chain for each item."""

    nodes: np.ndarray
    edges: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """CRF weights for the node and edge features."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def potentials(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's unary and pairwise potentials. The pairwise potential is 0 at the start of a chain."""
        return chains.nodes @ self.node_weights, chains.edges @ self.edge_weights * (
            chains.positions > 0
        )


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-item probabilities of label 1 and of matching the previous label, and the log partition function.

    Vectorized across chains, one position per step, which is efficient for the many short chains used in training.
    """
    by_position = np.argsort(positions, kind="stable")
    ends = np.cumsum(np.bincount(positions))
    forward, backward = unary.copy(), unary.copy()
    for step in range(1, len(ends)):
        items = by_position[ends[step - 1] : ends[step]]
        forward[items] += _message(forward[items - 1], pairwise[items])
        items = by_position[ends[-step - 1] : ends[-step]]
        backward[items - 1] += _message(backward[items], pairwise[items])
    prev_forward = np.roll(forward, 1)
    same_label_probs = _sigmoid(pairwise + _message(prev_forward, backward))
    return (
        _sigmoid(forward + backward - unary),
        same_label_probs,
        float(np.logaddexp(prev_forward, pairwise).sum()),
    )


def marginals(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the label 1 probabilities of :func:`forward_backward` sequentially, which suits chains of any length."""
    log_odds = unary + np.fromiter(
        _incoming_messages(unary, pairwise), float, len(unary)
    )
    log_odds[::-1] += np.fromiter(
        _incoming_messages(unary[::-1], np.roll(pairwise, -1)[::-1]), float, len(unary)
    )
    return _sigmoid(log_odds)


def fit_chain_crf(
    chains: Chains, labels: np.ndarray, penalty: float, iterations: int
) -> ChainCrf:
    """Fit a CRF by minimizing the per-item negative log-likelihood plus the L2 term ``penalty * ||weights||^2 / 2``."""
    num_node_features = chains.nodes.shape[1]
    num_items = max(len(labels), 1)
    same_label = labels == np.roll(labels, 1)
    has_predecessor = chains.positions > 0

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise = ChainCrf(
            weights[:num_node_features], weights[num_node_features:]
        ).potentials(chains)
        positive_probs, same_label_probs, log_partition = forward_backward(
            unary, pairwise, chains.positions
        )
        loss = (
            log_partition - unary @ labels - pairwise @ same_label
        ) / num_items + penalty * weights @ weights / 2
        gradient = np.concatenate(
            [
                (positive_probs - labels) @ chains.nodes,
                (same_label_probs - same_label) * has_predecessor @ chains.edges,
            ]
        )
        return loss, gradient / num_items + penalty * weights

    fitted_weights = _minimize_lbfgs(
        loss_and_gradient,
        np.zeros(num_node_features + chains.edges.shape[1]),
        iterations,
    )
    return ChainCrf(
        fitted_weights[:num_node_features], fitted_weights[num_node_features:]
    )


def _message(log_odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the sum-product message, as log odds, sent along an edge by a neighbour with ``log_odds``."""
    return np.logaddexp(log_odds + pairwise, 0) - np.logaddexp(log_odds, pairwise)


def _incoming_messages(unary: np.ndarray, pairwise: np.ndarray) -> Iterator[float]:
    """Yield the forward :func:`_message` into each item, computed with Python floats."""
    log_odds = 0.0
    for node_score, edge_score in zip(memoryview(unary), memoryview(pairwise)):
        abs_sum = abs(log_odds + edge_score)
        abs_diff = abs(log_odds - edge_score)
        message = (abs_sum - abs_diff) / 2 + math.log(
            (1 + math.exp(-abs_sum)) / (1 + math.exp(-abs_diff))
        )
        yield message
        log_odds = node_score + message


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex objective returning (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        if -gradient @ step < _TOLERANCE:
            break
        new_value, new_gradient = objective(point + step)
        while new_value > value + 1e-4 * gradient @ step:
            step = step / 2
            new_value, new_gradient = objective(point + step)
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
