"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Each gene is a bin, so
offspring inherit groups of items that pack well together.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 4
_MUTATION_BINS = 2
_MUTATION_RATE = 0.5

# Standard deviation, as a fraction of item length, of the noise that perturbs the initial longest-first ordering.
_INITIAL_JITTER = 0.05


class Island:
    """Evolves packings of items with the given ``lengths``, none of which may exceed ``capacity``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, random: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = random
        self._fewest_possible = -(-int(self._lengths.sum()) // capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized variants of it.

        Including the unperturbed packing guarantees that the result is never worse than best-fit decreasing.
        """
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        jitters = [
            0,
            *self._random.normal(
                0, _INITIAL_JITTER, (population_size - 1, len(self._lengths))
            ),
        ]
        orders = (
            np.argsort(-self._lengths * (1 + jitter), kind="stable")
            for jitter in jitters
        )
        return [self._best_fit(empty_packing.copy(), order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], generations: int, population_size: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the ``population_size`` fittest packings, best first.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            if costs[0][0] == self._fewest_possible:
                break
            first_rank, second_rank, donor_rank = self._random.integers(
                len(costs), size=3
            )
            child = self.cross(
                packings_by_cost[costs[min(first_rank, second_rank)]],
                packings_by_cost[costs[donor_rank]],
            )
            if self._random.random() < _MUTATION_RATE:
                child = self.mutate(child)
            packings_by_cost.setdefault(self.cost(child), child)
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key preferring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting a few well-filled ``donor`` bins whose items ``receiver`` packs less tightly.

        Receiver bins that contain an injected item are removed, and their remaining items are reinserted.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        donor_load_by_item = donor_loads[donor]
        gains = np.maximum(donor_load_by_item - receiver_loads[receiver], 0) * (
            donor_load_by_item >= donor_loads.mean()
        )
        is_injected = _items_in_bins(
            donor,
            donor[self._draw(gains, self._random.integers(1, _MAX_INJECTED_BINS + 1))],
        )
        child = np.where(
            _items_in_bins(receiver, receiver[is_injected]), _UNPLACED, receiver
        )
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, sampled in proportion to their free space, and reinsert their items."""
        removed_bins = self._draw(self._capacity - self._fills(packing), _MUTATION_BINS)
        return self._repair(
            np.where(_items_in_bins(packing, removed_bins), _UNPLACED, packing)
        )

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with the shorter item giving the tightest fit, then place the rest by best fit."""
        packing = _renumber_bins(packing)
        free_space = np.append(self._capacity - self._fills(packing), 0)
        for item in self._longest_unplaced(packing):
            load_increase = self._lengths[item] - self._lengths
            free_after_swap = free_space[packing] - load_increase
            candidates = np.flatnonzero((load_increase > 0) & (free_after_swap >= 0))
            if len(candidates):
                evicted_item = candidates[free_after_swap[candidates].argmin()]
                packing[item], packing[evicted_item] = packing[evicted_item], _UNPLACED
                free_space[packing[item]] = free_after_swap[evicted_item]
        return self._best_fit(packing, self._longest_unplaced(packing))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self._capacity - self._fills(packing)
        lengths = self._lengths[items]
        usable_bins = np.flatnonzero(free_space >= lengths.min(initial=self._capacity))
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        assignments = []
        for length in lengths.tolist():
            index = bisect_left(open_bins, (length, 0))
            bin_free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, num_bins)
            )
            num_bins = max(num_bins, bin_id + 1)
            insort(open_bins, (bin_free_space - length, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def _longest_unplaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, num_samples: int) -> np.ndarray:
        """Sample indices with replacement in proportion to integer weights. Returns no indices if all weights are 0."""
        cumulative_weights = np.cumsum(weights)
        return np.searchsorted(
            cumulative_weights,
            self._random.integers(
                cumulative_weights[-1],
                size=num_samples if cumulative_weights[-1] else 0,
            ),
            "right",
        )


def _items_in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items assigned to any of ``bins``. The packing must have no unplaced items."""
    bin_mask = np.zeros(len(packing), bool)
    bin_mask[bins] = True
    return bin_mask[packing]


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    in_use = np.bincount(packing + 1)[1:] > 0
    return np.append(np.cumsum(in_use) - 1, _UNPLACED)[packing]
