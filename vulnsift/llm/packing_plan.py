"""Plan which piece lengths share a sequence, using only the length histogram.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination". Its cost depends on the capacity and not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Each entry holds the piece lengths in one sequence and the number of such sequences.
Plan = list[tuple[tuple[int, ...], int]]


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of two or three observed lengths that fill a sequence exactly, as zero-padded triples."""
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0], usable[capacity] = True, False
    longest, middle = (
        grid.ravel() for grid in np.meshgrid(*[np.flatnonzero(usable)] * 2)
    )
    shortest = capacity - longest - middle
    is_ordered = (longest >= middle) & (middle >= shortest) & (shortest >= 0)
    patterns = np.column_stack([longest, middle, shortest])[is_ordered]
    return patterns[usable[patterns[:, 2]]]


class _ActiveSet:
    """The active patterns, their repeat counts, and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self._patterns, self._weights = patterns, weights
        self._inverse = np.zeros((len(weights), len(weights)))
        self.members = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    def supply(self) -> np.ndarray:
        """Return the number of slots of each length that the current repeat counts provide."""
        return np.bincount(
            self._patterns[self.members].ravel(),
            np.repeat(self.repeats, 3),
            len(self._weights),
        )

    def fit(self, histogram: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the unconstrained least squares repeat counts and the weighted explained sum of squares."""
        inner_products = (self._weights * histogram)[self._patterns[self.members]].sum(
            axis=1
        )
        repeats = (
            self._inverse[: len(inner_products), : len(inner_products)] @ inner_products
        )
        return repeats, repeats @ inner_products

    def add(self, pattern_index: int) -> bool:
        """Add a pattern unless it is linearly dependent on the active set. Return whether it was added."""
        length_counts = np.bincount(
            self._patterns[pattern_index], minlength=len(self._weights)
        )
        repeats, explained = self.fit(length_counts)
        squared_residual = self._weights @ length_counts**2 - explained
        if squared_residual < 1e-9:
            return False
        update = np.append(repeats, -1)
        self._inverse[: len(update), : len(update)] += np.outer(
            update, update / squared_residual
        )
        self.members, self.repeats = np.append(self.members, pattern_index), np.append(
            self.repeats, 0
        )
        return True

    def remove(self, index: int) -> None:
        """Remove the member at ``index``, replacing it with the last member."""
        inverse = self._inverse[: len(self.members), : len(self.members)]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        for array in (inverse, inverse.T, self.members, self.repeats):
            array[index] = array[-1]
            array[-1] = 0
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = 0.05
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram with the Lawson-Hanson algorithm.

    Errors are weighted by length, since a missing short piece costs little padding. The solution uses at most one
    pattern per length, so little is lost in rounding. Iteration stops once no pattern's gradient exceeds
    ``tolerance``, a fraction of a piece that rounding would discard.
    """
    weights = np.linspace(0, 1, len(histogram))
    active = _ActiveSet(patterns, weights)
    slots = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        gradients = (weights * (histogram - active.supply())).take(slots).sum(axis=0)
        if gradients.max() <= tolerance or not active.add(gradients.argmax()):
            break
        while True:
            step, _ = active.fit(histogram - active.supply())
            infeasible = np.flatnonzero(active.repeats + step < 0)
            if not len(infeasible):
                active.repeats += step
                break
            step_sizes = active.repeats[infeasible] / -step[infeasible]
            active.repeats = np.maximum(active.repeats + step_sizes.min() * step, 0)
            active.remove(infeasible[step_sizes.argmin()])
    return np.bincount(active.members, active.repeats, len(patterns))


def pack_best_fit(histogram: np.ndarray) -> Plan:
    """Pack with best-fit decreasing, assigning the pieces of each length in bulk to runs of identical sequences."""
    capacity = len(histogram) - 1
    runs = [(capacity, (), int(histogram.sum()))]
    for length in range(capacity, 0, -1):
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern, n_sequences = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            n_remaining -= n_filled * per_sequence
            insort(
                runs,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(runs, (free_space, pattern, n_sequences - n_filled))
    return [(pattern, n_sequences) for _, pattern, n_sequences in runs if pattern]


def _build_rounded_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    """Round the repeat counts down, cap them by the available pieces, and pack the remainder with best fit."""
    remaining, plan = histogram.copy(), []
    used = np.flatnonzero(repeats >= 1)
    # Prioritise the longest lengths in case pieces run out: they are the hardest to pack afterwards.
    for index in used[np.argsort(-patterns[used, 0], kind="stable")]:
        pattern = tuple(filter(None, patterns[index].tolist()))
        n_sequences = int(
            min(
                repeats[index],
                *(
                    remaining[length] // count
                    for length, count in Counter(pattern).items()
                )
            )
        )
        if n_sequences:
            plan.append((pattern, n_sequences))
            np.subtract.at(remaining, list(pattern), n_sequences)
    return plan + pack_best_fit(remaining)


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return a plan with exactly ``histogram[n]`` slots of each length ``n``, for capacity ``len(histogram) - 1``.

    Rounding the repeat counts further down leaves best fit more pieces to choose from, so several biases are tried.
    """
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    plans = (
        _build_rounded_plan(patterns, repeats + bias, histogram)
        for bias in (0.5, 0.25, 0.01, -0.5, -1.5)
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))
