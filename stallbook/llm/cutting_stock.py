"""Solve the cutting-stock problem for a size histogram using Gilmore-Gomory column generation.

A *pattern* gives the number of items of each size in one bin. Runtime depends on the number of
distinct sizes, not the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Stop once the optimality gap is within this fraction of the bins plus this absolute number.
TOLERANCE, SPARE_BINS = 1e-3, 1

_SEED_PIVOTS_PER_SIZE = 10
_PRICINGS_PER_SIZE = 20
_PIVOTS_PER_PRICING = 24
_EPSILON = 1e-9


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly `demand[i]` items of `sizes[i]`.

    Bin counts from the LP relaxation are rounded down. The remaining items, less than one bin
    per size, are packed with first-fit decreasing.
    """
    plan, remaining = [], demand.copy()
    for pattern, bins in zip(*solve_relaxation(sizes, demand, capacity)):
        bins = min(int(bins + 1e-6), _max_bins_for_pattern(pattern, remaining))
        if bins > 0:
            plan.append((pattern, bins))
            remaining -= bins * pattern
    return [*plan, *_first_fit_decreasing(sizes, remaining, capacity)]


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = TOLERANCE,
    spare_bins: float = SPARE_BINS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and fractional bin counts that minimize the total bins.

    The LP is seeded with first-fit decreasing patterns. A knapsack pricing step then finds patterns
    with negative reduced cost at the current dual prices, which also bounds the optimality gap.
    """
    basis = _SimplexBasis(capacity // sizes, demand)
    lower_bound = sizes @ demand.astype(float) / capacity
    seeds = [pattern for pattern, _ in _first_fit_decreasing(sizes, demand, capacity)]
    candidates = np.array(seeds, float)
    max_pivots = _SEED_PIVOTS_PER_SIZE * len(sizes)
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        basis.improve(candidates, max_pivots)
        candidates = _best_patterns(sizes, basis.prices, capacity)
        max_pivots = _PIVOTS_PER_PRICING
        lower_bound = max(
            lower_bound, basis.bins.sum() / (candidates @ basis.prices).max()
        )
        if basis.bins.sum() <= lower_bound * (1 + tolerance + _EPSILON) + spare_bins:
            basis.improve(candidates, max_pivots)
            break
    return basis.patterns, basis.bins


class _SimplexBasis:
    """State of the revised simplex method, initialized with single-size patterns."""

    def __init__(self, items_per_bin: np.ndarray, demand: np.ndarray) -> None:
        self.patterns = np.diag(items_per_bin)
        self.bins = demand / items_per_bin
        self.prices = 1 / items_per_bin
        self._inverse = np.diag(1 / items_per_bin)

    def improve(self, candidates: np.ndarray, max_pivots: int) -> None:
        """Pivot in the candidate with the most negative reduced cost, up to `max_pivots` times."""
        for _ in range(max_pivots):
            entering = candidates[np.argmax(candidates @ self.prices)]
            gain = entering @ self.prices - 1
            used = np.flatnonzero(entering)
            if gain <= _EPSILON:
                return
            direction = self._inverse[:, used] @ entering[used]
            decreasing = np.flatnonzero(direction > 1e-7)
            leaving = decreasing[
                np.argmin(self.bins[decreasing] / direction[decreasing])
            ]
            pivot_row = self._inverse[leaving] / direction[leaving]
            step = self.bins[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            self._inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            self.bins = np.maximum(self.bins - step * direction, 0)
            self.patterns[leaving], self._inverse[leaving], self.bins[leaving] = (
                entering,
                pivot_row,
                step,
            )
            self.prices -= gain * pivot_row


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using knapsack dynamic programming."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for space in range(1, capacity + 1):
        options = np.where(sizes <= space, values[space - sizes] + prices, 0)
        item = np.argmax(options)
        if options[item] > 0:
            values[space], patterns[space] = (
                options[item],
                patterns[space - sizes[item]],
            )
            patterns[space, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _first_fit_decreasing(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        while (fits := (sizes <= free_space) & (pattern < remaining)).any():
            item = np.argmax(sizes * fits)
            pattern[item] = min(remaining[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        bins = _max_bins_for_pattern(pattern, remaining)
        remaining = remaining - bins * pattern
        yield pattern, bins


def _max_bins_for_pattern(pattern: np.ndarray, demand: np.ndarray) -> int:
    used = pattern > 0
    return int((demand[used] // pattern[used]).min())
