"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so time and memory depend on the bin capacity rather than the
number of items. A pattern specifies how many items of each size go into one bin.
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

import numpy as np

# Column generation stops once the bin count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 1e-4

PIVOTS_PER_SIZE = 40

_EPSILON = 1e-9


class PackingPlan(NamedTuple):
    """A packing in which ``patterns`` maps item sizes, in descending order, to a bin count.
    ``fewest_bins`` is a lower bound on the bins used by any plan for the same items."""

    patterns: dict[tuple[int, ...], int]
    fewest_bins: int
    was_cut_short: bool = False

    @property
    def bins(self) -> int:
        """The total number of bins used."""
        return sum(self.patterns.values())


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, pivots_per_size: float = PIVOTS_PER_SIZE
) -> PackingPlan:
    """Return a plan that packs every item exactly once. ``demand`` maps sizes to item counts.

    Every basis is feasible, so reaching the pivot limit can only cost extra bins, and the plan's
    lower bound limits how many. With ``math.inf`` pivots the LP relaxation is always solved.
    """
    if not all(0 < size <= capacity for size in demand):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    if not demand:
        return PackingPlan({}, 0)
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes], np.int64)
    max_pivots = pivots_per_size * len(sizes)
    patterns, amounts, lower_bound = _solve_relaxation(
        sizes, remaining, capacity, max_pivots
    )
    plan: Counter[tuple[int, ...]] = Counter()

    def apply_pattern(pattern: np.ndarray, max_bins: int) -> None:
        nonzero = pattern > 0
        if n_bins := min(max_bins, int((remaining[nonzero] // pattern[nonzero]).min())):
            remaining[:] -= n_bins * pattern
            plan[tuple(sizes.repeat(pattern).tolist())] += n_bins

    floored = np.floor(amounts + _EPSILON)
    for pattern, n_bins in zip(patterns, floored):
        apply_pattern(pattern, int(n_bins))
    for index in np.argsort(floored - amounts, kind="stable"):
        if amounts[index] - floored[index] > _EPSILON:
            apply_pattern(patterns[index], 1)
    while remaining.any():
        apply_pattern(
            _build_residual_pattern(sizes, remaining, capacity), int(remaining.max())
        )
    return PackingPlan(
        dict(plan),
        math.ceil(lower_bound * (1 - _EPSILON)),
        not _is_within_optimality_gap(amounts, lower_bound),
    )


def _is_within_optimality_gap(amounts: np.ndarray, lower_bound: float) -> bool:
    return amounts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP)


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, max_pivots: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Solve the LP relaxation with the revised simplex method. Return the basic patterns (one per
    row), their fractional amounts, and a lower bound on the bin count (Farley, 1990).

    The initial basis has one single-size pattern per size. Dual prices give each size's cost in
    bins; a pattern whose total price exceeds one bin enters the basis.
    """
    per_bin = capacity // sizes
    patterns = np.diag(per_bin)
    basis_inv = np.diag(1 / per_bin)
    amounts = demand / per_bin
    lower_bound = sizes @ (demand / capacity)
    for n_pivots in count():
        prices = basis_inv.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, amounts.sum() / (prices @ entering))
        if _is_within_optimality_gap(amounts, lower_bound) or n_pivots >= max_pivots:
            break
        nonzero = np.flatnonzero(entering)
        direction = (basis_inv[:, nonzero] * entering[nonzero]).sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]
        step = amounts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        amounts = np.maximum(amounts - step * direction, 0)
        changed_rows = np.flatnonzero(direction)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        patterns[leaving], basis_inv[leaving], amounts[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return patterns, amounts, lower_bound


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced pattern by solving an unbounded knapsack with dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for cap in range(1, capacity + 1):
        candidates = best_value[:cap] + price_by_size[cap:0:-1]
        prev_cap = candidates.argmax()
        best_value[cap], last_size[cap] = candidates[prev_cap], cap - prev_cap
    counts = np.zeros(capacity + 1, np.int64)
    cap = capacity
    while cap:
        counts[last_size[cap]] += price_by_size[last_size[cap]] > 0
        cap -= last_size[cap]
    return counts[sizes]


def _build_residual_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Build the fullest pattern containing the largest item left after rounding (subset sum)."""
    largest, *others = np.arange(len(sizes)).repeat(
        np.minimum(remaining, capacity // sizes)
    )
    capacity_mask = 2 ** (capacity + 1) - 1
    reachable = [1 << int(sizes[largest])]
    for item in others:
        reachable.append(
            (reachable[-1] | reachable[-1] << int(sizes[item])) & capacity_mask
        )
    chosen = [largest]
    total = reachable.pop().bit_length() - 1
    for item, prev_reachable in zip(reversed(others), reversed(reachable)):
        if not prev_reachable >> total & 1:
            chosen.append(item)
            total -= int(sizes[item])
    return np.bincount(chosen, minlength=len(sizes))
