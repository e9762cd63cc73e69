"""Bin packing from a histogram of item sizes.

Uses column generation from Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem"
(1961). The running time depends on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern used for ``copies`` bins, each holding ``items[size]`` items of each size."""

    items: dict[int, int]
    copies: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = 2e-5
) -> list[Pattern]:
    """Return patterns that pack exactly the histogram's items into a near-minimal number of bins.

    The LP relaxation is solved to within the relative ``gap`` and rounded down. The residual demand, less than one
    bin per size, is packed greedily, filling each bin as fully as possible.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[size] for size in sizes])
    columns, bin_counts = solve_relaxation(sizes, demand, capacity, gap)
    plan = []
    for column, bin_count in zip(columns, bin_counts):
        used = np.flatnonzero(column)
        copies = min(int(bin_count + 1e-6), int((demand[used] // column[used]).min()))
        if copies > 0:
            demand = demand - copies * column
            plan.append(
                Pattern(dict(zip(sizes[used].tolist(), column[used].tolist())), copies)
            )
    return plan + list(
        _fill_greedily(+Counter(dict(zip(sizes.tolist(), demand.tolist()))), capacity)
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation over all patterns with the revised simplex method.

    Return one basic pattern per size, as rows of item counts, and each pattern's fractional bin count.
    """
    # Perturb the demand to prevent the simplex from cycling among degenerate bases.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    columns, bin_counts, basis_inv = _first_fit_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    while True:
        duals = basis_inv.sum(axis=0)
        candidates = _most_valuable_patterns(sizes, duals, capacity)
        values = _pattern_values(candidates, duals)
        # Dividing the duals by the maximum pattern value makes them feasible, which gives a lower bound.
        lower_bound = max(lower_bound, bin_counts.sum() / values.max())
        if bin_counts.sum() <= lower_bound * (1 + max(gap, 10 * _EPSILON)):
            return columns, bin_counts
        entering_threshold = 1 + (values.max() - 1) / 4
        while values[entering := values.argmax()] > entering_threshold:
            used = np.flatnonzero(candidates[entering])
            direction = basis_inv[:, used] @ candidates[entering, used]
            decreasing = np.flatnonzero(direction > 1e-7)
            nonzero = np.flatnonzero(np.abs(direction) > _EPSILON)
            leaving = decreasing[
                (bin_counts[decreasing] / direction[decreasing]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            basis_inv[nonzero] -= np.outer(direction[nonzero], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis_inv[leaving], bin_counts[leaving], columns[leaving] = (
                pivot_row,
                step,
                candidates[entering],
            )
            values -= (values[entering] - 1) * _pattern_values(candidates, pivot_row)


def _pattern_values(patterns: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Compute ``patterns @ prices`` with einsum, as the product is too small to benefit from BLAS threads."""
    return np.einsum("ij,j->i", patterns, prices)


def _first_fit_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Build an initial simplex basis by first-fit decreasing, repeating each pattern until one size is exhausted.

    The basis is triangular, so it is inverted by substitution. Do not use ``numpy.linalg.inv``: its threads can
    deadlock in a process that has forked, such as a PySpark driver.
    """
    columns = np.zeros((len(sizes), len(sizes)), np.int64)
    bin_counts = np.zeros(len(sizes))
    residual = demand.copy()
    active = np.arange(len(sizes))
    basis_inv = np.zeros(columns.shape)
    for index, column in enumerate(columns):
        free_space = capacity
        while num_fitting := np.searchsorted(sizes[active], free_space, "right"):
            item = active[num_fitting - 1]
            column[item], free_space = divmod(free_space, sizes[item])
        used = np.flatnonzero(column)
        exhausted = used[(residual[used] / column[used]).argmin()]
        bin_counts[index] = residual[exhausted] / column[exhausted]
        residual = np.maximum(residual - bin_counts[index] * column, 0)
        active = active[active != exhausted]
        prior_rows = np.flatnonzero(columns[:index, exhausted])
        basis_inv[index] = (
            -_pattern_values(basis_inv[prior_rows].T, columns[prior_rows, exhausted])
            / column[exhausted]
        )
        basis_inv[index, exhausted] = 1 / column[exhausted]
    return columns, bin_counts, basis_inv


def _most_valuable_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded-knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if num_fitting:
            totals = best_value[free_space - sizes[:num_fitting]] + duals[:num_fitting]
            item = num_fitting - 1 - totals[::-1].argmax()
            if totals[item] > 0:
                best_value[free_space], last_item[free_space] = totals[item], item
    patterns = np.eye(len(sizes))
    rows = np.arange(len(sizes))
    free_spaces = capacity - sizes
    while (can_extend := last_item[free_spaces] >= 0).any():
        rows = rows[can_extend]
        free_spaces = free_spaces[can_extend]
        patterns[rows, last_item[free_spaces]] += 1
        free_spaces = free_spaces - sizes[last_item[free_spaces]]
    return patterns


def _fill_greedily(residual: Counter, capacity: int) -> Iterator[Pattern]:
    """Start each bin with the largest remaining item and fill it by subset sum, preferring large items."""
    while residual:
        chosen = Counter([max(residual)])
        free_space, available = capacity - max(residual), residual - chosen
        items = [
            size
            for size in sorted(available, reverse=True)
            for _ in range(min(available[size], free_space // size))
        ]
        # Bit s of reachable[i] is set if a subset of the first i items sums to s.
        reachable = [1]
        for size in items:
            if reachable[-1] >> free_space:
                break
            reachable.append(
                (reachable[-1] | reachable[-1] << size) & (2 << free_space) - 1
            )
        total = reachable[-1].bit_length() - 1
        for size, prev_reachable in reversed(list(zip(items, reachable[:-1]))):
            if not prev_reachable >> total & 1:
                chosen[size] += 1
                total -= size
        copies = min(residual[size] // count for size, count in chosen.items())
        residual -= Counter({size: count * copies for size, count in chosen.items()})
        yield Pattern(dict(chosen), copies)
