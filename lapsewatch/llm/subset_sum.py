"""Subset-sum solver that selects document counts per length to meet a budget."""

from __future__ import annotations

import numpy as np

# Portion of the budget reserved for the knapsack; budgets up to this size are solved optimally.
RESERVE = 1 << 15


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, capped at ``counts``, whose total length approximates ``budget``.

    ``lengths`` must be positive and sorted descending. Most of the budget is allocated
    proportionally to preserve the length distribution. The remainder is below ``RESERVE`` or the
    maximum length, so the knapsack table does not grow with the budget.
    """
    allocated = _allocate_proportionally(lengths, counts, int(budget), rng)
    return allocated + _solve_bounded_knapsack(
        lengths, counts - allocated, budget - int(allocated @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate each length's quota with stochastic rounding; shorter lengths absorb the error."""
    selected = np.zeros(len(lengths), np.int64)
    available = int(counts @ lengths)
    for length_idx, (length, count) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        target = max(budget - RESERVE, 0)
        quota = int(count * target / available + rng.random())
        available -= length * count
        min_required = -((available - target) // length)
        selected[length_idx] = n_selected = min(
            max(quota, min_required), count, budget // length
        )
        budget -= n_selected * length
        if n_selected < min_required:
            # Let the knapsack choose: overshoot with a long document or undershoot with short ones.
            break
    return selected


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack over sums up to twice the budget; ties go to the smaller sum."""
    # Binary splitting: items of 1, 2, 4, ... same-length documents can represent any count.
    items, max_sum = [], int(2 * budget)
    for length_idx, count in enumerate(np.minimum(counts, max_sum // lengths).tolist()):
        sizes = (
            min(1 << bit, count + 1 - (1 << bit)) for bit in range(count.bit_length())
        )
        items += [(length_idx, size) for size in sizes]

    reachable = np.arange(max_sum + 1) == 0
    last_item = np.zeros(len(reachable), np.int32)
    for item_idx in rng.permutation(len(items)):
        if reachable[round(budget)]:
            break
        length_idx, size = items[item_idx]
        weight = size * lengths[length_idx]
        sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[sums], last_item[sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, size = items[last_item[total]]
        selected[length_idx] += size
        total -= size * lengths[length_idx]
    return selected
