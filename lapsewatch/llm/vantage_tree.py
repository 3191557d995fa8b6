"""Vantage-point trees with overlapping branches for 64-bit fingerprints.

A node partitions fingerprints by their Hamming distance from a vantage point. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in that
distance. The inner branch therefore takes distances up to ``radius + reach`` and the outer one
those above ``radius``: every close pair stays together in a branch, and all pairs across the two
branches are pruned.

Distances between unrelated fingerprints concentrate around their mean, so a wide overlap prunes
little. A pair within d bits is within d // 2 bits on one half of the bits, so there is one tree per
half, each using that smaller search radius. A node uses all bits if that gives a better split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

# At this leaf size, brute-force comparison costs about as much as choosing a split.
_LEAF_SIZE = 384
_NUM_VANTAGE_CANDIDATES = 8
_NUM_PROBES = 256
_MAX_BRANCH_FRACTION = 0.9
_MAX_CELLS_PER_BLOCK = 1 << 20

# A node's children are at indices ``child`` and ``child + 1``; a leaf's ``child`` is 0.
_NODE_DTYPE = np.dtype(
    [
        ("vantage", "u8"),
        ("mask", "u8"),
        ("radius", "u1"),
        ("reach", "u1"),
        ("child", "i4"),
    ]
)


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with search radius ``reach``."""

    mask: int
    reach: int


def get_tree_metrics(tree_idx: int, max_distance: int) -> list[HammingMetric]:
    """Return the candidate split metrics for tree 0 or 1."""
    return [
        HammingMetric(HALF_MASKS[tree_idx], max_distance // 2),
        HammingMetric(sum(HALF_MASKS), max_distance),
    ]


def fit_tree(
    sample: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
) -> np.ndarray:
    """Fit a tree with at most about ``leaf_size`` sample points per leaf and return its nodes."""
    nodes, _ = _build_tree(sample, metrics, leaf_size, max_pair_share=2.0)
    return nodes


def route_to_leaves(
    nodes: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of indices into ``points`` and the ids of the leaves they reach."""
    rows = np.arange(len(points))
    node_ids = np.zeros(len(points), np.int32)
    while len(rows):
        is_leaf = nodes["child"][node_ids] == 0
        yield rows[is_leaf], node_ids[is_leaf]
        rows = rows[~is_leaf]
        node = nodes[node_ids[~is_leaf]]
        inner, outer = _get_branch_masks(node, points[rows])
        rows = np.concatenate([rows[inner], rows[outer]])
        node_ids = np.concatenate([node["child"][inner], node["child"][outer] + 1])


def linked_groups(
    points: np.ndarray, metrics: Sequence[HammingMetric], max_distance: int
) -> np.ndarray:
    """Label each point with the lowest index in its connected component of this tree's matches."""
    _, leaves = _build_tree(points, metrics, _LEAF_SIZE, max_pair_share=0.9)
    leaf_labels = [
        members[_brute_force_components(points[members], max_distance)]
        for members in leaves
    ]
    return _merge_components(
        np.arange(len(points)), np.concatenate(leaves), np.concatenate(leaf_labels)
    )


def _build_tree(
    points: np.ndarray,
    metrics: Sequence[HammingMetric],
    leaf_size: int,
    max_pair_share: float,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a tree, splitting while branches retain at most ``max_pair_share`` of a node's pairs."""
    rng = np.random.default_rng(0)
    leaf = np.zeros((), _NODE_DTYPE)
    nodes = [leaf]
    leaves = []
    stack = [(0, np.arange(len(points), dtype=np.int32))]
    while stack:
        node_id, members = stack.pop()
        if len(members) > leaf_size:
            probes = rng.choice(members, min(len(members), _NUM_PROBES), replace=False)
            splits = (_find_best_split(points[probes], metric) for metric in metrics)
            pair_share, *split = min(splits)
            if pair_share <= max_pair_share:
                nodes[node_id] = node = np.array((*split, len(nodes)), _NODE_DTYPE)
                for branch_mask in _get_branch_masks(node, points[members]):
                    stack.append((len(nodes), members[branch_mask]))
                    nodes.append(leaf)
                continue
        leaves.append(members)
    return np.stack(nodes), leaves


def _find_best_split(
    probes: np.ndarray, metric: HammingMetric
) -> tuple[float, int, int, int, int]:
    """Return (pair share, vantage, mask, radius, reach) for the split retaining the fewest pairs."""
    vantages = probes[:_NUM_VANTAGE_CANDIDATES]
    distances = np.bitwise_count((vantages[:, None] ^ probes) & np.uint64(metric.mask))
    counts = [np.bincount(row, minlength=65 + metric.reach) for row in distances]
    cdf = np.cumsum(counts, axis=1) / len(probes)
    inner = cdf[:, metric.reach :]
    outer = 1 - cdf[:, :65]
    shares = np.where(
        np.maximum(inner, outer) <= _MAX_BRANCH_FRACTION, inner**2 + outer**2, np.inf
    )
    best, radius = np.unravel_index(shares.argmin(), shares.shape)
    return (
        shares[best, radius],
        int(vantages[best]),
        metric.mask,
        int(radius),
        metric.reach,
    )


def _get_branch_masks(
    node: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count((points ^ node["vantage"]) & node["mask"])
    return distance <= node["radius"] + node["reach"], distance > node["radius"]


def _brute_force_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    labels = np.arange(len(points))
    block_size = max(_MAX_CELLS_PER_BLOCK // len(points), 1)
    for start in range(0, len(points), block_size):
        distances = np.bitwise_count(
            points[start : start + block_size, None] ^ points[start:]
        )
        src, dst = np.nonzero(distances <= max_distance)
        labels = _merge_components(labels, src + start, dst + start)
    return labels


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components joined by these edges; each is labelled with its lowest index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
