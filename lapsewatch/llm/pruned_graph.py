"""A navigable graph over the unit vectors of one shard.

Follows the Vamana construction (Subramanya et al., 2019): a greedy search finds candidate
neighbours for each new point, and robust pruning keeps those that lie in different directions.
Inserts and queries are batched so that every step is a matrix operation.

A graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
# Start each search from several scattered nodes to avoid getting stuck in a dense cluster.
_N_ENTRY_POINTS = 32


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph from unit vectors, which must be in random order.

    Pruning limits a node to ``degree`` edges, and it may gain 50% more before it is pruned again.
    An additional edge to the next node forms a ring that keeps every node reachable.
    """
    count, slack = len(vectors), max(degree // 2, 1)
    edges = np.full((count, degree + slack), NO_NODE, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = NO_NODE
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            neighbours = robust_prune(
                vectors, nodes[batch], candidates[batch], degree, alpha
            )
            edges[nodes[batch], : neighbours.shape[1]] = neighbours

    inserted = 1
    while inserted < count:
        new_nodes = np.arange(
            inserted, min(inserted + min(inserted // 4 + 1, _BATCH_SIZE), count)
        )
        _, visited = beam_search(
            vectors[:inserted], edges, vectors[new_nodes], beam_width
        )
        prune(new_nodes, visited)
        for targets, sources in _batch_reverse_edges(
            new_nodes, edges[new_nodes], slack
        ):
            merged = -np.sort(-np.hstack([edges[targets], sources]), axis=1)
            edges[targets] = merged[:, :-slack]
            needs_pruning = merged[:, -slack] != NO_NODE
            prune(targets[needs_pruning], merged[needs_pruning])
        inserted += len(new_nodes)

    ring_edges = np.roll(np.arange(count, dtype=np.int32), -1)[:, None]
    return np.hstack([ring_edges, np.where(edges == ring_edges, NO_NODE, edges)])


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    """
    similarity = _cosine_similarities(vectors, candidates, vectors[nodes])
    order = np.argsort(-similarity, axis=1, kind="stable")
    candidates, similarity = (
        np.take_along_axis(x, order, 1) for x in (candidates, similarity)
    )
    candidate_vectors = vectors[candidates]
    pairwise_sim = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    # For unit vectors, the squared distance is 2 * (1 - cosine). The epsilon prevents candidates
    # that coincide with the node from occluding each other.
    threshold = 1 - (1 - similarity) / alpha**2 + 1e-14

    is_selected = candidates != NO_NODE
    for i in range(candidates.shape[1] - 1):
        rest = slice(i + 1, None)
        is_occluded = is_selected[:, i, None] & (
            pairwise_sim[:, i, rest] >= threshold[:, rest]
        )
        is_selected[:, rest] &= ~is_occluded
    top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(
        np.where(is_selected, candidates, NO_NODE), top_indices, 1
    )


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and all expanded nodes for each query.

    Each query expands the nearest open node in its beam until no open nodes remain.
    """
    n_entries = min(_N_ENTRY_POINTS, beam_width, len(vectors))
    nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
    nodes[:, :n_entries] = np.arange(n_entries)
    scores = _cosine_similarities(vectors, nodes, queries)
    is_open = nodes != NO_NODE
    # The extra last column is a sentinel indexed by NO_NODE (-1).
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, :n_entries] = is_seen[:, NO_NODE] = True

    visited = []
    while len(rows := np.flatnonzero(is_open.any(axis=1))):
        nearest = np.where(is_open[rows], scores[rows], -np.inf).argmax(axis=1)
        is_open[rows, nearest] = False
        visited.append(np.full(len(queries), NO_NODE, np.int32))
        visited[-1][rows] = nodes[rows, nearest]

        neighbours = edges[nodes[rows, nearest]]
        neighbours[is_seen[rows[:, None], neighbours]] = NO_NODE
        is_seen[rows[:, None], neighbours] = True
        all_scores = np.hstack(
            [scores[rows], _cosine_similarities(vectors, neighbours, queries[rows])]
        )
        best = (
            np.arange(len(rows))[:, None],
            np.argpartition(-all_scores, beam_width - 1)[:, :beam_width],
        )
        nodes[rows] = np.hstack([nodes[rows], neighbours])[best]
        is_open[rows] = np.hstack([is_open[rows], neighbours != NO_NODE])[best]
        scores[rows] = all_scores[best]
    return nodes, np.column_stack(visited)


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    cosines = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, -np.inf, cosines)


def _batch_reverse_edges(
    nodes: np.ndarray, edges: np.ndarray, width: int
) -> list[tuple[np.ndarray, ...]]:
    """Group reversed edges into batches of distinct targets with up to ``width`` sources each."""
    is_edge = edges != NO_NODE
    order = np.argsort(edges[is_edge], kind="stable")
    targets = edges[is_edge][order]
    sources = nodes[np.nonzero(is_edge)[0]][order]
    batch_ids, cols = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), width
    )
    batches = []
    for in_batch in (batch_ids == batch_id for batch_id in range(batch_ids.max() + 1)):
        unique_targets, rows = np.unique(targets[in_batch], return_inverse=True)
        reverse_edges = np.full((len(unique_targets), width), NO_NODE, np.int32)
        reverse_edges[rows, cols[in_batch]] = sources[in_batch]
        batches.append((unique_targets, reverse_edges))
    return batches
