"""Test graph-based nearest neighbour search against brute-force k-NN."""

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import neighbours, pruned_graph
from lapsewatch.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import read_parquet_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    ids: np.ndarray, vectors: np.ndarray, query_modulus: int, k: int = 5
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_idx in np.flatnonzero(ids % query_modulus == 0):
        similarities = unit_vectors @ unit_vectors[query_idx]
        top_k = [idx for idx in np.lexsort((ids, -similarities)) if idx != query_idx][
            :k
        ]
        nearest = zip(ids[top_k].tolist(), similarities[top_k].tolist())
        rows += [
            (int(ids[query_idx]), rank, *neighbour)
            for rank, neighbour in enumerate(nearest, 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query, neighbour): score for query, _, neighbour, score in actual}
    hits = [
        (scores[query, neighbour], s)
        for query, _, neighbour, s in expected
        if (query, neighbour) in scores
    ]
    assert len(actual) == len(expected) and np.allclose(*zip(*hits), rtol=0, atol=1e-14)
    return len(hits) / len(expected)


def test_search_on_stored_embeddings_has_high_recall_and_exact_scores(
    spark, market_dir
):
    rows = read_parquet_rows(market_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    actual = collect_rows(neighbours.nearest_neighbours(spark, market_dir))
    assert compute_recall(actual, brute_force_knn(ids, vectors, 50)) >= 0.95


def test_recall_across_shards_and_blocks_with_dense_cluster(spark):
    vectors = np.random.default_rng(0).normal(size=(6_000, 48))
    ids = np.arange(6_000)
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    index_df = materialize(neighbours.build_index(vectors_df, shard_rows=2_000))
    assert (
        sorted(vec_id for row in index_df.collect() for vec_id in row.vec_ids)
        == ids.tolist()
    )

    queries_df = vectors_df.filter("vec_id % 50 = 0")
    expected = brute_force_knn(ids, vectors, 50)
    exact_df = materialize(
        neighbours.exact_search(index_df, queries_df, 5, block_rows=50)
    )
    approx_df = materialize(neighbours.search(index_df, queries_df, 5, block_rows=50))
    assert_same_rows(collect_rows(exact_df), expected)
    assert (
        neighbours.recall(approx_df, exact_df)
        == compute_recall(collect_rows(approx_df), expected)
        >= 0.95
    )


def test_robust_prune_drops_occluded_candidate_unless_alpha_is_large():
    angles = np.radians([0, 10, 25, -30])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, 2, -1, 1]])
    for alpha, expected in ((1.2, [1, 3, -1]), (2.0, [1, 2, 3])):
        actual = pruned_graph.robust_prune(
            unit_vectors, np.array([0]), candidates, 3, alpha
        )
        assert actual.tolist() == [expected]


def test_graph_has_bounded_degree_and_no_duplicate_edges():
    vectors = np.random.default_rng(0).normal(size=(700, 16))
    edges = pruned_graph.build_graph(
        vectors / np.linalg.norm(vectors, axis=1)[:, None], 8, 16, 1.2
    )
    assert edges.shape == (700, 13)
    for node, row in enumerate(edges):
        targets = row[row != pruned_graph.NO_NODE].tolist()
        assert len(set(targets)) == len(targets) > 1 and node not in targets


def test_duplicate_vectors_remain_reachable():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(400, 32))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    direction_ids = rng.permutation(np.repeat(np.arange(400), 6))
    unit_vectors = directions[direction_ids]
    edges = pruned_graph.build_graph(unit_vectors, 32, 64, 1.2)
    neighbour_indices, _ = pruned_graph.beam_search(unit_vectors, edges, directions, 96)
    assert (
        direction_ids[neighbour_indices] == np.arange(400)[:, None]
    ).sum() >= 0.999 * len(unit_vectors)


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (50, [1.0, 2.0, 3.0])]
    rows += [(n, [1.0, 0.0]) for n in range(29, 19, -1)] * 2
    rows += [(12, [2.0**600, 0.0]), (11, [0.0, 2.0**-600]), (10, [-3.0, 4.0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'extra' AS shard", "0 AS score"
    )
    index_df = materialize(neighbours.build_index(vectors_df, shard_rows=6))
    result_df = neighbours.search(
        index_df, vectors_df.filter("vec_id <= 20 OR vec_id = 50"), 3
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            *[(10, 1, 11, 0.8), (10, 2, 12, -0.6), (10, 3, 20, -0.6)],
            *[(11, 1, 10, 0.8), (11, 2, 12, 0.0), (11, 3, 20, 0.0)],
            *[(12, 1, 20, 1.0), (12, 2, 21, 1.0), (12, 3, 22, 1.0)],
            *[(20, 1, 12, 1.0), (20, 2, 21, 1.0), (20, 3, 22, 1.0)],
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = spark.createDataFrame(
        [(n, [1.0, float(n)]) for n in range(count)], VECTOR_SCHEMA
    )
    result_df = neighbours.search(
        materialize(neighbours.build_index(vectors_df)), vectors_df, 5
    )
    assert result_df.count() == count * (count - 1)
