"""Test SimHash near-duplicate grouping and its stages against all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from lapsewatch.llm import simhash, vantage_tree
from lapsewatch.llm.components import find_connected_components
from tests.compare import collect_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    read_parquet_rows,
)


def fingerprint_of(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in get_shingles(text, 3)
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_component_ids(ids, fingerprints, max_distance: int = 3) -> list[int]:
    points = np.array(fingerprints, np.uint64)
    component_ids = np.array(ids)
    src, dst = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return component_ids.tolist()


def make_edge_case_fingerprints(max_distance: int) -> np.ndarray:
    """Generate pairs at and just over ``max_distance``, a chain, a dense cluster and a hot key."""
    rng = random.Random(max_distance)

    def flip_bits(point: int, n_bits: int, positions=range(64)) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    points = [rng.getrandbits(64) for _ in range(900)]
    points += [
        flip_bits(point, max_distance + n % 2) for n, point in enumerate(points[:600])
    ]
    for _ in range(40):
        points.append(flip_bits(points[-1], max_distance))
    points += [
        flip_bits(points[0], rng.randint(0, 7), range(0, 64, 4)) for _ in range(800)
    ]
    return np.array(points + [points[1]] * 800, np.uint64)


def test_corpus_groups_match_all_pairs_reference(spark, market_dir):
    docs = read_parquet_rows(market_dir)
    ids = [d["doc_id"] for d in docs]
    fingerprints = [fingerprint_of(d["text"]) for d in docs]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_component_ids(ids, fingerprints),
    )
    assert sorted(collect_rows(simhash.simhash_groups(spark, market_dir))) == sorted(
        expected
    )


def test_groups_near_duplicates_with_different_fingerprints(spark):
    texts = [
        f"{generate_text(n % 5, 1_500)} {generate_text(n, n // 5)}" for n in range(40)
    ]
    fingerprints = list(map(fingerprint_of, texts))
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts)))
    )
    actual = [row.component_id for row in groups_df.orderBy("doc_id").collect()]
    assert (
        actual == reference_component_ids(range(40), fingerprints)
        and len(set(actual)) < len(set(fingerprints)) / 2
    )


@pytest.mark.parametrize("max_distance", [3, 4])
def test_clustering_finds_matches_across_shard_boundaries(spark, max_distance):
    points = make_edge_case_fingerprints(max_distance)
    ids = np.random.default_rng(0).permutation(len(points)).tolist()
    rows = zip(ids, points.view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    groups_df = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, shard_size=150
    )
    expected = dict(zip(ids, reference_component_ids(ids, points, max_distance)))
    assert dict(collect_rows(groups_df.drop("fingerprint"))) == expected


@pytest.mark.parametrize("max_distance", range(7))
def test_pairs_within_max_distance_share_a_leaf_in_at_least_one_tree(max_distance):
    points = np.unique(make_edge_case_fingerprints(max_distance))
    missed_pairs = np.bitwise_count(points[:, None] ^ points) <= max_distance
    for tree_idx in range(2):
        nodes = vantage_tree.fit_tree(
            points[::3], vantage_tree.get_tree_metrics(tree_idx, max_distance), 40
        )
        for rows, leaves in vantage_tree.route_to_leaves(nodes, points):
            for leaf in np.unique(leaves):
                missed_pairs[np.ix_(rows[leaves == leaf], rows[leaves == leaf])] = False
    assert not missed_pairs.any()


def test_shards_are_small_and_prune_most_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    nodes = vantage_tree.fit_tree(
        points[:12_800], vantage_tree.get_tree_metrics(0, 3), 64
    )
    sizes = np.bincount(
        np.concatenate(
            [leaves for _, leaves in vantage_tree.route_to_leaves(nodes, points)]
        )
    )
    assert sizes.max() < 3_000 and sizes.sum() < 4 * len(points)
    assert (sizes**2).sum() < 0.03 * len(points) ** 2


def test_connected_components_of_chain_and_star_centred_on_max_id(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 400)), (7, 7)]
    roots = dict(
        collect_rows(
            find_connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_assigns_group_to_every_edge_case_row(odd_docs, no_docs):
    rows = make_edge_case_rows()
    null_sentinel = 2**63 - 1
    fingerprints = [fingerprint_of(row[1]) for row in rows]
    component_ids = reference_component_ids(
        [null_sentinel if row[0] is None else row[0] for row in rows], fingerprints
    )
    expected = [
        (r[0], fp, None if c == null_sentinel else c)
        for r, fp, c in zip(rows, fingerprints, component_ids)
    ]
    actual = collect_rows(simhash.near_duplicate_groups(odd_docs))
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(expected)
    assert simhash.near_duplicate_groups(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    duplicate_id, duplicate_blank_ids = 0, (101, 102)
    dropped_ids = {duplicate_id, *duplicate_blank_ids}
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        {r for r in collect_rows(odd_docs) if r[0] not in dropped_ids}
    )
