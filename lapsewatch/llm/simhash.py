"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Texts are read once; after that, only ids and 8-byte fingerprints are shuffled. Fingerprints are
deduplicated before the search, each shard emits a spanning forest instead of all matching pairs,
and the joins back to the documents are salted, so duplicate groups can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lower,
    lpad,
)

from lapsewatch.llm.components import find_connected_components
from lapsewatch.llm.corpus import null_to_empty, read_table
from lapsewatch.llm.shingles import shingle_hashes
from lapsewatch.llm.skew import join_salted, with_group_minimum
from lapsewatch.llm.vantage_tree import (
    HALF_MASKS,
    fit_tree,
    linked_groups,
    get_tree_metrics,
    route_to_leaves,
)
from lapsewatch.llm.workers import prepare_workers
from lapsewatch.session import get_shuffle_partitions
from lapsewatch.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# The upper tree levels are fitted on a sample, which affects shard balance but never the matches.
SAMPLES_PER_SHARD = 64
MAX_SAMPLE_SIZE = 1_000_000
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2_048, 1_000_000


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint as a BIGINT.

    A bit is set if it is set in more than half of the shingle hashes. Text that is null or has no
    words gives 0.
    """
    prepare_workers()

    @arrow_udf("long")
    def simhash_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value, shingle_size) for value in texts.to_pylist()],
            pa.int64(),
        )

    return simhash_bits(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its minimum ``doc_id``.

    Texts are never truncated; null and empty texts have fingerprint 0 and match like any other.
    Rows with a null id are clustered but never supply a component id. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    return cluster_fingerprints(
        materialize(docs.select("doc_id", fingerprint)), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and non-null ``fingerprint``."""
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    roots = find_connected_components(
        _find_spanning_edges(distinct_df, max_distance, shard_size)
    )
    joined = join_salted(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "doc_id"
    )
    joined = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    return with_group_minimum(joined, "root", "doc_id", "component_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows are also deduplicated by id. Rows with a null id can't be distinguished and are all kept.
    """
    docs_with_id = docs.filter(isnotnull("doc_id"))
    groups = near_duplicate_groups(docs_with_id, shingle_size, max_distance)
    duplicates = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    deduplicated = docs_with_id.dropDuplicates(["doc_id"]).join(
        duplicates, "doc_id", "left_anti"
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    votes, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_size):
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > n_shingles), "little", signed=True)


def _find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Find edges that give the same connected components as all pairs within ``max_distance``."""
    spark = distinct_df.sparkSession
    prepare_workers(spark)
    count = max(distinct_df.count(), 1)
    default_size = min(
        max(count // get_shuffle_partitions(spark), MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    fraction = min(
        SAMPLES_PER_SHARD / (shard_size or default_size), MAX_SAMPLE_SIZE / count, 1.0
    )
    sample = _fingerprints_as_uint64(distinct_df.sample(fraction, seed=0).toArrow())
    metrics = [
        get_tree_metrics(tree_id, max_distance) for tree_id in range(len(HALF_MASKS))
    ]
    trees = spark.sparkContext.broadcast(
        [fit_tree(sample, m, SAMPLES_PER_SHARD) for m in metrics]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, nodes in enumerate(trees.value):
                for rows, shards in route_to_leaves(
                    nodes, _fingerprints_as_uint64(batch)
                ):
                    keys = {
                        "tree": np.full(len(rows), tree_id, np.int32),
                        "shard": shards,
                    }
                    yield pa.record_batch(
                        {**keys, "fingerprint": batch["fingerprint"].take(rows)}
                    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        tree_metrics = metrics[shard["tree"][0].as_py()]
        roots = points[
            linked_groups(points.view(np.uint64), tree_metrics, max_distance)
        ]
        return pa.table(
            {"node": points[points != roots], "root": roots[points != roots]}
        )

    shards = distinct_df.mapInArrow(
        assign_shards, "tree int, shard int, fingerprint long"
    )
    return shards.groupBy("tree", "shard").applyInArrow(
        find_shard_edges, "node long, root long"
    )


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
