"""Approximate nearest neighbour search by cosine similarity, using one pruned graph per shard.

Rows are hash-partitioned into shards by id, so shards stay balanced however the vectors cluster.
Every query block searches every shard, with each pair processed as one group of bounded size, and
the per-shard top results are merged for each query. The cost per query therefore grows with the
number of shards: with many queries, make shards as large as task memory allows.

Vector DataFrames have the columns ``vec_id`` and ``embedding``; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.pruned_graph import NO_NODE, beam_search, build_graph
from lapsewatch.llm.workers import as_matrix, to_list_array, prepare_workers
from lapsewatch.sources.scratch import materialize

ROWS_PER_SHARD = 8_192
QUERY_BLOCK_ROWS = 32_768
DEGREE = 32
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 96
ALPHA = 1.2

_QUERY_BATCH_SIZE = 128

# Returns candidate nodes per query, given a shard's unit vectors, its graph and the unit queries.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector without null elements."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def build_index(
    vectors: DataFrame,
    shard_rows: int = ROWS_PER_SHARD,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
    alpha: float = ALPHA,
) -> DataFrame:
    """Build a storable graph index of the valid vectors: one row per node, with its ``edges``.

    Identical vectors in a shard share one node, which lists their ``vec_ids``. Vectors of different
    dimensions form separate graphs, and duplicate rows count once.
    """
    prepare_workers(vectors.sparkSession)
    shard_id = _hash_bucket(math.ceil(vectors.count() / shard_rows))
    nodes = (
        filter_valid_vectors(vectors)
        .groupBy(
            size("embedding").alias("dimensions"), shard_id.alias("shard"), "embedding"
        )
        .agg(sort_array(collect_set("vec_id")).alias("vec_ids"))
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        id_order = np.argsort(
            [ids[0] for ids in shard["vec_ids"].to_pylist()], kind="stable"
        )
        shard = shard.take(np.random.default_rng(0).permutation(id_order))
        edges = build_graph(
            _normalize(as_matrix(shard["embedding"])), degree, beam_width, alpha
        )
        shard = shard.append_column(
            "node", pa.array(np.arange(len(shard), dtype=np.int32))
        )
        return shard.append_column("edges", to_list_array(edges, np.int32))

    schema = StructType(
        [*nodes.schema, *StructType.fromDDL("node int, edges array<int>")]
    )
    return nodes.groupBy("dimensions", "shard").applyInArrow(build_shard_graph, schema)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours in a materialized index.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact cosine
    similarity in double precision, and ties go to the smaller id. A query only matches vectors of
    the same dimension, excluding its own id. Invalid queries and an empty index produce no rows.
    """

    def search_graph(
        vectors: np.ndarray, edges: np.ndarray, query_batch: np.ndarray
    ) -> np.ndarray:
        return beam_search(vectors, edges, query_batch, max(beam_width, k + 1))[0]

    return _search_top_k(index, queries, k, search_graph, block_rows)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Compute the ground truth for ``search`` by comparing each query with every vector."""

    def scan_vectors(
        vectors: np.ndarray, _: np.ndarray, query_batch: np.ndarray
    ) -> np.ndarray:
        cosines = query_batch @ vectors.T
        order = np.argsort(-cosines, axis=1)
        cutoff = np.take_along_axis(cosines, order[:, : k + 1], 1)[:, -1:]
        return order[:, : (cosines >= cutoff - 1e-12).sum(axis=1).max()]

    return _search_top_k(index, queries, k, scan_vectors, block_rows)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    pairs = exact.join(hits, ["query_id", "vec_id"], "left")
    hit_rate = pairs.agg(try_divide(F.count("hit"), F.count("*"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        materialize(build_index(vectors)), vectors.filter(col("vec_id") % every == 0), k
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    candidate_fn: CandidateGenerator,
    block_rows: int,
) -> DataFrame:
    prepare_workers(index.sparkSession)
    queries = materialize(filter_valid_vectors(queries).distinct())
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    # Keep k + 1 results at each step, because one may be the query itself.
    nodes = index.withColumn("vec_ids", F.slice("vec_ids", 1, k + 1))
    nodes = nodes.withColumn("least_id", col("vec_ids")[0]).withColumn(
        "block", explode_range(n_blocks)
    )
    probes = queries.withColumns(
        {"dimensions": size("embedding"), "block": _hash_bucket(n_blocks)}
    )
    probes = probes.withColumn("shard", explode_range(n_shards))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("node"), block, k + 1, candidate_fn)

    group_keys = ("dimensions", "shard", "block")
    hits = nodes.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    hits = hits.applyInArrow(
        search_shard, "query_id long, vec_ids array<long>, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hits.withColumn("vec_id", explode("vec_ids"))
        .filter(col("vec_id") != col("query_id"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, top_k: int, candidate_fn: CandidateGenerator
) -> pa.Table:
    """Rerank each query's candidate nodes by exact cosine similarity and return the ``top_k``."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(shard) and len(block):
        vectors, queries = (
            _rescale(as_matrix(table["embedding"])) for table in (shard, block)
        )
        unit_vectors = _normalize(vectors)
        norms = _norms(vectors)
        edges = as_matrix(shard["edges"]).astype(np.int32)
        min_ids = shard["least_id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            nodes = candidate_fn(unit_vectors, edges, _normalize(query_batch))
            dot_products = (vectors[nodes] * query_batch[:, None]).sum(axis=2)
            cosines = (
                dot_products / (norms[nodes] * _norms(query_batch)[:, None])
            ).clip(-1, 1)
            order = np.lexsort((min_ids[nodes], -cosines, nodes == NO_NODE))[:, :top_k]
            nodes, cosines = (np.take_along_axis(x, order, 1) for x in (nodes, cosines))
            rows, cols = np.nonzero(nodes != NO_NODE)
            results.append((start + rows, nodes[rows, cols], cosines[rows, cols]))
    rows, nodes, scores = map(np.concatenate, zip(*results))
    vec_ids = shard["vec_ids"].take(nodes).cast(pa.list_(pa.int64()))
    return pa.table(
        {"query_id": block["vec_id"].take(rows), "vec_ids": vec_ids, "score": scores}
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(n_buckets, 1))).cast("int")


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to keep squared norms in range without changing cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / _norms(vectors)[:, None]
