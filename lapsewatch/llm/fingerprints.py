"""Bottom-k sketches: the k smallest hashes of a text's distinct word shingles.

A sketch is a sorted array of at most k non-negative BIGINTs. It is a uniform sample of the
shingles, and all texts use the same hash function, so two sketches can estimate the overlap of
their texts. A sketch with fewer than k hashes covers every shingle and gives exact estimates.
Functions on two sketches require the ``k`` used to build both, and return null for null input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from lapsewatch.llm.corpus import null_to_empty, read_table
from lapsewatch.llm.shingles import shingle_hashes
from lapsewatch.llm.workers import to_list_array, prepare_workers
from lapsewatch.session import get_shuffle_partitions

# The standard error is at most 0.5 / sqrt(k) for resemblance and about 1 / sqrt(k) for counts.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text, merging per-chunk sketches for long texts.

    Null or wordless text yields an empty sketch. Text shorter than a shingle counts as one shingle.
    """
    prepare_workers()

    def get_smallest_hashes(text: bytes) -> np.ndarray:
        smallest = np.empty(0, np.uint64)
        for hashes in shingle_hashes(text, shingle_words):
            merged = np.sort(np.concatenate([smallest, hashes >> 1]))
            smallest = merged[np.append(True, merged[1:] != merged[:-1])][:k].copy()
        return smallest

    @arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return to_list_array(
            list(map(get_smallest_hashes, texts.to_pylist())), np.int64
        )

    return bottom_k(null_to_empty(text).cast("binary"))


def merge(one: Column | str, other: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(sort_array(array_union(one, other)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, key: str, sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` into one per ``key``, including the null key.

    Null sketches are treated as empty. Chunks that overlap by one word less than the shingle size
    merge to the sketch of the full text. Keys are salted and first reduced to k hashes per salt.
    """
    salt = pmod("hash", lit(get_shuffle_partitions(df.sparkSession)))
    hashes_df = df.select(
        col(key).alias("key"), explode_outer(sketch_col).alias("hash")
    ).distinct()
    for partition_cols in (["key", salt], ["key"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("hash"))
        )
        hashes_df = hashes_df.withColumn("place", rank).filter(col("place") <= k)
    return (
        hashes_df.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, sketch_col)
    )


def estimate_distinct_shingles(one: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from a sketch."""
    sample_fraction = array_max(one) / float(_MAX_HASH)
    return when(size(one) >= k, try_divide(lit(k - 1), sample_fraction)).otherwise(
        array_size(one)
    )


def resemblance(one: Column | str, other: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both sketches are empty."""
    n_shared = array_size(array_intersect(one, other))
    return _ratio_or_one(
        n_shared,
        _count_comparable_hashes(one, other, k)
        + _count_comparable_hashes(other, one, k)
        - n_shared,
    )


def containment(one: Column | str, other: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the first text's shingles in the second; 1 if the first is empty.

    Returns null if the second text is so much longer that no hash of ``one`` is in its sketch's range.
    """
    n_shared = array_size(array_intersect(one, other))
    is_empty = (size(one) == 0) & isnotnull(other)
    return when(is_empty, 1.0).otherwise(
        try_divide(n_shared, _count_comparable_hashes(one, other, k))
    )


def to_hex(one: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(one, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(text: Column | str) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sketch and estimated number of distinct shingles."""
    prepare_workers(spark)
    sketches_df = read_table(spark, data_dir).select(
        "doc_id", compute_sketch("text").alias("sketch")
    )
    return sketches_df.withColumn("n_shingles", estimate_distinct_shingles("sketch"))


def _count_comparable_hashes(one: Column | str, other: Column | str, k: int) -> Column:
    """Count the hashes of ``one`` that fall within the hash range fully covered by ``other``."""
    limit = when(size(other) >= k, get(other, k - 1)).otherwise(_MAX_HASH)
    with_limit = sort_array(array_append(one, limit))
    return (
        array_position(with_limit, limit) - 1 + array_contains(one, limit).cast("int")
    )


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return when(denominator == 0, 1.0).otherwise(try_divide(numerator, denominator))
