"""Aggregation on high-cardinality keys.

A plain ``groupBy`` first runs a partial aggregation within each input split. With nearly unique
keys that saves little, and a task holds every key of its split in memory, which can take
gigabytes for a well-compressed file.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

ROWS_PER_TASK = 400_000
SAMPLES_PER_TASK = 100


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(*key).agg(*aggregates)`` with about ``ROWS_PER_TASK`` rows per task.

    Rows are repartitioned by key before aggregation. Only the few hot keys that would cause skew
    are pre-aggregated map-side. They are detected by sampling, which affects only task balance,
    never the result. ``df`` is scanned several times, so it should be materialized.
    """
    n_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    if n_partitions <= 1:
        return df.groupBy(*key).agg(*aggregates)

    key_hash = xxhash64(*key)
    sample_counts = (
        df.sample(SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0).groupBy(key_hash).count()
    )
    hot_key_counts = sample_counts.filter(
        col("count") >= SAMPLES_PER_TASK / 2
    ).collect()
    is_hot_key = key_hash.isin([hash_value for hash_value, _ in hot_key_counts])
    non_skewed_df = (
        df.filter(~is_hot_key)
        .repartition(n_partitions, *key)
        .groupBy(*key)
        .agg(*aggregates)
    )
    return non_skewed_df.unionByName(
        df.filter(is_hot_key).groupBy(*key).agg(*aggregates)
    )
