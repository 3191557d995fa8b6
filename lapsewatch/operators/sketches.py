"""Fixed-size sketches of large columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lit,
    spark_partition_id,
)

from lapsewatch.functions.numbers import null_to_zero

# With this many counters per candidate value, the estimation error is less than a sixth
# of the count threshold.
COUNTERS_PER_CANDIDATE = 16
# Per-task sketches are merged in this many groups first, so that no task receives them all.
MERGE_GROUPS = 256


def frequent_values(df: DataFrame, value_col: str, min_support: float) -> DataFrame:
    """Return one row with the non-null count ``n_values`` and ``frequent`` (item, count) pairs.

    A value is included if its estimated count is at least ``min_support * n_values``. Items are
    cast to strings and sorted by descending estimate. This takes one pass and shuffles only one
    sketch per task.
    """
    max_candidates = math.ceil(1 / min_support)
    n_counters = lit(max_candidates * COUNTERS_PER_CANDIDATE)
    sketch = call_function(
        "approx_top_k_accumulate", col(value_col).cast("string"), n_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_candidates))

    # The final merge groups by a constant, as approx_top_k_combine fails on a task without input.
    merged_df = (
        df.filter(isnotnull(value_col))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(count("*").alias("n_values"), sketch.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("n_values").alias("n_values"), merged_sketch.alias("sketch"))
    )
    frequent_items = F.filter(
        top_k, lambda entry: entry["count"] >= col("n_values") * min_support
    )
    return merged_df.select("n_values", frequent_items.alias("frequent")).agg(
        null_to_zero(first("n_values")).alias("n_values"),
        coalesce(first("frequent"), array()).alias("frequent"),
    )
