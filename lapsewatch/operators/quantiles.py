"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, percentile, when

from lapsewatch.operators.windows import sliced_window, total

# Maximum number of distinct values for which ``exact_median`` uses a single ``percentile`` call.
MAX_VALUES_PER_TASK = 10_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a non-null ``value_col``, and one column per named quantile.

    Quantiles interpolate linearly between neighbouring values, as ``percentile`` does.
    """
    cumulative_df = sliced_window(
        _histogram(df, group_cols, value_col),
        group_cols,
        [value_col],
        before={"below": total("count")},
        overall={"n_values": total("count")},
    )
    start = col("below")
    end = col("below") + col("count")

    def get_value_at(position: Column) -> Column:
        return F.max(when((start <= position) & (position < end), col(value_col)))

    def interpolate(quantile: float) -> Column:
        position = (col("n_values") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return cumulative_df.groupBy(*group_cols).agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )


def exact_median(df: DataFrame, value_col: str) -> float | None:
    """Return the median of a column's non-null values, in one pass if its cardinality is low."""
    n_distinct, median = (
        _histogram(df, [], value_col)
        .limit(MAX_VALUES_PER_TASK + 1)
        .agg(count("*"), percentile(value_col, 0.5, col("count")))
        .first()
    )
    if n_distinct <= MAX_VALUES_PER_TASK:
        return median
    return exact_quantiles(df, [], value_col, {"median": 0.5}).first()["median"]


def _histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(isnotnull(value_col)).groupBy(*group_cols, value_col).count()
