"""Window aggregates for partitions of any size.

Each task aggregates one range slice of a window partition. Partial aggregates from other slices
are joined from a table with at most two rows per slice, because only a partition that crosses a
slice boundary spans multiple slices. The input rows are shuffled once, as for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, lit, struct

from lapsewatch.functions.numbers import null_to_zero
from lapsewatch.operators.slices import choose_slices, sort_key
from lapsewatch.sources.scratch import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be re-aggregated and combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum. As a running total, it is 0 before a partition's first value."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: null_to_zero(left) + null_to_zero(right)
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(value, F.max, greatest)


def sliced_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over strictly preceding rows (``before``) and whole partitions (``overall``).

    ``order_by`` lists ``sort_key`` fields and must uniquely identify each row within a partition.
    """
    before = before or {}
    aggs = {**before, **(overall or {})}
    df = materialize(df)
    partition_key = sort_key(*partition_by) if partition_by else lit(0)
    (slices,) = choose_slices(df, df.count(), [sort_key(partition_key, *order_by)])

    def aggregate_over(
        name: str, value: Column | str, window: WindowSpec, order_cols: Sequence
    ) -> Column:
        if name in before:
            window = window.orderBy(*order_cols).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return aggs[name].aggregate(value).over(window)

    def merge_carry(name: str) -> Column:
        local_value = col(name)
        carry_value = col("_carry")[name]
        return (
            aggs[name].combine(local_value, carry_value)
            if name in before
            else coalesce(carry_value, local_value)
        )

    # For partitions that span slices, merge the partial aggregates into a carry for each slice.
    cross_slice_window = Window.partitionBy("_group")
    carry = struct(
        *(
            aggregate_over(name, name, cross_slice_window, ["_part"]).alias(name)
            for name in aggs
        )
    )
    carry_df = (
        slices.number(df.filter(slices.may_span_slices()), "_slice")
        .groupBy(partition_key.alias("_group"), col("_slice").alias("_part"))
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .withColumn("_carry", carry)
        .drop(*aggs)
    )

    slice_window = Window.partitionBy(*partition_by, "_slice")
    join_condition = (col("_slice") == col("_part")) & (partition_key == col("_group"))
    return (
        slices.number(df, "_slice")
        .withColumns(
            {
                name: aggregate_over(name, aggs[name].value, slice_window, order_by)
                for name in aggs
            }
        )
        .join(broadcast(carry_df), join_condition, "left")
        .withColumns({name: merge_carry(name) for name in aggs})
        .drop("_slice", *carry_df.columns)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_number()`` as a BIGINT column, for partitions of any size."""
    counted_df = sliced_window(
        df, partition_by, order_by, before={output_col: total(lit(1))}
    )
    return counted_df.withColumn(output_col, col(output_col) + 1)
