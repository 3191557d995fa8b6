"""Range partitioning by sort key into slices of roughly equal size.

A window sends a whole partition to one task, or the whole table if it is unpartitioned. Ranks,
running totals and quantiles here are computed per slice instead. The bounds come from a small
sample and are then fixed, so a row's slice depends only on its values and is deterministic across
passes and task retries. Sampling affects only task balance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from lapsewatch.functions.constants import literal_from_json, encoded
from lapsewatch.session import get_shuffle_partitions

# Several slices per shuffle partition balance the tasks; very small slices would only add overhead.
SLICES_PER_PARTITION = 4
ROWS_PER_SLICE = 20_000
MIN_SLICES = 16
# Capped because every task receives the bounds. 100 billion rows give about 12 million per slice.
MAX_SLICES = 8_192
SAMPLES_PER_SLICE = 16


def sort_key(*fields: Column | str) -> Column:
    """Build a struct sort key that orders rows by ``fields``, each ascending with nulls first."""
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    return struct(*(column.alias(f"k{i}") for i, column in enumerate(columns)))


def nulls_last(col_name: str) -> Column:
    """Build a ``sort_key`` field that sorts this column's nulls last."""
    return sort_key(isnull(col_name), col_name)


@dataclass(frozen=True)
class RangeSlices:
    """Range partitioning in which slice ``i`` covers ``bounds[i - 1] < key <= bounds[i]``.

    The bounds are JSON-encoded keys, and ``leading_hashes`` are the hashes of their first fields.
    """

    key: Column
    key_type: DataType
    bounds: list[str]
    leading_hashes: list[int]

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 0-based slice ID, using binary search over the bounds.

        Each step is a separate projection, so the search compiles to straight-line code. A step
        embeds only the bounds that it can reach, so a task receives each bound once.
        """
        df = df.withColumns({"_key": self.key.cast(self.key_type), output_col: lit(0)})
        node = col(output_col)
        for bit in reversed(range(len(self.bounds).bit_length())):
            level_bounds = ",".join(self.bounds[2**bit - 1 :: 2 ** (bit + 1)])
            bound = get(
                literal_from_json(f"[{level_bounds}]", ArrayType(self.key_type)), node
            )
            df = df.withColumn(
                output_col, node * 2 + when(col("_key") > bound, 1).otherwise(0)
            )
        # A downstream filter pushed through these projections would double in size at each one.
        # Exploding a single-element array blocks that predicate pushdown.
        return df.drop("_key").withColumn(output_col, explode(array(node)))

    def may_span_slices(self) -> Column:
        """Flag rows whose first key field may span slices; false guarantees a single slice."""
        return xxhash64(self.key["k0"]).isin(self.leading_hashes)


def choose_slices(
    df: DataFrame, n_rows: int, sort_keys: Sequence[Column], min_rows: int | None = None
) -> list[RangeSlices]:
    """Compute range slices for each ``sort_key`` from a single sample of bounded size.

    For wide rows, set ``min_rows`` per slice below the default ``ROWS_PER_SLICE``.
    """
    target_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    n_slices = min(target_slices, n_rows // (min_rows or ROWS_PER_SLICE), MAX_SLICES)
    sample_size = SAMPLES_PER_SLICE * max(n_slices, MIN_SLICES)
    sample_df = df.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)

    def build_bounds_expr(key_col: str) -> Column:
        sorted_values = sort_array(collect_list(key_col))
        bounds = F.filter(
            sorted_values, lambda _, position: (position + 1) % SAMPLES_PER_SLICE == 0
        )
        hashes = array_distinct(transform(bounds, lambda bound: xxhash64(bound["k0"])))
        return struct(transform(bounds, encoded), hashes)

    sampled_keys = sample_df.select(
        *(key.alias(f"key{i}") for i, key in enumerate(sort_keys))
    )
    bounds_row = sampled_keys.agg(*map(build_bounds_expr, sampled_keys.columns)).first()
    fields = sampled_keys.schema.toNullable()
    return [
        RangeSlices(key, field.dataType, *bounds_and_hashes)
        for key, field, bounds_and_hashes in zip(sort_keys, fields, bounds_row)
    ]
