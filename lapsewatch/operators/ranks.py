"""Exact ``ntile`` buckets and top-k rankings without a global sort.

Splitting a sort order at given ranks requires only the boundary keys at those ranks. Row counts
per range slice identify the slices that contain them, and only those few are sorted. Each row is
then assigned a bucket by comparison with the boundary keys, so the full table is never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, posexplode, when

from lapsewatch.functions.constants import literal_from_json, encoded
from lapsewatch.operators.slices import RangeSlices, choose_slices
from lapsewatch.sources.scratch import materialize

# A row's position: (sort key index, slice ID, 1-based row number within the slice).
RankPosition = tuple[int, int, int]


def even_sizes(n_rows: int, n_buckets: int) -> list[int]:
    """Return bucket sizes that differ by at most one, larger buckets first, matching ``ntile``."""
    if n_buckets < 1:
        raise ValueError("the number of parts must be at least 1")
    size, remainder = divmod(n_rows, n_buckets)
    return [size + (bucket < remainder) for bucket in range(n_buckets)]


def with_tiles(
    df: DataFrame, n_tiles: int, sort_keys: Mapping[str, Column]
) -> DataFrame:
    """Add a global ``ntile(n_tiles)`` column for each named, unique ``sort_key``."""
    df = materialize(df)
    sizes = even_sizes(df.count(), n_tiles)
    buckets = assign_rank_buckets(df, list(sort_keys.values()), sizes)
    return df.withColumns(
        {name: bucket + 1 for name, bucket in zip(sort_keys, buckets)}
    )


def assign_rank_buckets(
    df: DataFrame, sort_keys: Sequence[Column], sizes: Sequence[int]
) -> list[Column]:
    """Return a 0-based bucket index column for each unique ``sort_key``, given bucket ``sizes``.

    The sizes must sum to the row count. ``df`` is scanned three times, so materialize it first.
    """
    boundary_ranks = list(accumulate(sizes))[:-1]
    if not any(boundary_ranks):
        return [lit(len(boundary_ranks)) for _ in sort_keys]
    slices_per_key = choose_slices(df, sum(sizes), sort_keys)
    slice_cols = [f"_slice{key_index}" for key_index in range(len(sort_keys))]
    for slices, slice_col in zip(slices_per_key, slice_cols):
        df = slices.number(df, slice_col)
    keyed_df = df.select(
        posexplode(array(*slice_cols)).alias("order", "slice"),
        *(key.alias(f"key{key_index}") for key_index, key in enumerate(sort_keys)),
    )
    positions_per_key = _locate_ranks(
        keyed_df, slices_per_key, [rank for rank in boundary_ranks if rank]
    )
    boundary_keys = _lookup_boundary_keys(
        keyed_df,
        len(sort_keys),
        {pos for positions in positions_per_key for pos in positions},
    )
    return [
        sum(
            ((key > boundary_keys[pos]).cast("int") for pos in positions),
            lit(boundary_ranks.count(0)),
        )
        for key, positions in zip(sort_keys, positions_per_key)
    ]


def rank_top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. The window processes only those ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return df.orderBy(*order_by).limit(k).select(rank, "*")


def _locate_ranks(
    keyed_df: DataFrame, slices_per_key: Sequence[RangeSlices], ranks: Sequence[int]
) -> list[list[RankPosition]]:
    counts = [[0] * (len(slices.bounds) + 1) for slices in slices_per_key]
    for key_index, slice_id, count in (
        keyed_df.groupBy("order", "slice").count().collect()
    ):
        counts[key_index][slice_id] = count

    def locate(key_index: int, rank: int) -> RankPosition:
        offsets = [0, *accumulate(counts[key_index])]
        slice_id = bisect_left(offsets, rank) - 1
        return key_index, slice_id, rank - offsets[slice_id]

    return [
        [locate(key_index, rank) for rank in ranks]
        for key_index in range(len(slices_per_key))
    ]


def _lookup_boundary_keys(
    keyed_df: DataFrame, n_keys: int, positions: set[RankPosition]
) -> dict[RankPosition, Column]:
    def matches_position_prefix(*columns: str) -> Column:
        prefixes = {":".join(map(str, pos[: len(columns)])) for pos in positions}
        return concat_ws(":", *columns).isin(sorted(prefixes))

    key_cols = [f"key{key_index}" for key_index in range(n_keys)]
    masked_keys = {
        name: when(col("order") == i, col(name)) for i, name in enumerate(key_cols)
    }
    slice_window = Window.partitionBy("order", "slice").orderBy(*key_cols)
    boundary_df = (
        keyed_df.filter(matches_position_prefix("order", "slice"))
        .withColumns(masked_keys)
        .withColumn("position", F.row_number().over(slice_window))
        .filter(matches_position_prefix("order", "slice", "position"))
        .select(
            "order",
            "slice",
            "position",
            coalesce(*(encoded(col(name)) for name in key_cols)),
        )
    )
    return {
        (key_index, slice_id, row_number): literal_from_json(
            key_json, keyed_df.schema[key_cols[key_index]].dataType
        )
        for key_index, slice_id, row_number, key_json in boundary_df.collect()
    }
