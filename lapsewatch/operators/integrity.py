"""Primary and foreign key checks. Parquet enforces no constraints, so loads must validate them.

Both checks group the incoming rows by key first, so a hot key in the batch cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnull, lit

from lapsewatch.operators.frames import any_of


def find_key_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    existing_df: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys in ``df`` that are duplicated, contain a null or occur in ``existing_df``.

    The result has the key columns, ``n_records``, the extra aggregates in ``also``, ``has_null``
    and ``is_stored``.
    """
    key_stats = (
        df.groupBy(*key_cols)
        .agg(count("*").alias("n_records"), *also)
        .withColumn("has_null", any_of(isnull(name) for name in key_cols))
    )
    if existing_df is None:
        key_stats = key_stats.withColumn("is_stored", lit(False))
    else:
        existing_keys = existing_df.select(*key_cols, lit(True).alias("is_stored"))
        key_stats = key_stats.join(existing_keys, list(key_cols), "left").fillna(
            False, ["is_stored"]
        )
    return key_stats.filter("n_records > 1 OR has_null OR is_stored")


def find_orphan_keys(
    df: DataFrame, key_cols: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Return the distinct foreign keys in ``df`` missing from ``parent_df``, ignoring nulls."""
    return (
        df.select(*key_cols)
        .dropna()
        .distinct()
        .join(parent_df, list(key_cols), "left_anti")
    )


def find_existing_keys(
    batch_df: DataFrame, key_cols: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Return the keys of a large table that occur in a batch, the only ones needed to validate it.

    If the batch is small, Spark broadcasts it and scans the large table without a shuffle.
    """
    return existing_df.select(*key_cols).join(
        batch_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )
