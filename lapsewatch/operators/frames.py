"""Common DataFrame and Column helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when
from pyspark.sql.types import ArrayType, StructType

from lapsewatch.functions.constants import literal_from_json


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression that defaults to null. String values are treated as literals."""
    return reduce(lambda acc, case: acc.when(*case), cases, when(lit(False), None))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of numeric and string literals that needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, numPartitions=1).select(
        inline(literal_from_json(rows_json, ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)


def explode_mappings(mappings: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per mapping of output column names to values."""
    structs = (
        struct(*(value.alias(name) for name, value in columns.items()))
        for columns in mappings
    )
    return inline(array(*structs))


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose key occurs in ``other_df``.

    Join keys are compared with null-safe equality, consistent with ``groupBy``.
    """
    keys_df = other_df.select(*(col(name).alias(f"_other_{name}") for name in key_cols))
    join_conditions = (col(name).eqNullSafe(col(f"_other_{name}")) for name in key_cols)
    return df.join(keys_df, reduce(operator.and_, join_conditions), how)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row as ordered by ``version_cols``.

    Partial aggregation reduces keys with many versions before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        max_by(values, struct(*version_cols)).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*")
