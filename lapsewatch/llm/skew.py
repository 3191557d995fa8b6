"""Salted joins and aggregations for skewed keys.

Each key is spread over as many salt values as there are shuffle partitions. Lookup rows are
replicated only for the salts that occur, so a rare key costs no more than in a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lapsewatch.session import get_shuffle_partitions


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key. ``salt_by`` should vary within a key."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` for each non-null ``key`` as ``output_col``."""
    salted = _with_salt(df, value_col)
    partial_minima = salted.groupBy(key, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    minima = partial_minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(minima, [key, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
