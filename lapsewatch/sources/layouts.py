"""Partitioned and bucketed table layouts, the file-based counterpart of database indexes.

Partition pruning lets a selective filter skip most of a table, and bucketing lets two tables be
joined repeatedly without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, isnull, lit, md5, when

from lapsewatch.schemas import ORDERS, PAYMENTS, PURCHASED_AT_COL, REVIEWS, TEXT, Table
from lapsewatch.session import run_concurrently
from lapsewatch.sources.versions import REPLACE, VersionedFolder
from lapsewatch.sources.warehouse import Warehouse

BYTES_PER_BUCKET = 256 * 2**20
# Spark's own limit on the number of buckets.
MAX_BUCKETS = 100_000
SAMPLES_PER_BUCKET = 200


class PartitionedTable:
    """A copy of a table partitioned by a string column."""

    def __init__(self, warehouse: Warehouse, table: Table, column: str):
        self.warehouse = warehouse
        self.table = table
        self.column = column
        self.folder_column = f"{column}_folder"
        self.versions = VersionedFolder(
            warehouse.location / f"{table.name}_by_{column}"
        )

    def store(self) -> None:
        """Write the copy. Each task writes its own files, so skewed values stay distributed."""
        df = self.warehouse.read(self.table)
        df = df.withColumn(self.folder_column, _partition_dir_name(col(self.column)))
        with self.versions.writing(REPLACE) as version:
            df.write.partitionBy(self.folder_column).parquet(version.location.path)

    def read(self) -> DataFrame:
        """Read all rows of the partitioned copy."""
        return self._scan().select(self.table.columns)

    def lookup(self, value: str) -> DataFrame:
        """Return the rows that exactly match ``value``, scanning only its partition."""
        partition_filter = col(self.folder_column) == _partition_dir_name(lit(value))
        matches = self._scan().filter(partition_filter & (col(self.column) == value))
        return matches.select(self.table.columns)

    def _scan(self) -> DataFrame:
        (version,) = self.versions.current()
        stored_table = self.table.with_columns(**{self.folder_column: TEXT})
        return self.warehouse.spark.read.schema(stored_table.schema).parquet(
            version.location.path
        )


class BucketedPair:
    """Copies of a parent and a child table, co-bucketed on the parent's primary key.

    A key with more child rows than an average bucket would skew every join by sending them all to
    one task. These hot keys are stored in a separate partition, where the child rows stay spread
    across many files and are broadcast-joined to their parents. The number of hot keys is capped at
    the bucket count, and any key not marked hot goes through the regular bucketed join.
    """

    def __init__(self, warehouse: Warehouse, parent: Table, child: Table):
        self.warehouse = warehouse
        self.parent = parent
        self.child = child
        (self.key,) = parent.key

    def name_of(self, table: Table) -> str:
        """Return the catalog name of a table's bucketed copy."""
        return f"{table.name}_by_{self.key}"

    def store(self, num_buckets: int | None = None) -> None:
        """Write both copies. The default bucket count is derived from the larger table's size."""
        spark = self.warehouse.spark
        tables = (self.parent, self.child)
        if num_buckets is None:
            required_buckets = math.ceil(
                max(map(self.warehouse.size, tables)) / BYTES_PER_BUCKET
            )
            num_buckets = min(
                max(required_buckets, spark.sparkContext.defaultParallelism),
                MAX_BUCKETS,
            )
        hot_keys = self._hot_keys(num_buckets)
        run_concurrently(
            spark, lambda table: self._store(table, num_buckets, hot_keys), tables
        )

    def join(self) -> DataFrame:
        """Join each child row to its parent without shuffling either table."""
        spark = self.warehouse.spark
        is_hot = col("is_hot")
        parent_df, child_df = (
            spark.table(self.name_of(t)) for t in (self.parent, self.child)
        )

        def filter_partition(df: DataFrame, condition: Column) -> DataFrame:
            return df.filter(condition).drop("is_hot")

        joined_df = (
            filter_partition(parent_df, ~is_hot)
            .hint("merge")
            .join(filter_partition(child_df, ~is_hot), self.key)
        )
        hot_parent_df = filter_partition(parent_df, is_hot)
        if hot_parent_df.isEmpty():
            return joined_df
        return joined_df.unionByName(
            broadcast(hot_parent_df).join(filter_partition(child_df, is_hot), self.key)
        )

    def _hot_keys(self, num_buckets: int) -> list:
        keys = self.warehouse.read(self.child).select(self.key)
        fraction = min(1.0, SAMPLES_PER_BUCKET * num_buckets / max(keys.count(), 1))
        counts = keys.sample(fraction, seed=0).dropna().groupBy(self.key).count()
        hot_keys_df = counts.filter(col("count") > SAMPLES_PER_BUCKET).limit(
            num_buckets
        )
        return [row[self.key] for row in hot_keys_df.collect()]

    def _store(self, table: Table, num_buckets: int, hot_keys: list) -> None:
        # Null keys never match in a join but would all hash to one bucket, so treat them as hot.
        is_hot = isnull(self.key) | col(self.key).isin(hot_keys)
        df = self.warehouse.read(table).withColumn("is_hot", is_hot)
        repartitioned_df = df.filter("NOT is_hot").repartition(num_buckets, self.key)
        writer = repartitioned_df.unionByName(df.filter("is_hot")).write.format(
            "parquet"
        )
        writer = (
            writer.partitionBy("is_hot")
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        name = self.name_of(table)
        with VersionedFolder(self.warehouse.location / name).writing(
            REPLACE
        ) as version:
            # The directory is new, so "overwrite" replaces only the catalog entry.
            writer.saveAsTable(name, mode="overwrite", path=version.location.path)


def partitioned_lookup(
    spark: SparkSession,
    data_dir: str,
    payment_type: str = "voucher",
    out_dir: str | None = None,
) -> DataFrame:
    """Write payments partitioned by type and read one type back using partition pruning."""
    payments = PartitionedTable(
        Warehouse.over(spark, data_dir, out_dir), PAYMENTS, "payment_type"
    )
    payments.store()
    return payments.lookup(payment_type)


def bucketed_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orders and reviews bucketed by ``order_id`` and join each review to its order."""
    pair = BucketedPair(Warehouse.over(spark, data_dir, out_dir), ORDERS, REVIEWS)
    pair.store()
    return pair.join().select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT_COL,
        "review_id",
        "review_score",
    )


def _partition_dir_name(value: Column) -> Column:
    """Return a safe directory name: short lowercase identifiers as is, anything else hashed.

    Spark would write empty strings to the null partition, and file systems differ in case
    sensitivity, name length limits and non-ASCII support.
    """
    is_safe = value.rlike(r"\A[a-z][a-z0-9_]{0,63}\z")
    return when(is_safe, value).otherwise(concat(lit("md5-"), md5(value)))
