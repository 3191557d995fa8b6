"""Data profiling reports: row counts, date ranges, null counts and value distributions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructField

from lapsewatch.analytics.shop import filter_delivered
from lapsewatch.functions.numbers import percentage
from lapsewatch.operators.frames import create_literal_df, explode_mappings, union_all
from lapsewatch.schemas import (
    BASE_TABLES,
    CATEGORY_TRANSLATION,
    INT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT_COL,
    TEXT,
    schema,
)
from lapsewatch.sources.warehouse import Warehouse

# Maps each null-count output column to its source timestamp column.
LIFECYCLE_TIMESTAMP_COLUMNS = {
    "null_approved_at": "order_approved_at",
    "null_delivered_carrier": "order_delivered_carrier_date",
    "null_delivered_customer": "order_delivered_customer_date",
    "null_purchase_ts": PURCHASED_AT_COL,
}
FILTER_COLUMNS = ((ORDERS, "order_status"), (PAYMENTS, "payment_type"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def compute_selectivity(df: DataFrame, column: str) -> DataFrame:
    """Return the count and percentage of rows matching each value of ``column``."""
    return (
        df.groupBy(col(column).alias("filter_value"))
        .agg(count("*").alias("n_rows"))
        .withColumn("all_rows", df.agg(count("*")).scalar())
        .withColumn("pct", percentage(col("n_rows"), col("all_rows")))
        .drop("all_rows")
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once.

    Tables are unpivoted to one row per cell, with one value column per data type, so a single
    aggregation can count the values of all columns without casting them to strings.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    data_types = dict.fromkeys(field.dataType for _, field in fields)
    value_cols = {f"slot{i}": data_type for i, data_type in enumerate(data_types)}

    def unpivot_field(table: str, field: StructField) -> dict[str, Column]:
        values = {
            column: (
                col(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            )
            for column, data_type in value_cols.items()
        }
        return {"column_no": lit(fields.index((table, field))), **values}

    unpivoted = union_all(
        df.select(explode_mappings(unpivot_field(name, field) for field in df.schema))
        for name, df in tables.items()
    )
    is_null = expr(" AND ".join(f"{column} IS NULL" for column in value_cols))
    counts = (
        unpivoted.groupBy("column_no", *value_cols)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_nulls"),
            count_if(~is_null).alias("n_distinct"),
        )
    )
    column_lookup = create_literal_df(
        spark,
        [
            (column_no, table, field.name)
            for column_no, (table, field) in enumerate(fields)
        ],
        schema(column_no=INT, table_name=TEXT, column_name=TEXT),
    )
    return column_lookup.join(counts, "column_no", "left").drop("column_no").fillna(0)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the nine base tables."""
    return row_counts(_read_base_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts per column, for use in a data dictionary."""
    return profile_columns(spark, _read_base_tables(spark, data_dir))


def order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the earliest and latest purchase timestamps."""
    return _read_orders(spark, data_dir).agg(
        count("*").alias("total_orders"),
        F.min(PURCHASED_AT_COL).alias("earliest_order"),
        F.max(PURCHASED_AT_COL).alias("latest_order"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each order lifecycle timestamp column."""
    null_counts = (
        count_if(isnull(column)).alias(name)
        for name, column in LIFECYCLE_TIMESTAMP_COLUMNS.items()
    )
    return _read_orders(spark, data_dir).agg(
        count("*").alias("total_rows"), *null_counts
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, including misspelt and null statuses."""
    return (
        _read_orders(spark, data_dir)
        .groupBy("order_status")
        .agg(count("*").alias("total_orders"))
    )


def orders_per_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per ``customer_id`` to show whether per-checkout IDs are reused."""
    delivered_orders = filter_delivered(_read_orders(spark, data_dir))
    return delivered_orders.groupBy("customer_id").agg(count("*").alias("n_orders"))


def filter_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rows per order status and payment type.

    Only highly selective filters justify a dedicated storage layout.
    """
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        compute_selectivity(warehouse.read(table), column).select(
            lit(table.name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for table, column in FILTER_COLUMNS
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories missing from the translation table, with their product counts."""
    warehouse = Warehouse(spark, data_dir)
    (category_col,) = CATEGORY_TRANSLATION.key
    return (
        warehouse.read(PRODUCTS)
        .filter(isnotnull(category_col))
        .groupBy(category_col)
        .agg(count("*").alias("n_products"))
        .join(warehouse.read(CATEGORY_TRANSLATION), category_col, "left_anti")
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(ORDERS)


def _read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {table.name: warehouse.read(table) for table in BASE_TABLES}
