"""Cohort analysis: buyers grouped by first purchase month and tracked over time.

Offsets are in calendar months, so 31 January to 1 February is 1. A (cohort, offset) cell without
purchases has no row. The number of cells is bounded by the date range, not by order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from lapsewatch.analytics.shop import Shop, spend_per_order
from lapsewatch.functions.numbers import money_sum, null_to_zero, percentage
from lapsewatch.functions.times import (
    month_label,
    month_number,
    month_start_from_number,
    month_start,
)
from lapsewatch.operators.windows import sliced_window, min_aggregate
from lapsewatch.schemas import (
    ITEMS,
    MONEY_TOTAL,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    Table,
)
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse

WIDE_MATRIX = "cohort_matrix_wide"
# Month names are padded to the length of "September" so that labels align.
MONTH_NAME_WIDTH = 9


def collect_active_months(purchases: DataFrame) -> DataFrame:
    """Collect each customer's distinct purchase ``months`` as an array of month numbers.

    A null element represents purchases with a null timestamp. The array size is bounded by the
    date range, regardless of the number of purchases.
    """
    months = collect_set(month_number(col(PURCHASED_AT_COL)))
    months_with_null = when(
        bool_or(isnull(PURCHASED_AT_COL)), array_append(months, None)
    )
    return purchases.groupBy(PERSON_ID_COL).agg(
        months_with_null.otherwise(months).alias("months")
    )


def aggregate_cohort_activity(
    buyers: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count ``collect_active_months`` rows per cohort and offset, weighted by ``weight``."""
    weight = lit(1) if weight is None else weight
    return (
        buyers.select(
            array_min("months").alias("first"),
            weight.alias("weight"),
            explode("months").alias("month"),
        )
        .filter(isnotnull("first"))
        .groupBy("first", "month")
        .agg(F.sum("weight").alias("active_customers"))
        .select(*_cohort_key_columns(), "active_customers")
    )


def with_retention(activity: DataFrame) -> DataFrame:
    """Add the cohort size (its count at offset 0) and the retention percentage."""
    cohort_size = _cohort_baseline("active_customers")
    return activity.withColumn("cohort_n", cohort_size).withColumn(
        "pct_retained", percentage(col("active_customers"), col("cohort_n"))
    )


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's cohort as a date and a fixed-width label."""
    return (
        Shop.open(spark, data_dir)
        .purchases.groupBy(PERSON_ID_COL)
        .agg(month_start(F.min(PURCHASED_AT_COL)).alias("cohort_date"))
        .withColumn("cohort_month", month_label(col("cohort_date"), MONTH_NAME_WIDTH))
    )


def cohort_order_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its buyer's cohort and its month offset."""
    month = month_number(col(PURCHASED_AT_COL)).alias("month")
    purchases = Shop.open(spark, data_dir).purchases.select(
        "order_id", PERSON_ID_COL, month
    )
    with_cohort = sliced_window(
        purchases,
        [PERSON_ID_COL],
        ["order_id"],
        overall={"first": min_aggregate("month")},
    )
    return with_cohort.select("order_id", PERSON_ID_COL, *_cohort_key_columns())


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct buyer count per cohort and offset, with the cohort size."""
    return _compute_retention(Shop.open(spark, data_dir).purchases).drop("pct_retained")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each monthly cohort that made a purchase N months later."""
    retention = _compute_retention(Shop.open(spark, data_dir).purchases)
    label = month_label(col("cohort_date")).alias("cohort")
    labelled = retention.select("cohort_date", label, *retention.columns[1:])
    return labelled.orderBy("cohort_date", asc_nulls_last("months_since"))


def cohort_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return retention heatmap data: one row per cohort, with a percentage for each later offset.

    Offset 0 is omitted because it is always 100 and would dominate the scale; cells without
    purchases are null. Also publishes ``cohort_matrix_wide``, which has one column per offset.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    matrix, wide_matrix = _build_retention_matrices(Shop(warehouse.read))
    warehouse.read(_write_wide_table(warehouse, wide_matrix)).createOrReplaceTempView(
        WIDE_MATRIX
    )
    return matrix


def cohort_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix with one column per offset, for spreadsheets and plotting."""
    return _build_retention_matrices(Shop.open(spark, data_dir))[1]


def write_wide_matrix(warehouse: Warehouse) -> Table:
    """Write the wide retention matrix for the warehouse's purchases and return its table."""
    return _write_wide_table(
        warehouse, _build_retention_matrices(Shop(warehouse.read))[1]
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort lifetime-value curves: monthly revenue, running total and value per buyer."""
    shop = Shop.open(spark, data_dir)
    monthly_revenue = (
        shop.dated_purchases.join(spend_per_order(shop.read(ITEMS)), "order_id", "left")
        .groupBy(PERSON_ID_COL, month_number(col(PURCHASED_AT_COL)).alias("month"))
        .agg(money_sum("spend").alias("spend"))
        # Each customer has at most one row per calendar month, so window partitions stay small.
        .withColumn("first", F.min("month").over(Window.partitionBy(PERSON_ID_COL)))
        .groupBy("first", "month")
        .agg(
            count("*").alias("buyers"),
            null_to_zero(money_sum("spend")).alias("revenue"),
        )
        .select(*_cohort_key_columns(), "buyers", "revenue")
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_date").orderBy("months_since")
    )
    value_per_customer = col("cumulative_revenue").cast("double") / col("cohort_n")
    return monthly_revenue.select(
        "cohort_date",
        "months_since",
        _cohort_baseline("buyers").alias("cohort_n"),
        "revenue",
        cumulative_revenue.cast(MONEY_TOTAL).alias("cumulative_revenue"),
    ).withColumn("value_per_customer", value_per_customer)


def _build_retention_matrices(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Build the retention matrix in array format and in wide format (one column per offset)."""
    retention = materialize(_compute_retention(shop.dated_purchases))
    offsets = sorted(
        retention.filter("months_since > 0").agg(collect_set("months_since")).first()[0]
    )
    retention_by_offset = map_from_entries(
        collect_list(struct("months_since", "pct_retained"))
    )
    all_offsets = lit(offsets).cast("array<int>")
    matrix = (
        retention.groupBy("cohort_date")
        .agg(retention_by_offset.alias("by_offset"))
        .select(
            "cohort_date",
            all_offsets.alias("offsets"),
            transform(all_offsets, lambda offset: col("by_offset")[offset]).alias(
                "pct_retained"
            ),
        )
        .orderBy("cohort_date")
    )
    offset_cols = (
        col("pct_retained")[i].alias(f"month_{offset}")
        for i, offset in enumerate(offsets)
    )
    return matrix, matrix.select("cohort_date", *offset_cols)


def _write_wide_table(warehouse: Warehouse, wide_matrix: DataFrame) -> Table:
    table = Table(WIDE_MATRIX, wide_matrix.schema, key=("cohort_date",))
    warehouse.replace(table, wide_matrix)
    return table


def _compute_retention(purchases: DataFrame) -> DataFrame:
    return with_retention(aggregate_cohort_activity(collect_active_months(purchases)))


def _cohort_key_columns() -> list[Column]:
    """Derive the cohort date and offset from the month numbers in ``first`` and ``month``."""
    return [
        month_start_from_number(col("first")).alias("cohort_date"),
        (col("month") - col("first")).alias("months_since"),
    ]


def _cohort_baseline(column: str) -> Column:
    initial_value = when(col("months_since") == 0, col(column))
    return F.max(initial_value).over(Window.partitionBy("cohort_date"))
