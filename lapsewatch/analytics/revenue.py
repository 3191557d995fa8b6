"""Reports on delivered revenue over time and the highest-spending customers.

Revenue includes every delivered order, even those without a matching customer. Months without
revenue have no row, so "previous month" means the most recent earlier month with revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    isnotnull,
    lag,
)

from lapsewatch.analytics.shop import (
    Shop,
    filter_delivered,
    item_spend,
    spend_per_order,
)
from lapsewatch.functions.numbers import money_sum, null_to_zero
from lapsewatch.functions.times import month_start
from lapsewatch.operators.ranks import rank_top_k
from lapsewatch.schemas import (
    ITEMS,
    MONEY_TOTAL,
    PAYMENTS,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
)


def revenue_per_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the delivered item count and revenue per purchase month."""
    sales = _get_delivered_order_months(orders).join(spend_per_order(items), "order_id")
    return add_up_months(sales.withColumnRenamed("spend", "total_revenue"))


def add_up_months(revenue: DataFrame) -> DataFrame:
    """Sum item counts and revenue by month."""
    return revenue.groupBy("order_month").agg(
        F.sum("n_items").alias("n_items"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its month-over-month change as a monetary amount."""
    changes = _with_mom_change(
        _compute_monthly_revenue(Shop.open(spark, data_dir)), _month_window()
    )
    return changes.orderBy(asc_nulls_last("order_month"))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its running total."""
    running_total = F.sum("total_revenue").over(_month_window()).cast(MONEY_TOTAL)
    revenue = _compute_monthly_revenue(Shop.open(spark, data_dir)).withColumn(
        "cumulative_revenue", running_total
    )
    return revenue.orderBy(asc_nulls_last("order_month"))


def category_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product category with its month-over-month change."""
    shop = Shop.open(spark, data_dir)
    # Pre-aggregate by product and month so that best sellers don't skew the product join.
    product_revenue = (
        _get_delivered_order_months(shop.orders.filter(isnotnull(PURCHASED_AT_COL)))
        .join(shop.read(ITEMS), "order_id")
        .groupBy("product_id", "order_month")
        .agg(F.sum(item_spend()).alias("revenue"))
    )
    category_revenue = (
        product_revenue.join(shop.product_categories, "product_id", "left")
        .groupBy("category", "order_month")
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    return _with_mom_change(category_revenue, _month_window("category"))


def top_lifetime_value(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by total spend. Null totals rank first."""
    customer_spend = Shop.open(spark, data_dir).spenders.select(
        PERSON_ID_COL, "total_spend"
    )
    return rank_top_k(customer_spend, k, desc_nulls_first("total_spend"), PERSON_ID_COL)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with no items, no payments, or mismatched item and payment totals."""
    shop = Shop.open(spark, data_dir)
    payment_totals = (
        shop.read(PAYMENTS)
        .groupBy("order_id")
        .agg(count("*").alias("n_payments"), money_sum("payment_value").alias("paid"))
    )
    return (
        filter_delivered(shop.orders)
        .join(spend_per_order(shop.read(ITEMS)), "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            null_to_zero("n_items").alias("n_items"),
            null_to_zero("n_payments").alias("n_payments"),
            null_to_zero("spend").alias("items_total"),
            null_to_zero("paid").alias("paid_total"),
            (null_to_zero("paid") - null_to_zero("spend"))
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
        .filter("difference != 0 OR n_items = 0 OR n_payments = 0")
    )


def _get_delivered_order_months(orders: DataFrame) -> DataFrame:
    month = month_start(col(PURCHASED_AT_COL)).alias("order_month")
    return filter_delivered(orders).select("order_id", month)


def _compute_monthly_revenue(shop: Shop) -> DataFrame:
    return revenue_per_month(shop.orders, shop.read(ITEMS)).drop("n_items")


def _month_window(*partition_by: str) -> WindowSpec:
    # Each partition holds one row per calendar month, regardless of order volume.
    return Window.partitionBy(*partition_by).orderBy(asc_nulls_last("order_month"))


def _with_mom_change(revenue: DataFrame, window: WindowSpec) -> DataFrame:
    previous_revenue = lag("total_revenue").over(window)
    change = (col("total_revenue") - previous_revenue).cast(MONEY_TOTAL)
    return revenue.withColumns(
        {"previous_month_revenue": previous_revenue, "mom_change": change}
    )
