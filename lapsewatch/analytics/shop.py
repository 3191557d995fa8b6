"""Business definitions shared by all reports.

* A *customer* (person) is a ``customer_unique_id``; a ``customer_id`` is issued per checkout.
* A *purchase* is a delivered order with a matching customer record.
* *Spend* is item price plus freight, never the amount paid.
* The *snapshot* is the latest order timestamp in the data, regardless of order status.
* A customer has *churned* if their last purchase is more than 180 days before the snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from lapsewatch.functions import times
from lapsewatch.functions.numbers import money_sum
from lapsewatch.schemas import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PERSON_ID_COL,
    PRODUCTS,
    PURCHASED_AT_COL,
    Table,
)
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse

CHURN_DAYS = 180
PURCHASE_STATUS = "delivered"
# The order columns needed to identify a purchase, its customer and its timestamp.
SALE_COLUMNS = ("order_id", "customer_id", "order_status", PURCHASED_AT_COL)


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return delivered orders, the only ones that count as sales."""
    return orders.filter(col("order_status") == PURCHASE_STATUS)


def resolve_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join delivered orders to customers. Both tables grow, so neither is broadcast."""
    return filter_delivered(orders).join(customers, "customer_id")


def item_spend() -> Column:
    """Return an order item's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def spend_per_order(items: DataFrame) -> DataFrame:
    """Return item count and spend per order. Pre-aggregating avoids join skew from large orders."""
    return items.groupBy("order_id").agg(
        count("*").alias("n_items"), money_sum(item_spend()).alias("spend")
    )


def is_churned(last_order: Column, snapshot: Column, days: int = CHURN_DAYS) -> Column:
    """Return 1 if inactivity exceeds ``days`` * 24 hours, else 0. Null timestamps yield 0."""
    return when(snapshot - last_order > times.days_interval(days), 1).otherwise(0)


class Shop:
    """Shared DataFrames derived from the base tables, evaluated lazily when a report runs.

    ``read`` can be any table reader, for example ``lambda table: spark.table(table.name)``.
    """

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a ``Shop`` that reads its tables from a warehouse directory."""
        return cls(Warehouse(spark, data_dir).read)

    @cached_property
    def orders(self) -> DataFrame:
        """All orders, in any status."""
        return self.read(ORDERS)

    @cached_property
    def purchases(self) -> DataFrame:
        """Delivered orders inner-joined to their customer records."""
        return resolve_purchases(self.orders, self.read(CUSTOMERS))

    @cached_property
    def dated_purchases(self) -> DataFrame:
        """Purchases with a non-null purchase timestamp."""
        return self.purchases.filter(isnotnull(PURCHASED_AT_COL))

    @cached_property
    def latest_order(self) -> DataFrame:
        """The snapshot timestamp as a single-row DataFrame."""
        return self.orders.agg(F.max(PURCHASED_AT_COL).alias("snap_date"))

    @cached_property
    def snapshot(self) -> Column:
        """The snapshot timestamp as a scalar subquery."""
        return self.latest_order.scalar()

    @cached_property
    def spenders(self) -> DataFrame:
        """Per-customer purchase aggregates, excluding orders without items."""
        return (
            self.purchases.join(spend_per_order(self.read(ITEMS)), "order_id")
            .groupBy(PERSON_ID_COL)
            .agg(
                count("*").alias("order_count"),
                money_sum("spend").alias("total_spend"),
                F.min(PURCHASED_AT_COL).alias("first_order"),
                F.max(PURCHASED_AT_COL).alias("last_order"),
            )
        )

    @cached_property
    def product_categories(self) -> DataFrame:
        """Each product's ``category``, in English where a translation exists."""
        category_col, english_col = CATEGORY_TRANSLATION.columns
        return (
            self.read(PRODUCTS)
            .join(self.read(CATEGORY_TRANSLATION), category_col, "left")
            .select("product_id", coalesce(english_col, category_col).alias("category"))
        )

    def with_stored_purchases(self, *extra_columns: str) -> Shop:
        """Return a copy with ``purchases`` materialized, for reports that read it repeatedly."""
        shop = Shop(self.read)
        purchases = self.purchases.select(
            "order_id", PERSON_ID_COL, PURCHASED_AT_COL, *extra_columns
        )
        shop.purchases = materialize(purchases)
        return shop

    def labelled(self, customers: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
        """Add ``is_churned`` to a DataFrame that has a ``last_order`` column."""
        return customers.withColumn(
            "is_churned", is_churned(col("last_order"), self.snapshot, days)
        )
