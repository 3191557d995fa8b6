"""Streaming jobs that update reports incrementally. Each micro-batch writes only affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, coalesce, col, isnotnull, lit
from pyspark.sql.types import ArrayType

from lapsewatch.analytics.cohorts import (
    collect_active_months,
    aggregate_cohort_activity,
    with_retention,
)
from lapsewatch.analytics.features import (
    add_up_scores,
    mean_review_score,
    aggregate_reviews_per_order,
)
from lapsewatch.analytics.revenue import add_up_months, revenue_per_month
from lapsewatch.analytics.shop import filter_delivered, is_churned, resolve_purchases
from lapsewatch.schemas import (
    CUSTOMERS,
    INT,
    ITEMS,
    LONG,
    MONEY_TOTAL,
    ORDERS,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    REVIEWS,
    TEXT,
    TIMESTAMP,
    Table,
    schema,
)
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import DELETED_COL, Warehouse
from lapsewatch.streaming.runner import StreamJob, merge_increments, select_columns

REVENUE_BY_MONTH = Table(
    "revenue_by_month",
    schema(order_month=TIMESTAMP, n_items=LONG, total_revenue=MONEY_TOTAL),
    key=("order_month",),
)
REVIEW_TOTALS = Table(
    "review_totals",
    schema(customer_unique_id=TEXT, n_reviews=LONG, score_sum=LONG, n_scores=LONG),
    key=(PERSON_ID_COL,),
)
LAST_PURCHASES = Table(
    "last_purchases",
    schema(customer_unique_id=TEXT, purchases=LONG, last_order=TIMESTAMP),
    key=(PERSON_ID_COL,),
)
LATEST_ORDER = Table("latest_order", schema(order_purchase_timestamp=TIMESTAMP))
BUYER_MONTHS = Table(
    "buyer_months",
    schema(customer_unique_id=TEXT, months=ArrayType(INT)),
    key=(PERSON_ID_COL,),
)
COHORT_CELLS = Table(
    "cohort_cells",
    schema(cohort_date=TIMESTAMP, months_since=INT, active_customers=LONG),
    key=("cohort_date", "months_since"),
)


def _update_monthly_revenue(warehouse: Warehouse, items: DataFrame, tag: str) -> None:
    increments = revenue_per_month(warehouse.read(ORDERS), items)
    monthly_totals = merge_increments(
        warehouse, REVENUE_BY_MONTH, increments, add_up_months
    )
    warehouse.upsert(REVENUE_BY_MONTH, monthly_totals, tag)


def _update_review_totals(warehouse: Warehouse, reviews: DataFrame, tag: str) -> None:
    # Materialize the batch's few orders so they can be broadcast, avoiding a shuffle of customers.
    delivered_orders = filter_delivered(warehouse.read(ORDERS)).select(
        "order_id", "customer_id"
    )
    reviewed_orders = materialize(
        delivered_orders.join(aggregate_reviews_per_order(reviews), "order_id").drop(
            "order_id"
        )
    )
    increments = add_up_scores(
        reviewed_orders.join(warehouse.read(CUSTOMERS), "customer_id")
    )
    buyer_totals = merge_increments(warehouse, REVIEW_TOTALS, increments, add_up_scores)
    warehouse.upsert(REVIEW_TOTALS, buyer_totals, tag)


def _read_review_features(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(REVIEW_TOTALS).select(
        PERSON_ID_COL, "n_reviews", mean_review_score()
    )


def _update_last_purchases(warehouse: Warehouse, orders: DataFrame, tag: str) -> None:
    def aggregate_by_buyer(df: DataFrame) -> DataFrame:
        return df.groupBy(PERSON_ID_COL).agg(
            F.sum("purchases").alias("purchases"),
            F.max("last_order").alias("last_order"),
        )

    purchases = resolve_purchases(orders, warehouse.read(CUSTOMERS)).select(
        PERSON_ID_COL,
        lit(1).alias("purchases"),
        col(PURCHASED_AT_COL).alias("last_order"),
    )
    buyer_totals = merge_increments(
        warehouse, LAST_PURCHASES, aggregate_by_buyer(purchases), aggregate_by_buyer
    )
    warehouse.upsert(LAST_PURCHASES, buyer_totals, tag)

    timestamps = warehouse.read(LATEST_ORDER).unionByName(
        orders.select(PURCHASED_AT_COL)
    )
    warehouse.replace(
        LATEST_ORDER,
        timestamps.agg(F.max(PURCHASED_AT_COL).alias(PURCHASED_AT_COL)),
        tag,
    )


def _read_churn_labels(warehouse: Warehouse) -> DataFrame:
    # Any order can advance the snapshot date and change any buyer's label, so compute labels on
    # read to avoid rewriting the table.
    label = is_churned(col("last_order"), warehouse.read(LATEST_ORDER).scalar())
    return warehouse.read(LAST_PURCHASES).withColumn("is_churned", label)


def _update_cohorts(warehouse: Warehouse, orders: DataFrame, tag: str) -> None:
    """Subtract the batch's buyers from their previous cohort cells and add them to the new ones.

    Cohort cells are written before the buyers' active months, so a replay after a failure between
    the two writes still reads the previous months.
    """

    def sum_active_customers(cells: DataFrame) -> DataFrame:
        return cells.groupBy(*COHORT_CELLS.key).agg(
            F.sum("active_customers").alias("active_customers")
        )

    dated_purchases = resolve_purchases(
        orders.filter(isnotnull(PURCHASED_AT_COL)), warehouse.read(CUSTOMERS)
    )
    batch_months = materialize(collect_active_months(dated_purchases))
    existing_months = materialize(warehouse.read(BUYER_MONTHS, keys=batch_months))
    merged_months = batch_months.join(
        existing_months.toDF(PERSON_ID_COL, "earlier"), PERSON_ID_COL, "left"
    ).select(
        PERSON_ID_COL,
        coalesce(array_union("earlier", "months"), "months").alias("months"),
    )
    deltas = sum_active_customers(
        aggregate_cohort_activity(merged_months).unionByName(
            aggregate_cohort_activity(existing_months, weight=lit(-1))
        )
    )
    cells = merge_increments(warehouse, COHORT_CELLS, deltas, sum_active_customers)
    warehouse.upsert(
        COHORT_CELLS, cells.withColumn(DELETED_COL, col("active_customers") == 0), tag
    )
    warehouse.upsert(BUYER_MONTHS, merged_months, tag)


MONTHLY_REVENUE = StreamJob(
    "monthly_revenue",
    ITEMS,
    outputs=(REVENUE_BY_MONTH,),
    prepare=select_columns("order_id", "price", "freight_value"),
    apply=_update_monthly_revenue,
    result=lambda warehouse: warehouse.read(REVENUE_BY_MONTH),
    joins=(ORDERS,),
)

REVIEW_FEATURES = StreamJob(
    "review_features",
    REVIEWS,
    outputs=(REVIEW_TOTALS,),
    prepare=select_columns("order_id", "review_score"),
    apply=_update_review_totals,
    result=_read_review_features,
    joins=(ORDERS, CUSTOMERS),
)

CHURN_LABELS = StreamJob(
    "churn_labels",
    ORDERS,
    outputs=(LAST_PURCHASES, LATEST_ORDER),
    prepare=select_columns("customer_id", "order_status", PURCHASED_AT_COL),
    apply=_update_last_purchases,
    result=_read_churn_labels,
    joins=(CUSTOMERS,),
)

COHORT_RETENTION = StreamJob(
    "cohort_retention",
    ORDERS,
    outputs=(BUYER_MONTHS, COHORT_CELLS),
    prepare=select_columns("customer_id", "order_status", PURCHASED_AT_COL),
    apply=_update_cohorts,
    result=lambda warehouse: with_retention(warehouse.read(COHORT_CELLS)),
    joins=(CUSTOMERS,),
)


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue from delivered orders as order items arrive."""
    return MONTHLY_REVENUE.catch_up(spark, data_dir, out_dir)


def stream_review_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each buyer's review count and mean score as reviews arrive."""
    return REVIEW_FEATURES.catch_up(spark, data_dir, out_dir)


def stream_churn_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each buyer's last purchase and churn label as orders arrive."""
    return CHURN_LABELS.catch_up(spark, data_dir, out_dir)


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update cohort retention; a late-arriving purchase can move a buyer to an earlier cohort."""
    return COHORT_RETENTION.catch_up(spark, data_dir, out_dir)
