"""Buyer features and churn labels, one row per buyer.

Features are derived from *buyer totals*: sums, counts and min/max timestamps. Totals can be merged
across sets of orders and don't depend on the snapshot, so they can be stored and updated
incrementally per customer, while recency and the label are computed at read time.

Published totals are tagged with a fingerprint of their source tables. Readers use them while the
fingerprint matches and otherwise recompute from the base tables, so results are never stale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from lapsewatch.analytics.shop import CHURN_DAYS, Shop, is_churned, spend_per_order
from lapsewatch.functions.constants import first_row_as_literal
from lapsewatch.functions.numbers import money_sum
from lapsewatch.functions.times import whole_days_between
from lapsewatch.schemas import (
    CUSTOMERS,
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
from lapsewatch.sources.warehouse import Warehouse

BUYER_TOTALS = Table(
    "buyer_totals",
    schema(
        customer_unique_id=TEXT,
        order_count=LONG,
        total_spend=MONEY_TOTAL,
        first_order=TIMESTAMP,
        last_order=TIMESTAMP,
        score_sum=LONG,
        n_scores=LONG,
    ),
    key=(PERSON_ID_COL,),
)
FEATURE_SNAPSHOT = Table("feature_snapshot", schema(snap_date=TIMESTAMP))
FEATURE_SOURCES = (ORDERS, CUSTOMERS, ITEMS, REVIEWS)


def compute_buyer_totals(shop: Shop) -> DataFrame:
    """Compute each customer's totals. A purchase without items contributes only its reviews.

    Items and reviews are pre-aggregated to one row per order, which avoids join fan-out and lets
    all three inputs share the same partitioning by order.
    """
    return _aggregate_buyer_totals(shop.purchases, *_aggregate_per_order(shop))


def compute_buyer_totals_for_subset(purchases: DataFrame, shop: Shop) -> DataFrame:
    """Compute the same totals as ``compute_buyer_totals`` for a subset of purchases.

    If the subset is small enough to broadcast, Spark pushes the semi joins below the aggregations
    and shuffles only the matching items and reviews.
    """
    purchases = materialize(
        purchases.select("order_id", PERSON_ID_COL, PURCHASED_AT_COL)
    )
    matching_aggregates = (
        df.join(purchases, "order_id", "left_semi") for df in _aggregate_per_order(shop)
    )
    return _aggregate_buyer_totals(purchases, *matching_aggregates)


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per customer."""
    return totals.groupBy(PERSON_ID_COL).agg(
        F.sum("order_count").alias("order_count"),
        money_sum("total_spend").alias("total_spend"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("n_scores").alias("n_scores"),
    )


def aggregate_reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Compute the review count, score sum and score count per order."""
    return reviews.groupBy("order_id").agg(
        count("*").alias("n_reviews"),
        F.sum("review_score").alias("score_sum"),
        count("review_score").alias("n_scores"),
    )


def add_up_scores(scores: DataFrame) -> DataFrame:
    """Merge partial review counts and score sums into one row per customer."""
    sums = (F.sum(name).alias(name) for name in ("n_reviews", "score_sum", "n_scores"))
    return scores.groupBy(PERSON_ID_COL).agg(*sums)


def mean_review_score() -> Column:
    """Return the mean review score from buyer totals, or null if there are no scores."""
    return try_divide("score_sum", "n_scores").alias("avg_review_score")


def purchase_feature_columns() -> list[Column]:
    """Return the snapshot-independent purchase features derived from buyer totals."""
    return [
        col("order_count"),
        col("total_spend"),
        (col("total_spend").cast("double") / col("order_count")).alias("avg_spend"),
        whole_days_between(col("first_order"), col("last_order")).alias("tenure"),
    ]


def features_from_totals(
    totals: DataFrame, snapshot: Column, days: int = CHURN_DAYS
) -> DataFrame:
    """Build the feature view for the customers in ``totals`` who have a purchase with items."""
    return _select_features(
        totals.filter(col("order_count") > 0), snapshot, days, mean_review_score()
    )


def compute_buyer_features(shop: Shop, days: int = CHURN_DAYS) -> DataFrame:
    """Compute the feature view from the base tables."""
    return features_from_totals(compute_buyer_totals(shop), shop.snapshot, days)


def source_fingerprint(warehouse: Warehouse) -> str:
    """Return a source table fingerprint that changes whenever the features may have changed."""
    return warehouse.fingerprint(*FEATURE_SOURCES)


def has_current_features(warehouse: Warehouse) -> bool:
    """Return whether the published totals are up to date with the base tables."""
    tags = {warehouse.last_tag(table) for table in (BUYER_TOTALS, FEATURE_SNAPSHOT)}
    return None not in tags and tags == {source_fingerprint(warehouse)}


def read_published_features(warehouse: Warehouse) -> DataFrame:
    """Read the feature view as it was last published."""
    snapshot = first_row_as_literal(warehouse.read(FEATURE_SNAPSHOT))["snap_date"]
    return features_from_totals(warehouse.read(BUYER_TOTALS), snapshot)


def get_current_features(warehouse: Warehouse, many_passes: bool = False) -> DataFrame:
    """Return the feature view, using the published totals if they are up to date.

    Otherwise recompute it from the base tables, materializing it if ``many_passes`` is set.
    """
    if has_current_features(warehouse):
        return read_published_features(warehouse)
    features = compute_buyer_features(Shop(warehouse.read))
    return materialize(features) if many_passes else features


def order_features(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the feature view without the review score, for jobs that don't need reviews."""
    shop = Shop.open(spark, data_dir)
    return _select_features(shop.spenders, shop.snapshot, days)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean review score across each buyer's purchases."""
    shop = Shop.open(spark, data_dir)
    scores = shop.purchases.join(
        aggregate_reviews_per_order(shop.read(REVIEWS)), "order_id"
    )
    return add_up_scores(scores).select(PERSON_ID_COL, "n_reviews", mean_review_score())


def _aggregate_per_order(shop: Shop) -> tuple[DataFrame, DataFrame]:
    return spend_per_order(shop.read(ITEMS)), aggregate_reviews_per_order(
        shop.read(REVIEWS)
    )


def _aggregate_buyer_totals(
    purchases: DataFrame, spend: DataFrame, scores: DataFrame
) -> DataFrame:
    has_items = isnotnull("n_items")
    eligible_order_time = when(has_items, col(PURCHASED_AT_COL))
    return add_up_totals(
        purchases.join(spend, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            PERSON_ID_COL,
            has_items.cast(LONG).alias("order_count"),
            col("spend").alias("total_spend"),
            eligible_order_time.alias("first_order"),
            eligible_order_time.alias("last_order"),
            "score_sum",
            "n_scores",
        )
    )


def _select_features(
    totals: DataFrame, snapshot: Column, days: int, *extra_cols: Column
) -> DataFrame:
    # The label uses exact timestamps: 180 days plus one second is churned, though recency is 180.
    last_order = col("last_order")
    snapshot_col = col("snapshot")
    return totals.withColumn("snapshot", snapshot).select(
        PERSON_ID_COL,
        *purchase_feature_columns(),
        whole_days_between(last_order, snapshot_col).alias("recency"),
        *extra_cols,
        is_churned(last_order, snapshot_col, days).alias("is_churned"),
    )
