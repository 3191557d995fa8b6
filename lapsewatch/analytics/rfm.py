"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by

from lapsewatch.analytics.churn import compute_churn_rates
from lapsewatch.analytics.shop import Shop, is_churned
from lapsewatch.functions.numbers import money_sum, null_to_zero, percentage
from lapsewatch.functions.times import month_start, seconds_between, whole_days_between
from lapsewatch.operators.frames import first_match
from lapsewatch.operators.ranks import with_tiles
from lapsewatch.operators.slices import nulls_last, sort_key
from lapsewatch.schemas import PAYMENTS, PERSON_ID_COL, PURCHASED_AT_COL

QUINTILES = 5
METRIC_COLUMNS = ("recency_seconds", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")

# (segment name, recency score range, frequency score range); the first match takes precedence.
SEGMENTS = (
    ("champions", (4, 5), (4, 5)),
    ("recent", (4, 5), (1, 5)),
    ("at-risk", (1, 2), (3, 5)),
    ("lost", (1, 2), (1, 5)),
    ("regular", (1, 5), (1, 5)),
)


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute each customer's RFM metrics, recency in whole days and churn label."""
    last_order = col("last_order")
    snapshot = col("snapshot")
    return shop.spenders.withColumn("snapshot", shop.snapshot).select(
        PERSON_ID_COL,
        seconds_between(last_order, snapshot).alias("recency_seconds"),
        col("order_count").alias("frequency"),
        col("total_spend").alias("monetary"),
        whole_days_between(last_order, snapshot).alias("recency"),
        is_churned(last_order, snapshot).alias("is_churned"),
    )


def with_rfm_scores(customers: DataFrame, tiles: int = QUINTILES) -> DataFrame:
    """Add RFM scores (higher is better), breaking ties by customer ID to keep tile sizes even."""
    sort_exprs = (-col("recency_seconds"), col("frequency"), nulls_last("monetary"))
    sort_keys = {
        score: sort_key(expr, PERSON_ID_COL)
        for score, expr in zip(SCORE_COLUMNS, sort_exprs)
    }
    return with_tiles(customers, tiles, sort_keys)


def segment_name() -> Column:
    """Map recency and frequency quintile scores to a segment name, ignoring the monetary score."""
    return first_match(
        (col("r_score").between(*r_range) & col("f_score").between(*f_range), name)
        for name, r_range, f_range in SEGMENTS
    )


def compute_rfm_segments(shop: Shop) -> DataFrame:
    """Return the output of ``compute_rfm_metrics`` with quintile scores and segment added."""
    return with_rfm_scores(compute_rfm_metrics(shop)).withColumn(
        "segment", segment_name()
    )


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's seconds since last purchase, purchase count and total spend."""
    return compute_rfm_metrics(Shop.open(spark, data_dir)).select(
        PERSON_ID_COL, *METRIC_COLUMNS
    )


def rfm_scores(spark: SparkSession, data_dir: str, tiles: int = QUINTILES) -> DataFrame:
    """Return each customer's RFM scores on a scale from 1 to ``tiles``."""
    return with_rfm_scores(rfm_base(spark, data_dir), tiles)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quintile scores and segment, most recent and frequent first."""
    customers = rfm_scores(spark, data_dir).withColumn("segment", segment_name())
    # The scores alone give only 25 distinct sort keys, too few to distribute across a cluster.
    return customers.orderBy(desc("r_score"), desc("f_score"), PERSON_ID_COL)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count, churn rate and revenue share."""
    revenue = null_to_zero(money_sum("monetary")).alias("revenue")
    segments = compute_churn_rates(
        compute_rfm_segments(Shop.open(spark, data_dir)), "segment", also=[revenue]
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return segments.withColumn("all_revenue", total_revenue).select(
        "segment",
        "total_customers",
        "churned",
        "churn_rate",
        "revenue",
        percentage(col("revenue"), col("all_revenue")).alias("revenue_pct"),
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per customer for campaign tools.

    Includes spend, churn label, segment, cohort, latest state and most used payment type.
    """
    shop = Shop.open(spark, data_dir).with_stored_purchases("customer_state")
    customer_attributes = shop.purchases.groupBy(PERSON_ID_COL).agg(
        month_start(F.min(PURCHASED_AT_COL)).alias("cohort_date"),
        max_by("customer_state", sort_key(PURCHASED_AT_COL, "order_id")).alias(
            "customer_state"
        ),
    )
    payment_types = (
        shop.read(PAYMENTS).select("order_id", "payment_type").dropna().distinct()
    )
    most_used_type = min_by("payment_type", sort_key(-col("count"), "payment_type"))
    preferred_payment_types = (
        shop.purchases.join(payment_types, "order_id")
        .groupBy(PERSON_ID_COL, "payment_type")
        .count()
        .groupBy(PERSON_ID_COL)
        .agg(most_used_type.alias("payment_type"))
    )
    return (
        compute_rfm_segments(shop)
        .withColumnsRenamed({"frequency": "order_count", "monetary": "total_spend"})
        .select(
            PERSON_ID_COL,
            "order_count",
            "total_spend",
            "recency",
            "is_churned",
            "segment",
        )
        .join(customer_attributes, PERSON_ID_COL)
        .join(preferred_payment_types, PERSON_ID_COL, "left")
    )
