"""Point-in-time training data: features computed as of historical cutoffs.

A purchase is available once it has been both placed and delivered, and its review once that has
also been answered. Only the label looks past the cutoff. Order statuses are current values,
because status history is not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnotnull, struct, when

from lapsewatch.analytics.features import purchase_feature_columns, mean_review_score
from lapsewatch.analytics.shop import CHURN_DAYS, Shop, spend_per_order
from lapsewatch.functions import times
from lapsewatch.functions.constants import first_row_as_literal
from lapsewatch.functions.numbers import money_sum
from lapsewatch.operators.frames import explode_mappings
from lapsewatch.schemas import ITEMS, PERSON_ID_COL, PURCHASED_AT_COL, REVIEWS

CUTOFF_DAYS = (2 * CHURN_DAYS, CHURN_DAYS)


def build_point_in_time_features(
    shop: Shop, cutoffs: Sequence[Column], days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row per distinct cutoff and customer with an available purchase that has items.

    Features use the feature view's definitions on the rows available at the cutoff. ``is_churned``
    is 0 if the customer placed a purchase with items between the cutoff and ``days`` after it,
    inclusive. All cutoffs share a single scan of each table.
    """

    def aggregate_scores_before(cutoff: Column) -> Column:
        score = when(col("review_answer_timestamp") < cutoff, col("review_score"))
        return struct(F.sum(score).alias("total"), count(score).alias("count"))

    order_scores = shop.read(REVIEWS).groupBy("order_id")
    order_scores = order_scores.agg(
        array(*map(aggregate_scores_before, cutoffs)).alias("scores")
    )
    exploded_cutoffs = explode_mappings(
        {"cutoff": cutoff, "scores": col("scores")[i]}
        for i, cutoff in enumerate(cutoffs)
    )
    purchased_at = col(PURCHASED_AT_COL)
    delivered_at = col("order_delivered_customer_date")
    purchases_df = (
        shop.purchases.join(spend_per_order(shop.read(ITEMS)), "order_id", "left")
        .join(order_scores, "order_id", "left")
        .select(
            PERSON_ID_COL,
            purchased_at,
            delivered_at,
            "n_items",
            "spend",
            exploded_cutoffs,
        )
    )

    cutoff = col("cutoff")
    has_items = isnotnull("n_items")
    is_available = (purchased_at < cutoff) & (delivered_at < cutoff)
    is_eligible = is_available & has_items
    is_repurchase = has_items & purchased_at.between(
        cutoff, cutoff + times.days_interval(days)
    )
    totals_df = purchases_df.groupBy(cutoff, PERSON_ID_COL).agg(
        count_if(is_eligible).alias("order_count"),
        money_sum(when(is_eligible, col("spend"))).alias("total_spend"),
        F.min(when(is_eligible, purchased_at)).alias("first_order"),
        F.max(when(is_eligible, purchased_at)).alias("last_order"),
        F.sum(when(is_available, col("scores.total"))).alias("score_sum"),
        F.sum(when(is_available, col("scores.count"))).alias("n_scores"),
        (count_if(is_repurchase) == 0).cast("int").alias("is_churned"),
    )
    recency = times.whole_days_between(col("last_order"), cutoff).alias("recency")
    return totals_df.filter(col("order_count") > 0).select(
        cutoff,
        PERSON_ID_COL,
        *purchase_feature_columns(),
        recency,
        mean_review_score(),
        "is_churned",
    )


def cutoffs_before_snapshot(shop: Shop, cutoff_days: Sequence[int]) -> list[Column]:
    """Return the snapshot time minus each distinct day offset; null if there is no snapshot."""
    snapshot = first_row_as_literal(shop.latest_order)["snap_date"]
    return [
        snapshot - times.days_interval(offset) for offset in dict.fromkeys(cutoff_days)
    ]


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each customer's features as of past cutoffs, labelled from subsequent purchases."""
    shop = Shop.open(spark, data_dir)
    return build_point_in_time_features(
        shop, cutoffs_before_snapshot(shop, cutoff_days), days
    )
