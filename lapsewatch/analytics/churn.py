"""Churn labels, and churn rates by customer segment and over time.

When a report groups by a dimension that varies across a customer's orders, such as state or
payment type, each (customer, value) pair is labelled from its own purchases. A customer who moved
can be churned in the old state and active in the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from lapsewatch.analytics.features import compute_buyer_features
from lapsewatch.analytics.shop import (
    CHURN_DAYS,
    SALE_COLUMNS,
    Shop,
    is_churned,
    item_spend,
    resolve_purchases,
)
from lapsewatch.functions import times
from lapsewatch.functions.constants import first_row_as_literal
from lapsewatch.functions.numbers import money_sum, null_to_zero, percentage
from lapsewatch.ingest.updates import get_latest_versions
from lapsewatch.operators.frames import explode_mappings
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.ranks import with_tiles
from lapsewatch.operators.slices import nulls_last, sort_key
from lapsewatch.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    PAYMENTS,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    SELLERS,
)
from lapsewatch.sources.scratch import materialize

INACTIVITY_WINDOWS = (30, 60, 90, 180, 270, 365)
VERY_LATE_AFTER_DAYS = 7


def build_churn_labels(
    shop: Shop,
    purchases: DataFrame,
    group_cols: Sequence[str] = (),
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Return the first order, last order and churn label per customer and ``group_cols``."""
    order_ranges = purchases.groupBy(PERSON_ID_COL, *group_cols).agg(
        F.min(PURCHASED_AT_COL).alias("first_order"),
        F.max(PURCHASED_AT_COL).alias("last_order"),
    )
    return shop.labelled(order_ranges, days)


def compute_churn_rates(
    labels: DataFrame, *group_cols: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute each group's size, churned count and churn rate, plus the aggregates in ``also``."""
    return (
        labels.groupBy(*group_cols)
        .agg(
            count("*").alias("total_customers"),
            *also,
            count_if(col("is_churned") == 1).alias("churned"),
        )
        .transform(_with_churn_rate)
    )


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference time for measuring inactivity: the latest order of any status."""
    return Shop.open(spark, data_dir).latest_order


def churn_labels(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return each buyer's last purchase time and churn label."""
    shop = Shop.open(spark, data_dir)
    return build_churn_labels(shop, shop.purchases, days=days).drop("first_order")


def churn_overall(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate across all buyers."""
    return compute_churn_rates(churn_labels(spark, data_dir, days))


def churn_by_state(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate by state, highest first."""
    shop = Shop.open(spark, data_dir)
    return _rank_by_churn_rate(shop, shop.purchases, "customer_state", days)


def churn_by_payment_type(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate by payment type, highest first."""
    shop = Shop.open(spark, data_dir)
    purchase_payments = shop.purchases.join(shop.read(PAYMENTS), "order_id")
    return _rank_by_churn_rate(shop, purchase_payments, "payment_type", days)


def churn_by_category(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate by product category, highest first."""
    shop = Shop.open(spark, data_dir)
    items = shop.read(ITEMS).join(shop.product_categories, "product_id", "left")
    return _rank_by_churn_rate(
        shop, shop.purchases.join(items, "order_id"), "category", days
    )


def churn_by_first_month(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate by first purchase month, counting a customer separately per state.

    The latest months show no churn because the inactivity window hasn't elapsed for their buyers.
    """
    shop = Shop.open(spark, data_dir)
    labels = build_churn_labels(shop, shop.purchases, ["customer_state"], days)
    first_month = times.month_start(col("first_order")).alias("cohort_month")
    return compute_churn_rates(labels, first_month).orderBy(
        asc_nulls_last("cohort_month")
    )


def churn_by_spend_tier(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS, tiers: int = 4
) -> DataFrame:
    """Return the churn rate by equal-sized lifetime spend tier; tier 1 has the lowest spend."""
    shop = Shop.open(spark, data_dir)
    buyers = shop.labelled(shop.spenders, days).select(
        PERSON_ID_COL, "total_spend", "is_churned"
    )
    tiered = with_tiles(
        buyers,
        tiers,
        {"spend_tier": sort_key(nulls_last("total_spend"), PERSON_ID_COL)},
    )
    return compute_churn_rates(tiered, "spend_tier").orderBy("spend_tier")


def churn_by_seller(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return each seller's revenue, repeat buyers and churn, using only that seller's orders."""
    shop = Shop.open(spark, data_dir)
    seller_orders = (
        shop.read(ITEMS)
        .filter(isnotnull("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.sum(item_spend()).alias("spend"))
    )
    seller_buyer_totals = (
        shop.purchases.join(seller_orders, "order_id")
        .groupBy("seller_id", PERSON_ID_COL)
        .agg(
            count("*").alias("order_count"),
            money_sum("spend").alias("spend"),
            F.max(PURCHASED_AT_COL).alias("last_order"),
        )
    )
    extra_aggs = [money_sum("spend").alias("revenue"), _count_repeat_customers()]
    return (
        compute_churn_rates(
            shop.labelled(seller_buyer_totals, days), "seller_id", also=extra_aggs
        )
        .join(shop.read(SELLERS), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "revenue",
            "total_customers",
            "repeating_customers",
            "churned",
            "churn_rate",
        )
    )


def churn_by_review_score(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return churn and repeat buyers by the buyer's mean review score, rounded to whole stars."""
    features = compute_buyer_features(Shop.open(spark, data_dir), days)
    stars = F.round("avg_review_score").cast("int").alias("stars")
    return compute_churn_rates(features, stars, also=[_count_repeat_customers()])


def churn_by_delivery_delay(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return churn and repeat buyers by the delivery delay of the buyer's first purchase."""
    shop = Shop.open(spark, data_dir)
    days_late = datediff(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    buyers = shop.purchases.groupBy(PERSON_ID_COL).agg(
        min_by(days_late, sort_key(nulls_last(PURCHASED_AT_COL), "order_id")).alias(
            "days_late"
        ),
        count("*").alias("order_count"),
        F.max(PURCHASED_AT_COL).alias("last_order"),
    )
    delay_bucket = (
        when(isnull("days_late"), "unknown")
        .when(col("days_late") <= 0, "on_time")
        .when(col("days_late") <= VERY_LATE_AFTER_DAYS, "late")
        .otherwise("very_late")
        .alias("delivery")
    )
    return compute_churn_rates(
        shop.labelled(buyers, days), delay_bucket, also=[_count_repeat_customers()]
    )


def churn_by_zip(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the churn rate by zip code prefix, with a centroid for plotting on a map."""
    shop = Shop.open(spark, data_dir)
    zip_col = "customer_zip_code_prefix"
    centroids = compute_zip_centroids(shop.read(GEOLOCATION)).withColumnRenamed(
        "area", zip_col
    )
    rates = compute_churn_rates(
        build_churn_labels(shop, shop.purchases, [zip_col], days), zip_col
    )
    return rates.join(centroids, zip_col, "left")


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the median ``lat`` and ``lng`` per zip code prefix, which is robust to outliers."""
    zip_prefix = col("geolocation_zip_code_prefix")
    axes = {"lat": col("geolocation_lat"), "lng": col("geolocation_lng")}
    is_valid = (
        zip_prefix.isNotNull()
        & axes["lat"].between(-90, 90)
        & axes["lng"].between(-180, 180)
    )
    coordinates = geolocation.filter(is_valid).select(
        zip_prefix.alias("area"),
        explode_mappings(
            {"axis": lit(axis), "degrees": degrees} for axis, degrees in axes.items()
        ),
    )
    medians = exact_quantiles(coordinates, ["area", "axis"], "degrees", {"median": 0.5})
    return medians.groupBy("area").agg(
        *(F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes)
    )


def churn_window_sensitivity(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = INACTIVITY_WINDOWS
) -> DataFrame:
    """Return the overall churn rate for several inactivity windows, computed in a single pass."""
    shop = Shop.open(spark, data_dir)
    buyers = build_churn_labels(shop, shop.purchases).withColumn(
        "snapshot", shop.snapshot
    )
    counts_per_window = (
        struct(
            lit(days).alias("window_days"),
            count("*").alias("total_customers"),
            null_to_zero(
                F.sum(is_churned(buyers.last_order, buyers.snapshot, days))
            ).alias("churned"),
        )
        for days in windows
    )
    return _with_churn_rate(
        buyers.agg(array(*counts_per_window).alias("rows")).select(inline("rows"))
    )


def churn_trend(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the overall churn rate as of the start of each past month.

    Relabelling every buyer for each month would multiply the data by the number of months. Instead
    each buyer contributes a few acquisition, churn and reactivation events, and a running sum over
    the months gives the totals.
    """
    shop = Shop.open(spark, data_dir)
    deltas = _compute_monthly_churn_deltas(shop.dated_purchases, days)
    # There is only one row per calendar month, so an unpartitioned window is safe.
    month_window = Window.orderBy("month")
    running_totals = deltas.select(
        "month",
        (lead("month").over(month_window) - 1).alias("until"),
        F.sum("joined").over(month_window).alias("total_customers"),
        F.sum("lapsed").over(month_window).alias("churned"),
    ).withColumn("until", least("until", times.month_number(shop.snapshot)))
    months_to_fill = when(col("month") <= col("until"), sequence("month", "until"))
    return (
        running_totals.withColumn("month", explode(months_to_fill))
        .select(
            times.month_start_from_number(col("month")).alias("as_of"),
            "total_customers",
            "churned",
        )
        .transform(_with_churn_rate)
        .orderBy("as_of")
    )


def churn_label_changes(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return buyers who would churn, reactivate, appear or disappear after the order updates.

    Each order version is flagged as valid before the updates, after them, or both, so a single
    join with customers and a single aggregation produce both labels.
    """
    shop = Shop.open(spark, data_dir)
    phases = ("before", "after")
    updates = get_latest_versions(shop.read(ORDER_UPDATES)).select(
        *SALE_COLUMNS, "update_id"
    )
    updates = materialize(updates)
    changed_ids = updates.select("order_id", "update_id")
    existing_orders = shop.orders.select(*SALE_COLUMNS).join(
        changed_ids, "order_id", "left"
    )
    old_versions = existing_orders.withColumns(
        {"before": lit(True), "after": isnull("update_id")}
    )
    new_versions = updates.withColumns({"before": lit(False), "after": lit(True)})
    versions = materialize(
        old_versions.unionByName(new_versions).drop("order_id", "update_id")
    )

    def aggregate_last_order(phase: str) -> Column:
        return F.max(when(col(phase), col(PURCHASED_AT_COL))).alias(
            f"last_order_{phase}"
        )

    snapshots = first_row_as_literal(versions.agg(*map(aggregate_last_order, phases)))

    def derive_churn_state(phase: str) -> Column:
        label = is_churned(
            col(f"last_order_{phase}"), snapshots[f"last_order_{phase}"], days
        )
        churn_state = (
            when(~col(phase), "none").when(label == 1, "churned").otherwise("active")
        )
        return churn_state.alias(f"state_{phase}")

    return (
        resolve_purchases(versions, shop.read(CUSTOMERS))
        .groupBy(PERSON_ID_COL)
        .agg(
            *(bool_or(phase).alias(phase) for phase in phases),
            *map(aggregate_last_order, phases),
        )
        .select(
            PERSON_ID_COL,
            *map(derive_churn_state, phases),
            "last_order_before",
            "last_order_after",
        )
        .filter(col("state_before") != col("state_after"))
    )


def _compute_monthly_churn_deltas(purchases: DataFrame, days: int) -> DataFrame:
    """Compute new buyers (``joined``) and net churn change (``lapsed``) at each month start."""
    # Each customer has at most one row per calendar month, so window partitions stay small.
    customer_window = Window.partitionBy(PERSON_ID_COL).orderBy("month")
    active_months = (
        purchases.groupBy(
            PERSON_ID_COL, times.month_number(col(PURCHASED_AT_COL)).alias("month")
        )
        .agg(F.max(PURCHASED_AT_COL).alias("last_order"))
        .select(
            when(lag("month").over(customer_window).isNull(), col("month") + 1).alias(
                "joins"
            ),
            (
                times.month_number(col("last_order") + times.days_interval(days)) + 1
            ).alias("lapses"),
            (lead("month").over(customer_window) + 1).alias("returns"),
        )
    )
    has_churn_event = isnull("returns") | (col("lapses") < col("returns"))
    events = (
        (col("joins"), 1, 0),
        (when(has_churn_event, col("lapses")), 0, 1),
        (when(has_churn_event, col("returns")), 0, -1),
    )
    return (
        active_months.select(
            explode_mappings(
                {
                    "month": month,
                    "joined": lit(customer_delta),
                    "lapsed": lit(churn_delta),
                }
                for month, customer_delta, churn_delta in events
            )
        )
        .filter(isnotnull("month"))
        .groupBy("month")
        .agg(F.sum("joined").alias("joined"), F.sum("lapsed").alias("lapsed"))
    )


def _rank_by_churn_rate(
    shop: Shop, purchases: DataFrame, group_col: str, days: int
) -> DataFrame:
    rates = compute_churn_rates(
        build_churn_labels(shop, purchases, [group_col], days), group_col
    )
    return rates.orderBy(desc("churn_rate"), asc_nulls_last(group_col))


def _count_repeat_customers() -> Column:
    return count_if(col("order_count") > 1).alias("repeating_customers")


def _with_churn_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "churn_rate", percentage(col("churned"), col("total_customers"))
    )
