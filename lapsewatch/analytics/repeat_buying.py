"""Reports on repeat purchase frequency and the time between purchases.

A guest-checkout account can hold a large share of all purchases. To handle this skew, no report
processes a customer's full history in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    product,
    row_number,
    when,
)

from lapsewatch.analytics.shop import CHURN_DAYS, Shop
from lapsewatch.functions.numbers import percentage, rounded_ratio
from lapsewatch.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    whole_days_between,
)
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.slices import nulls_last
from lapsewatch.operators.windows import (
    max_aggregate,
    sliced_window,
    total,
    with_row_number,
)
from lapsewatch.schemas import PERSON_ID_COL, PURCHASED_AT_COL
from lapsewatch.sources.scratch import materialize


def delivered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its customer and per-customer sequence number."""
    purchases = Shop.open(spark, data_dir).purchases
    return with_row_number(
        purchases.select("order_id", PERSON_ID_COL, "customer_state", PURCHASED_AT_COL),
        "order_seq",
        order_by=[nulls_last(PURCHASED_AT_COL), "order_id"],
        partition_by=[PERSON_ID_COL],
    )


def order_sequence(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` purchases with the highest per-customer sequence numbers.

    These must be among the last ``k`` purchases of the ``k`` most frequent customers, so only
    those rows are numbered, counting down from each customer's order count.
    """
    shop = Shop.open(spark, data_dir).with_stored_purchases()
    top_customers = (
        _count_orders_per_customer(shop)
        .orderBy(desc("order_count"), PERSON_ID_COL)
        .limit(k)
    )
    # The filter below lets each task keep only k rows per customer before the window shuffle.
    latest_first = Window.partitionBy(PERSON_ID_COL).orderBy(
        desc_nulls_first(PURCHASED_AT_COL), desc("order_id")
    )
    order_seq = (col("order_count") - col("from_end") + 1).alias("order_seq")
    return (
        shop.purchases.join(broadcast(top_customers), PERSON_ID_COL)
        .withColumn("from_end", row_number().over(latest_first))
        .filter(col("from_end") <= k)
        .select(PERSON_ID_COL, "order_id", PURCHASED_AT_COL, order_seq)
        .orderBy(desc("order_seq"), PERSON_ID_COL)
        .limit(k)
    )


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of customers with more than one purchase."""
    customer_count = count("*")
    repeat_count = count_if(col("order_count") > 1)
    return _count_orders_per_customer(Shop.open(spark, data_dir)).agg(
        customer_count.alias("total_customers"),
        repeat_count.alias("repeating_customers"),
        percentage(repeat_count, customer_count).alias("repeat_pct"),
    )


def frequency_segments(spark: SparkSession, data_dir: str, tiles: int = 5) -> DataFrame:
    """Return order-count statistics for equal-sized customer segments, least frequent first.

    Customers with the same order count are interchangeable, so segments are derived from the
    order-count histogram without ranking individual customers.
    """
    # n purchases yield at most sqrt(2n) distinct counts, few enough for one window partition.
    histogram = (
        _count_orders_per_customer(Shop.open(spark, data_dir))
        .groupBy("order_count")
        .count()
        .withColumn("last_rank", F.sum("count").over(Window.orderBy("order_count")))
        .withColumn("buyers", F.sum("count").over(Window.partitionBy()))
        .withColumn("frequency_segment", explode(lit(list(range(1, tiles + 1)))))
    )

    def get_last_rank(segment: Column) -> Column:
        base_size = expr(f"buyers div {tiles}")
        remainder = col("buyers") % tiles
        return segment * base_size + least(segment, remainder)

    segment = col("frequency_segment")
    overlap_start = greatest(
        col("last_rank") - col("count"), get_last_rank(segment - 1)
    )
    member_count = least("last_rank", get_last_rank(segment)) - overlap_start
    total_orders = F.sum(col("members") * col("order_count"))
    return (
        histogram.withColumn("members", member_count)
        .filter(col("members") > 0)
        .groupBy(segment)
        .agg(
            F.sum("members").alias("customers"),
            F.min("order_count").alias("min_orders"),
            F.max("order_count").alias("max_orders"),
            rounded_ratio(total_orders, F.sum("members"), 2).alias("avg_orders"),
        )
        .orderBy(segment)
    )


def order_gap_profile(
    spark: SparkSession, data_dir: str, last_gap_no: int = 5
) -> DataFrame:
    """Summarise the days between a customer's consecutive purchases, by gap number.

    This supports the choice of inactivity window: ``over_180`` counts the gaps after which a
    customer purchased again despite having been labelled as churned.
    """
    purchases = Shop.open(spark, data_dir).dated_purchases.select(
        PERSON_ID_COL, PURCHASED_AT_COL, "order_id"
    )
    preceding_aggs = {
        "n_earlier": total(lit(1)),
        "previous": max_aggregate(PURCHASED_AT_COL),
    }
    gap_days = seconds_between(col("previous"), col(PURCHASED_AT_COL)) / SECONDS_PER_DAY
    gaps = materialize(
        sliced_window(
            purchases,
            [PERSON_ID_COL],
            [PURCHASED_AT_COL, "order_id"],
            before=preceding_aggs,
        )
        .filter(col("n_earlier") > 0)
        .select(
            least("n_earlier", lit(last_gap_no)).cast("int").alias("gap_no"),
            (col("n_earlier") <= last_gap_no).alias("is_first_of_person"),
            gap_days.alias("days"),
        )
    )
    counts = gaps.groupBy("gap_no").agg(
        count("*").alias("n_gaps"),
        count_if("is_first_of_person").alias("customers"),
        count_if(col("days") > CHURN_DAYS).alias(f"over_{CHURN_DAYS}"),
    )
    quantiles = exact_quantiles(
        gaps, ["gap_no"], "days", {"median_days": 0.5, "p90_days": 0.9}
    )
    return counts.join(quantiles, "gap_no")


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Kaplan-Meier survival curve for time to second purchase.

    One-time customers are right-censored at the snapshot, so recent customers don't bias the
    curve the way they deflate the churn rate.
    """
    shop = Shop.open(spark, data_dir)
    # The filter below lets each task keep only two rows per customer before the window shuffle.
    position = row_number().over(
        Window.partitionBy(PERSON_ID_COL).orderBy(PURCHASED_AT_COL)
    )
    customers = (
        shop.dated_purchases.withColumn("position", position)
        .filter(col("position") <= 2)
        .groupBy(PERSON_ID_COL)
        .agg(
            F.min(PURCHASED_AT_COL).alias("first"),
            when(count("*") == 2, F.max(PURCHASED_AT_COL)).alias("second"),
        )
    )
    duration = whole_days_between(col("first"), coalesce("second", shop.snapshot))
    daily_counts = (
        customers.withColumn("duration_days", duration)
        .groupBy("duration_days")
        .agg(
            count("second").alias("returned"),
            count_if(isnull("second")).alias("censored"),
        )
    )

    # At most one row per observed day remains, few enough for one window partition.
    longest_first = Window.orderBy(desc("duration_days"))
    at_risk = (
        F.sum(col("returned") + col("censored")).over(longest_first).alias("at_risk")
    )
    conditional_survival = 1 - col("returned") / col("at_risk")
    return daily_counts.select(
        "duration_days", at_risk, "returned", "censored"
    ).withColumn(
        "survival", product(conditional_survival).over(Window.orderBy("duration_days"))
    )


def _count_orders_per_customer(shop: Shop) -> DataFrame:
    return shop.purchases.groupBy(PERSON_ID_COL).agg(count("*").alias("order_count"))
