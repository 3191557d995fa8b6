"""Approximate metrics from mergeable sketches, for when an exact result isn't worth a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from lapsewatch.analytics.rfm import METRIC_COLUMNS, rfm_base
from lapsewatch.analytics.shop import Shop
from lapsewatch.functions.times import month_start
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.sketches import frequent_values
from lapsewatch.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
)
from lapsewatch.sources.warehouse import Warehouse

# A theta sketch keeps the 2^14 smallest hashes: 128 KiB, with a standard error of 0.8%.
THETA_LOG_ENTRIES = 14
# The rank error of an approximate percentile is at most the number of values divided by this.
PERCENTILE_ACCURACY = 2_500
QUINTILE_CUTS = (20, 40, 60, 80)
# Midway between the 1% share that must be detected and the 0.5% that must not be reported.
HOT_KEY_THRESHOLD = 0.0075
JOIN_KEYS = (
    (CUSTOMERS, PERSON_ID_COL),
    (ITEMS, "seller_id"),
    (ITEMS, "product_id"),
    (GEOLOCATION, "geolocation_zip_code_prefix"),
)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts.

    A theta sketch depends only on the set of buyers, so unlike with HLL, the estimate is not
    affected by row order or repeat purchases.
    """
    # Sketches ignore empty strings, so hash the ids to count them all.
    sketch = theta_sketch_agg(xxhash64(PERSON_ID_COL), THETA_LOG_ENTRIES)
    monthly_sketches = (
        Shop.open(spark, data_dir)
        .dated_purchases.groupBy(
            month_start(col(PURCHASED_AT_COL)).alias("order_month")
        )
        .agg(count("*").alias("purchases"), sketch.alias("buyers"))
    )
    # There is only one row per calendar month, so an unpartitioned window is safe.
    cumulative_sketch = theta_union_agg("buyers", THETA_LOG_ENTRIES).over(
        Window.orderBy("order_month")
    )
    return monthly_sketches.select(
        "order_month",
        "purchases",
        theta_sketch_estimate("buyers").alias("active_customers"),
        theta_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def approx_rfm_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile boundaries of the RFM metrics, to score new buyers without ranking."""
    probabilities = [pct / 100 for pct in QUINTILE_CUTS]

    def summarize_metric(metric: str) -> Column:
        cutpoints = percentile_approx(
            col(metric).cast("double"), probabilities, PERCENTILE_ACCURACY
        )
        return struct(
            lit(metric).alias("measure"),
            count(metric).alias("n_values"),
            map_from_arrays(lit(list(QUINTILE_CUTS)), cutpoints).alias("cuts"),
        )

    return (
        rfm_base(spark, data_dir)
        .agg(array(*map(summarize_metric, METRIC_COLUMNS)).alias("summaries"))
        .select(inline("summaries"))
        .select("*", explode("cuts").alias("pct", "cut_value"))
        .select("measure", "pct", "n_values", "cut_value")
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find hot join keys among customers, sellers, products and zip code prefixes."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        frequent_values(warehouse.read(table), column, min_share).select(
            lit(column).alias("column_name"),
            "n_values",
            col("frequent.item").alias("key_values"),
            col("frequent.count").alias("est_rows"),
        )
        for table, column in JOIN_KEYS
    )
