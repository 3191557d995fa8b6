"""Publishing the feature view and refreshing it incrementally as orders change.

The buyer totals and the snapshot are persisted, tagged with a fingerprint of their source
tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lapsewatch.analytics.features import (
    BUYER_TOTALS,
    FEATURE_SNAPSHOT,
    compute_buyer_totals,
    has_current_features,
    read_published_features,
    source_fingerprint,
    compute_buyer_totals_for_subset,
)
from lapsewatch.analytics.shop import (
    SALE_COLUMNS,
    Shop,
    filter_delivered,
    resolve_purchases,
)
from lapsewatch.ingest.updates import VERSIONED_ORDERS, merge_updates
from lapsewatch.schemas import CUSTOMERS, ORDER_UPDATES, PERSON_ID_COL
from lapsewatch.session import background
from lapsewatch.sources.scratch import materialize, short_lived_tables
from lapsewatch.sources.warehouse import DELETED_COL, Warehouse

FEATURE_VIEW = "feature_view"


def publish_features(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    """Persist the features and register ``feature_view``; reuse current ones unless ``rebuild``."""
    if rebuild or not has_current_features(warehouse):
        with _write_with_snapshot(warehouse) as tag:
            warehouse.replace(
                BUYER_TOTALS, compute_buyer_totals(Shop(warehouse.read)), tag
            )
    features = read_published_features(warehouse)
    features.createOrReplaceTempView(FEATURE_VIEW)
    return features


@short_lived_tables()
def apply_order_updates(
    warehouse: Warehouse, updates: DataFrame, compact: bool = False
) -> None:
    """Merge order updates and, if the published features were current, refresh affected buyers.

    If the job fails between the two steps, the stored features are detected as stale. With
    ``compact``, both tables are also compacted to avoid merge-on-read in later queries.
    """
    was_current = has_current_features(warehouse)
    changes = merge_updates(warehouse, updates)
    if compact:
        warehouse.compact(VERSIONED_ORDERS)
    if was_current:
        with _write_with_snapshot(warehouse) as tag:
            warehouse.upsert(
                BUYER_TOTALS,
                _recompute_changed_totals(Shop(warehouse.read), changes),
                tag,
            )
        if compact:
            warehouse.compact(BUYER_TOTALS)


def feature_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each buyer's purchase features, mean review score and churn label."""
    return publish_features(Warehouse.over(spark, data_dir, out_dir), rebuild=True)


def feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the features, then refresh them with the order updates in ``data_dir``."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    publish_features(warehouse)
    apply_order_updates(warehouse, warehouse.read(ORDER_UPDATES))
    return publish_features(warehouse)


@contextmanager
def _write_with_snapshot(warehouse: Warehouse) -> Iterator[str]:
    """Write the snapshot in the background, yielding the tag for the caller's totals write."""
    tag = source_fingerprint(warehouse)
    with background(warehouse.spark) as submit:
        snapshot_future = submit(
            warehouse.replace, FEATURE_SNAPSHOT, Shop(warehouse.read).latest_order, tag
        )
        yield tag
        snapshot_future.result()


def _recompute_changed_totals(shop: Shop, changes: DataFrame) -> DataFrame:
    """Recompute totals for buyers with a sale that was added, removed or had its timestamp changed.

    Each step's keys are materialized before they filter the next table, so Spark has size
    statistics for them and can scan the large tables without a shuffle.
    """
    old_and_new_sales = filter_delivered(
        changes.drop("replaced").unionByName(changes.select("replaced.*"))
    )
    changed_sales = (
        old_and_new_sales.groupBy(*SALE_COLUMNS).count().filter(col("count") == 1)
    )

    customers = shop.read(CUSTOMERS).select("customer_id", PERSON_ID_COL)
    affected_customers = customers.join(
        changed_sales.select("customer_id").distinct(), "customer_id"
    )
    person_ids = materialize(affected_customers.select(PERSON_ID_COL).distinct())
    linked_customers = materialize(
        customers.join(person_ids, PERSON_ID_COL, "left_semi")
    )
    totals = compute_buyer_totals_for_subset(
        resolve_purchases(shop.orders, linked_customers), shop
    )
    return person_ids.join(totals, PERSON_ID_COL, "left").withColumn(
        DELETED_COL, isnull("order_count")
    )
