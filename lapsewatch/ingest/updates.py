"""Merge the order change log into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from lapsewatch.ingest.load import copy_from_base
from lapsewatch.operators.frames import get_latest_per_key
from lapsewatch.schemas import LONG, ORDER_UPDATES, ORDERS, TIMESTAMP
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse

# Order versions are ranked by timestamp, with ties going to the higher update ID.
VERSION_COLUMNS = ("updated_at", "update_id")

# A merged row stores its version, so a late-arriving older update can't overwrite it, along with
# the originally loaded row. All three columns are null for rows that were never updated.
VERSIONED_ORDERS = ORDERS.with_columns(
    update_id=LONG, updated_at=TIMESTAMP, as_loaded=ORDERS.schema
)


def get_latest_versions(updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each order, regardless of arrival order or duplicates."""
    return get_latest_per_key(updates_df, ORDERS.key, VERSION_COLUMNS)


def merge_updates(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert a batch of the change log into the orders table.

    The merge is idempotent and accepts out-of-order batches. Only changed orders are written,
    and the stored orders aren't shuffled as long as the batch is small enough to broadcast.
    Returns the changed orders, each with its previous row, if any, in ``replaced``.
    """
    stored_df = warehouse.read(
        VERSIONED_ORDERS, keys=updates_df.select("order_id").distinct()
    ).select(
        "order_id",
        when(isnotnull("update_id"), struct(*VERSION_COLUMNS)).alias("stored_version"),
        struct(*ORDERS.columns).alias("replaced"),
        "as_loaded",
    )
    is_first_change = isnull("stored_version")
    as_loaded = when(is_first_change, col("replaced")).otherwise(col("as_loaded"))
    changes_df = materialize(
        get_latest_versions(updates_df)
        .join(stored_df, "order_id", "left")
        .filter(is_first_change | (struct(*VERSION_COLUMNS) > col("stored_version")))
        .withColumn("as_loaded", as_loaded)
    )
    warehouse.upsert(VERSIONED_ORDERS, changes_df)
    return changes_df.select(*ORDERS.columns, "replaced")


def read_merged_orders(warehouse: Warehouse) -> DataFrame:
    """Read the current orders, with the net change since the initial load as ``merge_action``."""
    is_unchanged = isnull("update_id") | struct(*ORDERS.columns).eqNullSafe(
        col("as_loaded")
    )
    action = when(is_unchanged, "unchanged").when(isnull("as_loaded"), "inserted")
    return warehouse.read(VERSIONED_ORDERS).select(
        *ORDERS.columns, action.otherwise("updated").alias("merge_action")
    )


def order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the orders to ``out_dir``, merge the change log into the copy and return it."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    copy_from_base(warehouse, [ORDERS])
    merge_updates(warehouse, warehouse.read(ORDER_UPDATES))
    return read_merged_orders(warehouse)
