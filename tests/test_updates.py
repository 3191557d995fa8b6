"""Test order upserts and the incremental refresh of stored features."""

import pytest
from pyspark.sql.functions import col

from lapsewatch.analytics.features import get_current_features, has_current_features
from lapsewatch.analytics.features import BUYER_TOTALS
from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.ingest.updates import read_merged_orders, order_upsert
from lapsewatch.ingest.updates_sql import ORDER_UPSERT_SQL
from lapsewatch.plans import feature_table
from lapsewatch.plans.feature_table_sql import REFRESHED_FEATURES_SQL
from lapsewatch.schemas import ORDER_UPDATES
from lapsewatch.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.made_up import parse_datetime, make_tiny_shop
from tests.stops import InjectedFailure, stopping_before


def test_update_batches_are_order_independent_and_idempotent(spark, awkward_dir):
    warehouse = Warehouse.over(spark, awkward_dir)
    feature_table.publish_features(warehouse)
    for batch_id, compact in ((1, True), (0, False), (1, False)):
        batch_df = warehouse.read(ORDER_UPDATES).filter(
            col("update_id") % 2 == batch_id
        )
        feature_table.apply_order_updates(warehouse, batch_df, compact)

    assert_matches_sql(read_merged_orders(warehouse), awkward_dir, ORDER_UPSERT_SQL)
    assert has_current_features(warehouse)
    features_df = get_current_features(warehouse)
    assert_matches_sql(features_df, awkward_dir, REFRESHED_FEATURES_SQL)


def test_order_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merged_df = order_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, ORDER_UPSERT_SQL)
    assert all(str(tmp_path) in file for file in merged_df.inputFiles())


def test_failure_before_refresh_does_not_serve_stale_features(
    spark, awkward_dir, tmp_path
):
    with stopping_before("upsert", BUYER_TOTALS), pytest.raises(InjectedFailure):
        feature_table.feature_refresh(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse.over(spark, awkward_dir, str(tmp_path))
    assert not has_current_features(warehouse)
    features_df = get_current_features(warehouse)
    assert_matches_sql(features_df, awkward_dir, REFRESHED_FEATURES_SQL)


def test_republishing_replaces_feature_view(spark, small_dir, tiny_dir, tmp_path):
    for data_dir in (small_dir, tiny_dir):
        feature_table.feature_view(spark, data_dir, str(tmp_path))
    assert_matches_sql(spark.table("feature_view"), tiny_dir, FEATURE_VIEW_SQL)


def test_refresh_upserts_only_affected_buyers(spark, tmp_path):
    now = parse_datetime("2021-01-01")
    shop = make_tiny_shop().add(
        ORDER_UPDATES,
        (1, now, "o1", "c-o2", "delivered", parse_datetime("2020-07-04 12:00")),
        (2, now, "o7", "c-o7", "delivered", parse_datetime("2020-12-31 12:00")),
        (3, now, "o5", "c-o5", "delivered", parse_datetime("2020-01-15"), now),
    )
    feature_table.feature_refresh(
        spark, shop.write(tmp_path / "tables"), str(tmp_path / "out")
    )

    order_counts = spark.sql(
        "SELECT customer_unique_id, order_count FROM feature_view"
    ).collect()
    assert dict(order_counts) == {"B": 2, "C": 2, "D": 1, "E": 1, "F": 2}
    (upsert_dir,) = (tmp_path / "out" / BUYER_TOTALS.name).glob("*upsert*")
    assert {row[0] for row in spark.read.parquet(str(upsert_dir)).collect()} == {
        "A",
        "B",
        "E",
    }
