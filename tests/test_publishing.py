"""Test that a separate Spark session can query published catalog tables by name."""

import pytest
from pyspark.sql.functions import col

from lapsewatch.analytics.cohorts import cohort_matrix_wide
from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.ingest.updates_sql import with_merged_orders_sql
from lapsewatch.plans.feature_table_sql import REFRESHED_FEATURES_SQL
from lapsewatch.plans.publishing import (
    catalog_publish,
    publish_catalog,
    refresh_catalogs,
)
from lapsewatch.schemas import BASE_TABLES, SELLERS
from lapsewatch.sources.warehouse import DELETED_COL, Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.made_up import parse_datetime


def test_publish_refreshes_features_keeps_scores_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    scored_at = parse_datetime("2024-05-06")
    first_run_rows, rerun_rows = (
        catalog_publish(
            spark, awkward_dir, "shop", str(tmp_path), scored_at=scored_at
        ).collect()
        for _ in range(2)
    )
    assert_same_rows(rerun_rows, first_run_rows)
    pre_merge_rows = fetch_sql_rows(awkward_dir, FEATURE_VIEW_SQL)
    post_merge_rows = fetch_sql_rows(awkward_dir, REFRESHED_FEATURES_SQL)
    assert {row[0] for row in rerun_rows if row.scored_at == scored_at} == {
        row[0] for row in pre_merge_rows
    }
    assert {row[:2] for row in rerun_rows if row.order_count} == {
        row[:2] for row in post_merge_rows
    }

    reader_session = spark.newSession()
    assert_matches_sql(
        reader_session.table("shop.feature_view"), awkward_dir, REFRESHED_FEATURES_SQL
    )
    for table in BASE_TABLES:
        query = f"SELECT {', '.join(table.columns)} FROM {table.name}"
        published_df = reader_session.table(f"shop.{table.name}").drop("review_pk")
        assert_matches_sql(published_df, awkward_dir, with_merged_orders_sql(query))
    cohort_matrix_df = reader_session.table("shop.cohort_matrix_wide")
    assert_same_rows(
        collect_rows(cohort_matrix_df),
        collect_rows(cohort_matrix_wide(spark, awkward_dir)),
    )


def test_republishing_overwrites_existing_tables(spark, tiny_dir, empty_dir):
    assert len(catalog_publish(spark, tiny_dir, "replaced").collect()) == 5
    assert catalog_publish(spark, empty_dir, "replaced").collect() == []
    for name in ("shop_orders", "predictions", "cohort_matrix_wide"):
        assert spark.newSession().table(f"replaced.{name}").collect() == []


def test_refreshed_catalog_reflects_appends_upserts_and_deletes(
    spark, tiny_dir, tmp_path
):
    def make_sellers_df(*rows):
        return spark.createDataFrame(
            [(*row, None, None) for row in rows], SELLERS.schema
        )

    warehouse = Warehouse.over(spark, tiny_dir, str(tmp_path / "it's here"))
    publish_catalog(warehouse, "refreshed")
    warehouse.append(SELLERS, make_sellers_df(("a", 1), ("b", 1), ("c", 1)))
    warehouse.upsert(SELLERS, make_sellers_df(("b", 2), ("c", 2), ("d", 2)))
    is_deleted = col("seller_id") == "c"
    warehouse.upsert(
        SELLERS, make_sellers_df(("b", 3), ("c", 3)).withColumn(DELETED_COL, is_deleted)
    )
    refresh_catalogs(warehouse)
    actual_df = (
        spark.newSession().table("refreshed.sellers").select(SELLERS.columns[:2])
    )
    assert sorted(collect_rows(actual_df)) == [("a", 1), ("b", 3), ("d", 2)]
    with pytest.raises(ValueError, match="database name"):
        publish_catalog(warehouse, "a; DROP DATABASE b")
