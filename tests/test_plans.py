"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from lapsewatch.analytics import churn, cohorts, repeat_buying, revenue, rfm
from lapsewatch.analytics.features import (
    compute_buyer_features,
    compute_buyer_totals_for_subset,
)
from lapsewatch.analytics.shop import Shop
from lapsewatch.ingest import append
from lapsewatch.ingest.records import CsvBatch
from lapsewatch.modeling import dataset
from lapsewatch.schemas import CSV_RECORDS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS
from lapsewatch.sources import layouts
from lapsewatch.sources.layouts_sql import REVIEWED_ORDERS_SQL
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.made_up import parse_datetime, make_tiny_shop

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(revenue.cumulative_revenue(spark, small_dir), "formatted")
    assert "EqualTo(order_status,delivered)" in plan
    assert (
        "struct<order_id:string,price:decimal(10,2),freight_value:decimal(10,2)>"
        in plan
    )


def test_features_shuffle_each_table_once(spark, small_dir, settings, plan_of):
    with settings(NO_BROADCAST):
        plan = plan_of(compute_buyer_features(Shop.open(spark, small_dir)))
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert (
        shuffle_keys == ["customer_id"] * 2 + ["customer_unique_id"] + ["order_id"] * 3
    )


@pytest.mark.parametrize("job", [rfm.rfm_scores, dataset.training_set])
def test_tiles_splits_and_surrogate_keys_avoid_shuffle(spark, small_dir, plan_of, job):
    assert not re.search(r"\bExchange|Window", plan_of(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job", [repeat_buying.delivered_purchases, cohorts.cohort_order_offsets]
)
def test_order_history_windows_are_partitioned_by_slice(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert re.search(r"hashpartitioning\(customer_unique_id#\d+, _slice", plan)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job", [repeat_buying.order_sequence, repeat_buying.repurchase_survival]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        churn.churn_overall,
        churn.churn_by_category,
        churn.churn_by_seller,
        churn.churn_window_sensitivity,
        churn.churn_trend,
        churn.churn_label_changes,
        cohorts.cohort_revenue,
        revenue.category_revenue_change,
    ],
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, small_dir, settings, plan_of, job
):
    with settings(NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian|Python|Pandas", plan_of(job(spark, small_dir))
        )


def test_subset_totals_semi_join_items_before_aggregation(spark, small_dir, plan_of):
    shop = Shop.open(spark, small_dir)
    plan = plan_of(
        compute_buyer_totals_for_subset(
            shop.purchases.where("customer_state IS NULL"), shop
        )
    )
    assert re.search(r"partial_sum\(\(price.*\n.*BroadcastHashJoin.*LeftSemi", plan)


def test_small_batch_checks_existing_keys_with_broadcast_semi_join(
    spark, tmp_path, settings, plan_of, monkeypatch
):
    shop = make_tiny_shop().add(ORDERS, *((f"stored-{n}",) for n in range(100_000)))
    shop.csv_file("x_orders_dataset.csv", "new,c-o1,,,,,,")
    shop.csv_file("x_order_payments_dataset.csv", "new,1,,,")
    warehouse = Warehouse(spark, shop.write(tmp_path))
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(append, "materialize", capture_and_materialize)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(conf):
        append.append_batch(warehouse, CsvBatch(warehouse.read(CSV_RECORDS)))
        plan_lines = [line for df in captured_dfs for line in plan_of(df).splitlines()]
    plan_lines = [
        line for line in plan_lines if not re.search(r"- (Filter|Project) ", line)
    ]
    scan_parents = [
        plan_lines[i - 1]
        for i, line in enumerate(plan_lines)
        if "shop_orders.parquet" in line
    ]
    assert len(scan_parents) >= 2 and all(
        re.search("BroadcastHashJoin.*LeftSemi", node) for node in scan_parents
    )


@pytest.mark.parametrize(
    ("job", "table", "flood_row"),
    [
        (
            churn.churn_labels,
            ORDERS,
            lambda n: (f"x{n}", "c-o1", "delivered", parse_datetime("2020-01-01")),
        ),
        (churn.churn_by_payment_type, PAYMENTS, lambda n: ("o1", -n, "voucher")),
        (churn.churn_by_category, ITEMS, lambda n: (f"x{n}", 1, "best seller")),
        (revenue.category_revenue_change, ITEMS, lambda n: ("o1", -n, f"g{n}")),
    ],
    ids=["checkout id", "order with many payments", "product", "order with many items"],
)
def test_aqe_splits_skewed_join_partitions(
    spark, tmp_path, settings, plan_of, job, table, flood_row
):
    shop = make_tiny_shop().add(PRODUCTS, ("best seller", "toys"))
    warehouse = Warehouse(
        spark, shop.add(table, *map(flood_row, range(20_000))).write(tmp_path)
    )
    warehouse.replace(table, warehouse.read(table).repartition(8))
    with settings(NO_BROADCAST | LOW_SKEW_THRESHOLD_CONF):
        result_df = job(spark, str(tmp_path))
        assert result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_append_uses_skew_join_for_payments_with_hot_order_id(
    spark, tmp_path, settings, plan_of, monkeypatch
):
    payments = [
        *(f"o1,{-n},voucher,1,1.00" for n in range(20_000)),
        "unknown,1,voucher,1,1.00",
    ]
    shop = make_tiny_shop().csv_file("x_order_payments_dataset.csv", *payments)
    warehouse = Warehouse(spark, shop.write(tmp_path))
    captured_dfs = []
    warehouse.replace(CSV_RECORDS, warehouse.read(CSV_RECORDS).repartition(8))

    def capture_final_plan(df):
        if "payment_sequential" in df.columns:
            captured_dfs.append(df)
            df.collect()
        return materialize(df)

    monkeypatch.setattr(append, "materialize", capture_final_plan)
    with settings(NO_BROADCAST | LOW_SKEW_THRESHOLD_CONF):
        append.append_batch(warehouse, CsvBatch(warehouse.read(CSV_RECORDS)))
    final_plans = "".join(
        plan_of(df).partition("== Initial Plan")[0] for df in captured_dfs
    )
    order_id_joins = re.findall(r"Join(\S*) \[order_id#\d+\]", final_plans)
    assert order_id_joins and set(order_id_joins) == {"(skew=true)"}


@pytest.mark.parametrize("value", ["voucher", "Voucher", "", "çé/=x", "never used"])
def test_partitioned_table_keeps_all_rows_and_prunes_on_lookup(
    spark, awkward_dir, plan_of, value
):
    warehouse = Warehouse.over(spark, awkward_dir)
    payments = layouts.PartitionedTable(warehouse, PAYMENTS, "payment_type")
    payments.store()
    lookup_df = payments.lookup(value)
    plan = plan_of(lookup_df, "formatted")
    assert re.search(r"PartitionFilters: \[.*payment_type_folder#\d+ = ", plan)
    assert_matches_sql(
        lookup_df, awkward_dir, f"FROM order_payments WHERE payment_type = '{value}'"
    )
    assert_matches_sql(payments.read(), awkward_dir, "FROM order_payments")


def test_bucketed_tables_join_without_any_exchange(spark, small_dir, plan_of):
    plan = plan_of(layouts.bucketed_join(spark, small_dir))
    assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan


def test_bucketed_join_uses_broadcast_for_hot_key_without_shuffle(
    spark, tmp_path, plan_of
):
    data_dir = make_tiny_shop().add(REVIEWS, *[("r", "o1", 3)] * 5_000).write(tmp_path)
    joined_df = layouts.bucketed_join(spark, data_dir)
    assert "BroadcastHashJoin" in plan_of(joined_df) and not re.search(
        r"\bExchange", plan_of(joined_df)
    )
    assert_matches_sql(joined_df, data_dir, REVIEWED_ORDERS_SQL)
    assert spark.table("order_reviews_by_order_id").count() == 5_007
