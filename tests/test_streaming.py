"""Test that streams match batch results in any arrival order and recover from any failed write."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.analytics import cohorts_sql, features_sql, revenue_sql
from lapsewatch.analytics.features import compute_buyer_features
from lapsewatch.analytics.shop import Shop
from lapsewatch.ingest import records_sql, updates_sql
from lapsewatch.modeling.dataset import Dataset
from lapsewatch.modeling.models import PROBABILITY_COL, Forest
from lapsewatch.plans.scoring import score_customers
from lapsewatch.schemas import CUSTOMERS, ITEMS, ORDERS, PERSON_ID_COL, QUARANTINE
from lapsewatch.sources.scratch import get_app_scratch_dir
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming import orders, reports, reports_sql, risk
from lapsewatch.streaming.runner import STATE_STORE_CONF, NotStreamable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.made_up import (
    Tables,
    parse_datetime,
    make_edge_case_shop,
    make_tiny_shop,
    write_rows,
)
from tests.stops import InjectedFailure, stopping_before

EXPECTED_SQL_BY_JOB = {
    orders.ORDER_INGEST: records_sql.READABLE_ORDERS_SQL,
    orders.ORDER_STATE: updates_sql.ORDER_STATE_SQL,
    reports.MONTHLY_REVENUE: revenue_sql.REVENUE_PER_MONTH_SQL,
    reports.REVIEW_FEATURES: features_sql.REVIEW_FEATURES_SQL,
    reports.CHURN_LABELS: reports_sql.LABELS_WITH_COUNTS_SQL,
    reports.COHORT_RETENTION: cohorts_sql.DATED_RETENTION_SQL,
}


def land_and_process(job, warehouse, landing_dir, rows):
    """Write a new file to the landing directory and process all available input."""
    write_rows(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", job.source, rows
    )
    job.start(warehouse, str(landing_dir)).awaitTermination()


def run_with_failure_and_replay(job, warehouse, landing_dir):
    """Stream randomly ordered source rows as three files, failing and replaying the second batch."""
    rows = make_edge_case_shop().rows[job.source]
    random.Random(3).shuffle(rows)
    land_and_process(job, warehouse, landing_dir, rows[0::3])

    def fail_after_write(*args):
        job.apply(*args)
        raise InjectedFailure("before the commit")

    with pytest.raises(StreamingQueryException, match="before the commit"):
        land_and_process(
            replace(job, apply=fail_after_write), warehouse, landing_dir, rows[1::3]
        )
    land_and_process(job, warehouse, landing_dir, rows[2::3])
    return job.result(warehouse)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.name)
def test_replayed_batch_is_applied_exactly_once(spark, awkward_dir, tmp_path, job):
    result_df = run_with_failure_and_replay(
        job, Warehouse.over(spark, awkward_dir), tmp_path
    )
    assert_matches_sql(result_df, awkward_dir, EXPECTED_SQL_BY_JOB[job])


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.name)
def test_warehouse_table_is_streamed_exactly_once(spark, awkward_dir, tmp_path, job):
    warehouse_dir = str(tmp_path / "shop, new")
    rows = make_edge_case_shop().rows[job.source]
    warehouse = Warehouse(spark, warehouse_dir)
    source_warehouse = Warehouse(spark, awkward_dir)
    for table in job.joins:
        warehouse.replace(table, source_warehouse.read(table))

    for batch_id, write in enumerate((warehouse.replace, warehouse.append)):
        write_rows(tmp_path / f"{batch_id}.parquet", job.source, rows[batch_id::2])
        write(job.source, spark.read.parquet(str(tmp_path / f"{batch_id}.parquet")))
        resumed_df = job.catch_up(spark, warehouse_dir, warehouse_dir)
    assert_matches_sql(resumed_df, awkward_dir, EXPECTED_SQL_BY_JOB[job])
    assert len((warehouse.location / f"{job.name}_checkpoint").names()) == 1
    overlay_df = job.catch_up(spark, warehouse_dir, None)
    assert_matches_sql(overlay_df, awkward_dir, EXPECTED_SQL_BY_JOB[job])


def test_stream_reads_appends_to_plain_tables_and_resets_after_overwrite(
    spark, tmp_path
):
    dirs = make_tiny_shop().write(tmp_path / "plain"), str(tmp_path / "out")
    warehouse = Warehouse.over(spark, *dirs)
    staging = Warehouse(
        spark, Tables().order("o10", "G", "2020-12-01").write(tmp_path / "later")
    )

    def count_purchases():
        return sum(
            row.purchases for row in reports.stream_churn_labels(spark, *dirs).collect()
        )

    warehouse.append(ORDERS, staging.read(ORDERS))
    assert count_purchases() == 8
    warehouse.append(CUSTOMERS, staging.read(CUSTOMERS))
    assert count_purchases() == 9
    warehouse.replace(ORDERS, staging.read(ORDERS))
    assert count_purchases() == 1


def test_overwritten_parquet_directory_is_not_double_counted(spark, tiny_dir, tmp_path):
    source_warehouse = Warehouse(spark, tiny_dir)
    data_dir = str(tmp_path)
    source_warehouse.read(ORDERS).write.parquet(f"{data_dir}/{ORDERS.name}.parquet")
    for _ in range(2):
        source_warehouse.read(ITEMS).write.parquet(
            f"{data_dir}/{ITEMS.name}.parquet", mode="overwrite"
        )
        revenue_df = reports.stream_monthly_revenue(spark, data_dir, data_dir)
        assert_matches_sql(
            revenue_df, tiny_dir, EXPECTED_SQL_BY_JOB[reports.MONTHLY_REVENUE]
        )


def test_stream_raises_on_missing_source_or_pending_upserts(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        reports.stream_churn_labels(spark, str(tmp_path))
    warehouse = Warehouse.over(spark, tiny_dir, str(tmp_path))
    warehouse.upsert(ORDERS, warehouse.read(ORDERS).limit(1))
    with pytest.raises(NotStreamable, match="compact"):
        reports.stream_churn_labels(spark, tiny_dir, str(tmp_path))


def test_file_with_old_modification_time_is_processed(spark, tiny_dir, tmp_path):
    job = reports.MONTHLY_REVENUE
    warehouse = Warehouse.over(spark, tiny_dir)
    first_row, *remaining_rows = make_tiny_shop().rows[ITEMS]
    land_and_process(job, warehouse, tmp_path, remaining_rows)
    write_rows(tmp_path / "restored.parquet", ITEMS, [first_row])
    os.utime(tmp_path / "restored.parquet", (10**9, 10**9))
    job.start(warehouse, str(tmp_path)).awaitTermination()
    assert_matches_sql(job.result(warehouse), tiny_dir, EXPECTED_SQL_BY_JOB[job])


def test_unconfigured_session_uses_rocksdb_state_store(spark, awkward_dir, tmp_path):
    job = orders.ORDER_STATE
    default_session = spark.newSession()
    write_rows(
        tmp_path / "1.parquet", job.source, make_edge_case_shop().rows[job.source]
    )
    query = job.start(Warehouse.over(default_session, awkward_dir), str(tmp_path))
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbPutCount" in op.customMetrics for op in state_operators
    )
    assert not any(default_session.conf.get(name, None) for name in STATE_STORE_CONF)


def test_risk_stream_trains_and_saves_model_and_matches_batch_scores(
    spark, small_dir, tmp_path
):
    streamed_df = risk.stream_risk_scores(spark, small_dir, model_dir=str(tmp_path))
    scores_df = score_customers(spark, small_dir, model_dir=str(tmp_path)).drop(
        "scored_at"
    )
    features_df = compute_buyer_features(Shop.open(spark, small_dir))
    totals_df = features_df.select(PERSON_ID_COL, "order_count", "total_spend")
    assert streamed_df.count() > 100
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(totals_df.join(scores_df, PERSON_ID_COL)),
    )


def test_running_stream_processes_backlog_one_file_per_batch(
    spark, awkward_dir, tmp_path
):
    job = reports.MONTHLY_REVENUE
    warehouse = Warehouse.over(spark, awkward_dir)
    rows = make_edge_case_shop().rows[job.source]
    for file_index in range(3):
        write_rows(tmp_path / f"{file_index}.parquet", job.source, rows[file_index::3])
    scratch_before = set(get_app_scratch_dir(spark).names())

    query = job.start(
        warehouse, str(tmp_path), every="100 milliseconds", max_batch_bytes=1
    )
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
        assert_matches_sql(job.result(warehouse), awkward_dir, EXPECTED_SQL_BY_JOB[job])
    finally:
        query.stop()
    assert set(get_app_scratch_dir(spark).names()) - scratch_before == {
        warehouse.location.name
    }


def test_streamed_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    model = Forest.fit(Dataset.open(spark, awkward_dir))
    job = risk.risk_score_job(model)
    streamed_df = run_with_failure_and_replay(
        job, Warehouse.over(spark, awkward_dir), tmp_path
    )

    features_df = compute_buyer_features(Shop.open(spark, awkward_dir))
    scores_df = model.score(features_df).select(PERSON_ID_COL, PROBABILITY_COL)
    expected_df = features_df.select(PERSON_ID_COL, "order_count", "total_spend").join(
        scores_df, PERSON_ID_COL
    )
    assert_same_rows(collect_rows(streamed_df), collect_rows(expected_df))


def test_late_arriving_purchase_reassigns_cohort_despite_failure_between_writes(
    spark, tmp_path
):
    shop = Tables().order("o1", "A", "2020-03-05").order("o2", "A", "2020-01-20")
    job = reports.COHORT_RETENTION
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse.over(spark, shop.write(tmp_path / "tables"))
    march_order, january_order = shop.rows[ORDERS]

    land_and_process(job, warehouse, landing_dir, [march_order])
    assert collect_rows(job.result(warehouse)) == [
        (parse_datetime("2020-03-01"), 0, 1, 1, 100.0)
    ]

    with stopping_before("upsert", reports.BUYER_MONTHS), pytest.raises(
        StreamingQueryException
    ):
        land_and_process(job, warehouse, landing_dir, [january_order])
    job.start(warehouse, str(landing_dir)).awaitTermination()
    assert sorted(collect_rows(job.result(warehouse))) == [
        (parse_datetime("2020-01-01"), 0, 1, 1, 100.0),
        (parse_datetime("2020-01-01"), 2, 1, 1, 100.0),
    ]


def test_other_customers_canceled_order_can_mark_buyer_as_churned(spark, tmp_path):
    shop = (
        Tables()
        .order("o1", "A", "2020-01-01")
        .order("o2", "B", "2021-01-01", status="canceled")
    )
    job = reports.CHURN_LABELS
    warehouse = Warehouse.over(spark, shop.write(tmp_path / "tables"))
    for order, label in zip(shop.rows[ORDERS], (0, 1)):
        land_and_process(job, warehouse, tmp_path / "landing", [order])
        assert collect_rows(job.result(warehouse)) == [
            ("A", 1, parse_datetime("2020-01-01"), label)
        ]


def test_every_order_record_is_ingested_or_quarantined(spark, awkward_dir, tmp_path):
    valid_rows = orders.stream_order_ingest(spark, awkward_dir, str(tmp_path)).collect()
    rejected_rows = Warehouse(spark, str(tmp_path)).read(QUARANTINE).collect()
    source_sql = (
        "csv_records WHERE NOT is_header AND ends_with(file_name, 'orders_dataset.csv')"
    )
    raw_text_by_id = dict(
        fetch_sql_rows(awkward_dir, f"SELECT record_id, raw_text FROM {source_sql}")
    )

    assert sorted(row.record_id for row in valid_rows + rejected_rows) == sorted(
        raw_text_by_id
    )
    assert all(row.raw_text == raw_text_by_id[row.record_id] for row in rejected_rows)
    assert {row.outcome for row in rejected_rows} == {
        "malformed",
        "bad_value",
        "missing_value",
    }
