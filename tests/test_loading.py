"""Tests for full loads and batch appends: loaded rows, rejected records and restarts."""

import logging

import pytest

from lapsewatch.ingest.append import append_batch, warehouse_append
from lapsewatch.ingest.append_sql import APPEND_OUTCOMES_SQL
from lapsewatch.ingest.records import CsvBatch, conform_types
from lapsewatch.ingest.records_sql import CSV_INGEST_SQL, typed_records_sql
from lapsewatch.schemas import (
    BASE_TABLES,
    GEOLOCATION,
    KEYED_REVIEWS,
    ORDERS,
    QUARANTINE,
)
from lapsewatch.sources.scratch import get_app_scratch_dir
from lapsewatch.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.made_up import Tables, parse_datetime, make_tiny_shop
from tests.stops import InjectedFailure, stopping_before


def write_files(output_dir, records_by_table):
    output_dir.mkdir()
    for table in BASE_TABLES:
        lines = [",".join(table.columns), *records_by_table.get(table, [])]
        (output_dir / f"x_{table.file_ending}").write_text("\n".join(lines) + "\n")
    return str(output_dir)


def test_batch_reports_missing_files(spark, tmp_path, caplog):
    data_dir = Tables().csv_file("x_orders_dataset.csv").write(tmp_path)
    with caplog.at_level(logging.WARNING):
        batch = CsvBatch.open(spark, data_dir)
    assert batch.missing_endings == [
        t.file_ending for t in BASE_TABLES if t is not ORDERS
    ]
    assert all(suffix in caplog.text for suffix in batch.missing_endings)


@pytest.mark.parametrize("table", BASE_TABLES, ids=lambda table: table.name)
def test_conform_types_matches_reference_sql(spark, awkward_dir, table):
    typed_df = conform_types(spark, awkward_dir, table.name)
    assert_matches_sql(
        typed_df, awkward_dir, typed_records_sql(table, f"({CSV_INGEST_SQL})")
    )


def test_restarted_append_writes_each_record_exactly_once(spark, awkward_dir, tmp_path):
    with stopping_before("append", GEOLOCATION), pytest.raises(InjectedFailure):
        warehouse_append(spark, awkward_dir, str(tmp_path))
    outcomes_df = warehouse_append(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(outcomes_df, awkward_dir, APPEND_OUTCOMES_SQL)
    assert len({row.outcome for row in outcomes_df.collect()}) == 6

    warehouse = Warehouse(spark, str(tmp_path))
    loaded_ids = [
        row.record_id for row in outcomes_df.filter("outcome = 'loaded'").collect()
    ]
    for table in BASE_TABLES:
        new_rows_sql = f"""
        SELECT * EXCLUDE (record_id, n_unfit) FROM ({typed_records_sql(table, f"({CSV_INGEST_SQL})")})
        WHERE record_id IN {loaded_ids}
        """
        expected_sql = f"FROM {table.name} UNION ALL {new_rows_sql}"
        assert_matches_sql(warehouse.read(table), awkward_dir, expected_sql)

    rejected_sql = f"""
    SELECT record_id, table_name, outcome, raw_text
    FROM ({APPEND_OUTCOMES_SQL}) JOIN csv_records USING (record_id) WHERE outcome <> 'loaded'
    """
    assert_matches_sql(
        warehouse.read(QUARANTINE).drop("batch_id"), awkward_dir, rejected_sql
    )
    review_keys = [row.review_pk for row in warehouse.read(KEYED_REVIEWS).collect()]
    assert None not in review_keys and len(set(review_keys)) == len(review_keys)


def test_append_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    data_dir = Tables().csv_file("x_sellers_dataset.csv", "s,1,town,SP").write(tmp_path)
    original_append = Warehouse.append

    def append_with_duplicates(warehouse, table, df, tag):
        original_append(warehouse, table, df.union(df), tag)

    monkeypatch.setattr(Warehouse, "append", append_with_duplicates)
    with pytest.raises(RuntimeError, match=r"sellers is off by \+1 rows"):
        warehouse_append(spark, data_dir)
