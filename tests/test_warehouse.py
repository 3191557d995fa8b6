"""Test that warehouse writes are atomic, are idempotent per tag and never delete files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from lapsewatch.operators.frames import create_literal_df
from lapsewatch.schemas import INT, TEXT, Table, schema
from lapsewatch.session import run_concurrently
from lapsewatch.sources import scratch
from lapsewatch.sources import warehouse as warehouse_module
from lapsewatch.sources.files import Location
from lapsewatch.sources.warehouse import DELETED_COL, Warehouse
from tests.made_up import write_rows

STOCK = Table("stock", schema(sku=TEXT, n=INT), key=("sku",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def rows(spark):
    return lambda counts: create_literal_df(spark, counts.items(), STOCK.schema)


def read_warehouse_contents(warehouse):
    stock_rows = warehouse.read(STOCK).collect()
    assert len(stock_rows) == len(dict(stock_rows))
    return dict(stock_rows)


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(FileNotFoundError, match="stock"):
        warehouse.read(STOCK)


def test_replace_clears_existing_rows_and_tags(warehouse, rows):
    warehouse.append(STOCK, rows({"a": 1}), tag="monday")
    warehouse.replace(STOCK, rows({"b": 2}))
    assert read_warehouse_contents(warehouse) == {"b": 2}
    assert not warehouse.has_written(STOCK, "monday")
    assert [Path(path).name for path in warehouse.superseded()] == [
        "00000001-append-monday"
    ]


def test_tagged_append_is_idempotent(warehouse, rows):
    for tag, counts in [("one", {"a": 1}), ("two", {"b": 2}), ("one", {"a": 1})]:
        warehouse.append(STOCK, rows(counts), tag)
    assert read_warehouse_contents(warehouse) == {"a": 1, "b": 2}
    assert [dict(df.collect()) for df in warehouse.read_around(STOCK, "one")] == [
        {},
        {"a": 1},
    ]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace(STOCK, rows({"a": 1}))
    failing_df = rows({"b": 2}).withColumn(
        "n", raise_error("made-up failure").cast(INT)
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.append(STOCK, failing_df, tag="retry")
    assert read_warehouse_contents(warehouse) == {"a": 1}
    warehouse.append(STOCK, rows({"b": 2}), tag="retry")
    assert read_warehouse_contents(warehouse) == {"a": 1, "b": 2}


def test_upserts_insert_update_and_delete_across_compaction(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 2)
    expected = {"a": 1, "b": 1, None: 1}
    warehouse.replace(STOCK, rows(expected))
    for step, change in enumerate(
        [{"a": 2, "c": 2}, {None: 3, "b": 0}, {"c": 0}, {"b": 5}]
    ):
        warehouse.upsert(
            STOCK, rows(change).withColumn(DELETED_COL, col("n") == 0), f"step{step}"
        )
        expected = {sku: n for sku, n in (expected | change).items() if n}
        assert read_warehouse_contents(warehouse) == expected
    assert len(warehouse.superseded()) == 3
    assert warehouse.has_written(STOCK, "step0")


def test_key_lookup_filters_upserts_before_merge(warehouse, rows, capsys):
    warehouse.truncate(STOCK)
    for n in (1, 2):
        warehouse.upsert(STOCK, rows({"a": n, "b": n}))
    keys_df = scratch.materialize(rows({"a": 0}))
    lookup_df = warehouse.read(STOCK, keys=keys_df)
    lookup_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("partial_max_by") < plan.index("LeftSemi") and "LeftAnti" not in plan
    )
    assert dict(lookup_df.collect()) == {"a": 2}


def test_overlay_writes_do_not_modify_base(spark, rows, tmp_path):
    write_rows(tmp_path / "base" / "stock.parquet", STOCK, [("a", 1)])
    warehouse = Warehouse.over(spark, str(tmp_path / "base"))
    initial_fingerprint = warehouse.fingerprint(STOCK)
    warehouse.append(STOCK, rows({"b": 2}))
    assert read_warehouse_contents(warehouse) == {"a": 1, "b": 2}
    assert warehouse.fingerprint(STOCK) != initial_fingerprint
    assert [path.name for path in (tmp_path / "base").iterdir()] == ["stock.parquet"]


def test_overlay_upsert_takes_precedence_over_base_upserts(spark, warehouse, rows):
    for n in (1, 2):
        warehouse.upsert(STOCK, rows({"a": n, "b": n}))
    overlay = Warehouse.over(spark, warehouse.location.path)
    overlay.upsert(STOCK, rows({"a": 3}))
    assert (read_warehouse_contents(overlay), read_warehouse_contents(warehouse)) == (
        {"a": 3, "b": 2},
        {"a": 2, "b": 2},
    )


def test_append_rejects_path_traversal_in_tag(warehouse, rows):
    with pytest.raises(ValueError, match="tag"):
        warehouse.append(STOCK, rows({"a": 1}), tag="../elsewhere")


def test_materialize_writes_to_shared_scratch_dir(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or scratch.get_app_scratch_dir(spark).path
    )
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_only_short_lived_tables_are_deleted_on_context_exit(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_tables():
        (temp_df,) = run_concurrently(spark, scratch.materialize, [spark.range(3)])
        files = [Location(spark, file) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_app_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_reuses_temp_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    paths = {scratch.get_app_scratch_dir(session).path for _ in range(2)}
    assert paths == {f"{checkpoint_dirs[1]}/lapsewatch-app"}
