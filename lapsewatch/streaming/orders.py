"""Streaming jobs that maintain the order tables from CSV records and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.ingest.records import conform_to_schema, with_fields
from lapsewatch.ingest.updates import VERSION_COLUMNS
from lapsewatch.schemas import (
    CSV_RECORDS,
    LONG,
    ORDER_UPDATES,
    ORDERS,
    QUARANTINE,
    Table,
    schema,
)
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import StreamJob

INGESTED_ORDERS = Table("ingested_orders", ORDERS.with_columns(record_id=LONG).schema)
CURRENT_ORDERS = Table(
    "current_orders",
    StructType([*ORDER_UPDATES.schema, *schema(n_versions=LONG)]),
    key=ORDERS.key,
)

# Number of salt buckets per update in the first deduplication pass.
NUM_SALT_BUCKETS = 64


def _parse_order_records(records: DataFrame) -> DataFrame:
    order_records = records.filter(
        ~col("is_header") & col("file_name").endswith(ORDERS.file_ending)
    )
    parsed = conform_to_schema(with_fields(order_records, ORDERS), ORDERS)
    return parsed.select(*INGESTED_ORDERS.columns, "raw_text", "fault")


def _write_or_quarantine_records(
    warehouse: Warehouse, parsed: DataFrame, tag: str
) -> None:
    is_invalid = isnotnull("fault")
    parsed = materialize(
        parsed.withColumn("raw_text", when(is_invalid, col("raw_text")))
    )
    warehouse.append(INGESTED_ORDERS, parsed.filter(~is_invalid), tag)
    quarantine_columns = {
        "batch_id": lit(tag),
        "table_name": lit(ORDERS.name),
        "outcome": col("fault"),
    }
    warehouse.append(
        QUARANTINE, parsed.filter(is_invalid).withColumns(quarantine_columns), tag
    )


def _track_latest_versions(updates: DataFrame) -> DataFrame:
    """Track each order's latest version and version count in Spark's state store.

    Streaming deduplication has no map-side combine, so a heavily duplicated update would skew
    a single task. A first pass, salted by file path and row index, removes most duplicates.
    """
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    deduplicated = (
        updates.withColumn("spread", pmod(position_hash, NUM_SALT_BUCKETS))
        .dropDuplicates(["update_id", "spread"])
        .dropDuplicates(["update_id"])
    )
    latest_version = max_by(
        struct(*ORDER_UPDATES.columns), struct(*VERSION_COLUMNS)
    ).alias("newest")
    orders = deduplicated.groupBy("order_id").agg(
        latest_version, count("*").alias("n_versions")
    )
    return orders.select("newest.*", "n_versions")


def _upsert_current_orders(
    warehouse: Warehouse, changed_orders: DataFrame, tag: str
) -> None:
    # Intentionally untagged: a replayed batch must run again for the state store to commit, and
    # the upsert is idempotent.
    warehouse.upsert(CURRENT_ORDERS, changed_orders)


ORDER_INGEST = StreamJob(
    "order_ingest",
    CSV_RECORDS,
    outputs=(INGESTED_ORDERS,),
    prepare=_parse_order_records,
    apply=_write_or_quarantine_records,
    result=lambda warehouse: warehouse.read(INGESTED_ORDERS),
)

ORDER_STATE = StreamJob(
    "order_state",
    ORDER_UPDATES,
    outputs=(CURRENT_ORDERS,),
    prepare=_track_latest_versions,
    has_state=True,
    apply=_upsert_current_orders,
    result=lambda warehouse: warehouse.read(CURRENT_ORDERS),
)


def stream_order_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse order records from incoming CSV files and quarantine malformed records."""
    return ORDER_INGEST.catch_up(spark, data_dir, out_dir)


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each order's latest version from a change log with late and duplicate rows."""
    return ORDER_STATE.catch_up(spark, data_dir, out_dir)
