"""Append a raw CSV batch to the warehouse tables with record-level validation.

Valid records are appended and invalid ones go to the ``quarantine`` table with their raw text and
rejection reason. Every write is tagged with the batch ID, and a batch is always validated against
the table snapshots from when it first arrived. Restarts and reruns are therefore idempotent: they
produce the same outcomes and append no duplicates.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from lapsewatch.functions.numbers import null_to_zero
from lapsewatch.ingest.load import LOADED, copy_from_base
from lapsewatch.ingest.records import CsvBatch, conform_to_schema, with_fields
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.integrity import (
    find_key_violations,
    find_existing_keys,
    find_orphan_keys,
)
from lapsewatch.operators.serial import with_surrogate_key
from lapsewatch.schemas import BASE_TABLES, KEYED_REVIEWS, QUARANTINE, REVIEWS, Table
from lapsewatch.session import background, run_concurrently
from lapsewatch.sources.scratch import materialize, short_lived_tables
from lapsewatch.sources.warehouse import Warehouse

ORPHAN, DUPLICATE_KEY = "orphan", "duplicate_key"


def append_batch(
    warehouse: Warehouse, batch: CsvBatch, batch_id: str | None = None
) -> DataFrame:
    """Append a batch, parent tables first, and return each record's table and ``outcome``.

    The outcome is the first match among ``malformed``, ``bad_value``, ``missing_value``,
    ``orphan``, ``duplicate_key`` and ``loaded``. Children of a rejected parent become orphans.
    """
    batch_id = batch_id or batch.content_id()
    with short_lived_tables() as retain:
        outcomes_df = _append_tables(warehouse, batch, batch_id)
        rejected_df = outcomes_df.filter(col("outcome") != LOADED)
        # After a reload the same batch is revalidated, and its rejected records count as new.
        validation_id = f"{batch_id}-{warehouse.generation(*BASE_TABLES)}"
        warehouse.append(
            QUARANTINE,
            rejected_df.withColumn("batch_id", lit(validation_id)),
            validation_id,
        )
        return retain(outcomes_df.drop("raw_text"))


def warehouse_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the nine tables to ``out_dir`` and append ``data_dir``'s ``csv_records`` to the copy."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    copy_from_base(warehouse)
    return append_batch(warehouse, CsvBatch.open(spark, data_dir))


def _append_tables(warehouse: Warehouse, batch: CsvBatch, batch_id: str) -> DataFrame:
    """Append each table's valid records and return all records with their outcome and raw text."""

    def append_table(table: Table, parent_futures: list[Future]) -> DataFrame:
        typed_df = conform_to_schema(with_fields(batch.records_of(table), table), table)
        typed_df = materialize(
            typed_df.select("record_id", "raw_text", *table.columns, "fault")
        )
        for future in parent_futures:
            future.result()
        validated_df = _validate_keys(warehouse, table, typed_df, batch_id)
        if not warehouse.has_written(table, batch_id):
            _append_valid_records(warehouse, table, validated_df, batch_id)
        return validated_df

    def get_outcomes(table: Table) -> DataFrame:
        validated_df = futures[table].result()
        _verify_row_count(warehouse, table, validated_df, batch_id)
        outcome = coalesce("fault", lit(LOADED)).alias("outcome")
        return validated_df.select(
            "record_id", lit(table.name).alias("table_name"), outcome, "raw_text"
        )

    futures: dict[Table, Future] = {}
    with background(warehouse.spark, at_once=len(BASE_TABLES)) as submit:
        for table in BASE_TABLES:
            futures[table] = submit(
                append_table, table, [futures[p] for p in table.parents.values()]
            )
        return union_all(run_concurrently(warehouse.spark, get_outcomes, BASE_TABLES))


def _validate_keys(
    warehouse: Warehouse, table: Table, typed_df: DataFrame, batch_id: str
) -> DataFrame:
    """Flag orphans and duplicate keys in ``fault`` and return the materialized records.

    The violating keys are materialized before they are joined back. Spark then knows their size
    and broadcasts them if they are few, as they usually are, so the wide records aren't shuffled.
    """
    marked_df = _mark_orphans(warehouse, table, typed_df, batch_id)
    if table.key:
        existing_df, _ = warehouse.read_around(table, batch_id)
        marked_df = _mark_duplicates(
            table, marked_df, find_existing_keys(typed_df, table.key, existing_df)
        )
    return (
        typed_df
        if marked_df is typed_df
        else materialize(marked_df.select(typed_df.columns))
    )


def _mark_orphans(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: str
) -> DataFrame:
    def find_unmatched_keys(column: str) -> DataFrame:
        _, parent_df = warehouse.read_around(table.parents[column], batch_id)
        return materialize(
            find_orphan_keys(df, [column], find_existing_keys(df, [column], parent_df))
        )

    marked_df = df
    for orphan_keys_df in run_concurrently(
        warehouse.spark, find_unmatched_keys, table.parents
    ):
        marked_df = marked_df.join(
            orphan_keys_df.withColumn("verdict", lit(ORPHAN)),
            orphan_keys_df.columns,
            "left",
        )
        marked_df = marked_df.withColumn("fault", coalesce("fault", "verdict")).drop(
            "verdict"
        )
    return marked_df


def _mark_duplicates(
    table: Table, df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    batch_keys_df = df.filter(isnull("fault")).select(*table.key, "record_id")
    if table.parents:
        # Avoid skew: grouping right after the foreign key join would keep a hot key in one task.
        batch_keys_df = materialize(batch_keys_df)
    first_record_id = F.min("record_id").alias("earliest")
    violations_df = find_key_violations(
        batch_keys_df, table.key, existing_keys_df, also=[first_record_id]
    )
    is_duplicate = col("is_stored") | (col("record_id") > col("earliest"))
    marked_df = df.join(materialize(violations_df), list(table.key), "left")
    return marked_df.withColumn(
        "fault", coalesce("fault", when(is_duplicate, DUPLICATE_KEY))
    )


def _append_valid_records(
    warehouse: Warehouse, table: Table, validated_df: DataFrame, batch_id: str
) -> None:
    if table is REVIEWS:
        # As with a database sequence, rejected records still consume surrogate key values.
        table = KEYED_REVIEWS
        max_key = warehouse.read(table).agg(null_to_zero(F.max("review_pk"))).scalar()
        numbered_df = with_surrogate_key(validated_df, "number")
        validated_df = numbered_df.withColumn("review_pk", max_key + col("number"))
    warehouse.append(table, validated_df.filter(isnull("fault")), batch_id)


def _verify_row_count(
    warehouse: Warehouse, table: Table, validated_df: DataFrame, batch_id: str
) -> None:
    """Raise unless the table's row count grew by exactly the number of valid records."""
    before_df, after_df = warehouse.read_around(table, batch_id)
    signed_dfs = (
        (after_df, 1),
        (before_df, -1),
        (validated_df.filter(isnull("fault")), -1),
    )
    signs_df = union_all(df.select(lit(sign).alias("sign")) for df, sign in signed_dfs)
    if row_count_diff := signs_df.agg(F.sum("sign")).first()[0]:
        raise RuntimeError(
            f"after batch {batch_id}, {table.name} is off by {row_count_diff:+d} rows"
        )
