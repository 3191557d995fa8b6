"""Parse raw CSV records into typed rows, flagging invalid records instead of dropping them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    get,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from lapsewatch.functions.csv_text import (
    is_well_formed_record,
    split_record,
    try_cast_text,
)
from lapsewatch.operators.frames import any_of, first_match
from lapsewatch.schemas import (
    BASE_TABLES,
    CSV_LINES,
    CSV_RECORDS,
    ITEMS,
    TABLES_BY_NAME,
    TEXT,
    Table,
)
from lapsewatch.sources.csv_lines import records_from_lines
from lapsewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"


class CsvBatch:
    """A batch of CSV records. Each table reads the first file, by name, that matches its suffix.

    Later matches, such as a stale second export, and all other files are ignored.
    """

    def __init__(self, records_df: DataFrame):
        file_name = col("file_name")
        first_file_exprs = (
            F.min(when(file_name.endswith(table.file_ending), file_name))
            for table in BASE_TABLES
        )
        matched_files = (
            records_df.select(file_name).distinct().agg(*first_file_exprs).first()
        )
        self.files = {
            table: file
            for table, file in zip(BASE_TABLES, matched_files)
            if file is not None
        }
        self.missing_endings = [
            t.file_ending for t in BASE_TABLES if t not in self.files
        ]
        for suffix in self.missing_endings:
            log.warning("the batch has no file whose name ends in %s", suffix)
        self.records = records_df.filter(
            ~col("is_header") & file_name.isin(list(self.files.values()))
        )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> CsvBatch:
        """Read the batch from the ``csv_records`` table in ``data_dir``."""
        return cls(Warehouse(spark, data_dir).read(CSV_RECORDS))

    def content_id(self) -> str:
        """Return a content hash of the records, used to detect a replayed batch."""
        digest = bit_xor(xxhash64("record_id", "file_name", "raw_text"))
        return self.records.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]

    def split(self) -> DataFrame:
        """Return all records with their ``table_name``, ``well_formed`` flag and ``fields``."""
        text = col("raw_text")
        matches_table = {
            table: col("file_name").endswith(table.file_ending) for table in BASE_TABLES
        }
        table_name = first_match((matches_table[t], t.name) for t in BASE_TABLES)
        well_formed = first_match(
            (matches_table[t], is_well_formed_record(text, len(t.columns)))
            for t in matches_table
        )
        return self.records.withColumn("well_formed", well_formed).select(
            "record_id",
            table_name.alias("table_name"),
            "well_formed",
            when(col("well_formed"), split_record(text)).alias("fields"),
        )

    def records_of(self, table: Table) -> DataFrame:
        """Return the raw records for ``table``."""
        return self.records.filter(col("file_name") == self.files.get(table))


def with_fields(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse ``raw_text`` into a ``fields`` column, null if the record is malformed for ``table``."""
    text = col("raw_text")
    fields = when(is_well_formed_record(text, len(table.columns)), split_record(text))
    return records_df.withColumn("fields", fields)


def field_text(table: Table, column: str) -> Column:
    """Return a column's string value from ``fields``."""
    return get("fields", table.columns.index(column))


def field_value(table: Table, column: str, full_range: bool = False) -> Column:
    """Cast a column's value from ``fields`` to its declared type; return null if the cast fails."""
    return try_cast_text(
        field_text(table, column), table.schema[column].dataType, full_range
    )


def conform_to_schema(
    records_df: DataFrame, table: Table, full_range: bool = False
) -> DataFrame:
    """Add the table's typed columns and validation results to records with ``fields``.

    ``n_unfit`` counts the values that failed to cast and became null. ``fault`` is the
    first of ``malformed``, ``bad_value`` and ``missing_value`` that applies, otherwise null.
    """
    typed_columns = {
        column: field_value(table, column, full_range) for column in table.columns
    }
    cast_failures = (
        (isnull(field.name) & field_text(table, field.name).isNotNull()).cast("int")
        for field in table.schema
        if field.dataType != TEXT
    )
    exceeds_max_length = any_of(
        length(column) > max_length for column, max_length in table.max_lengths.items()
    )
    rejection_reason = (
        when(isnull("fields"), MALFORMED)
        .when((col("n_unfit") > 0) | exceeds_max_length, BAD_VALUE)
        .when(any_of(isnull(column) for column in table.mandatory), MISSING_VALUE)
    )
    typed_df = records_df.withColumns(typed_columns).withColumn(
        "n_unfit", sum(cast_failures, lit(0))
    )
    return typed_df.withColumn("fault", rejection_reason)


def csv_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the stored raw CSV lines into complete records for use as a batch."""
    return records_from_lines(Warehouse(spark, data_dir).read(CSV_LINES))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the batch's records into fields, flag malformed records and log missing files."""
    return CsvBatch.open(spark, data_dir).split()


def conform_types(
    spark: SparkSession, data_dir: str, table_name: str = ITEMS.name
) -> DataFrame:
    """Cast a table's well-formed records to its schema and count each record's cast failures."""
    table = TABLES_BY_NAME[table_name]
    text = col("raw_text")
    records_df = (
        CsvBatch.open(spark, data_dir)
        .records_of(table)
        .filter(is_well_formed_record(text, len(table.columns)))
        .withColumn("fields", split_record(text))
    )
    return conform_to_schema(records_df, table).select(
        "record_id", *table.columns, "n_unfit"
    )
