"""Read and write arbitrarily large CSV files with headers.

Spark's CSV reader only supports line breaks in quoted values by reading the whole file in a single
task. To keep reads parallel, files are scanned once as lines of text and the few multiline records
are then reassembled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from lapsewatch.functions.csv_text import split_record
from lapsewatch.operators.frames import create_empty_df, union_all
from lapsewatch.schemas import BASE_TABLES, CSV_RECORDS, Table
from lapsewatch.sources.csv_lines import records_from_chunks
from lapsewatch.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WrongHeader(ValueError):
    """Raised when a file's header doesn't match its table's columns."""


def list_files(spark: SparkSession, csv_dir: str) -> list[Location]:
    """List the non-hidden files and subdirectories of ``csv_dir``, sorted by name."""
    directory = Location(spark, csv_dir)
    return [
        directory / name
        for name in directory.names()
        if not name.startswith((".", "_"))
    ]


def find_table_files(spark: SparkSession, csv_dir: str) -> dict[Table, Location]:
    """Map each table to the first file or directory matching its suffix, if there is one."""
    table_files = {}
    for file in list_files(spark, csv_dir):
        for table in BASE_TABLES:
            if file.name.endswith(table.file_ending):
                table_files.setdefault(table, file)
    return table_files


def read_records(files: Sequence[Location]) -> DataFrame:
    """Read the files as unparsed records with the ``csv_records`` schema.

    ``record_id`` is the record's starting line number, counted across all files. Each file in a
    directory has its own header. A byte-order mark at the start of a file is stripped.
    """
    return records_from_chunks(
        union_all(
            file.spark.read.text(file.path, lineSep="\n").select(
                lit(file.name).alias("file_name"),
                col("_metadata.file_path").alias("path"),
                col("_metadata.file_block_start").alias("chunk"),
                monotonically_increasing_id().alias("position"),
                col("value").alias("text"),
            )
            for file in files
        )
    )


def read_folder_records(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read unparsed records from every file in a directory, regardless of name or header."""
    if not Location(spark, csv_dir).exists():
        raise FileNotFoundError(f"there is no folder {csv_dir}")
    files = list_files(spark, csv_dir)
    return read_records(files) if files else create_empty_df(spark, CSV_RECORDS.schema)


def resolve_header_layouts(
    records: DataFrame, files: Mapping[Table, Location]
) -> dict[Table, Table]:
    """Map each table to a copy with its columns reordered to match the CSV header.

    All files in a table's directory must have the same header.
    """
    header_fields = split_record(col("raw_text"))
    min_max_df = (
        records.filter("is_header")
        .groupBy("file_name")
        .agg(F.min(header_fields), F.max(header_fields))
    )
    headers = {file_name: min_max for file_name, *min_max in min_max_df.collect()}

    def resolve_layout(table: Table, file: Location) -> Table:
        header, other_header = headers.get(file.name, [table.columns] * 2)
        if header != other_header:
            raise WrongHeader(
                f"the files in {file.path} have different headers: {header}, {other_header}"
            )
        if sorted(map(str, header)) != sorted(table.columns):
            raise WrongHeader(f"{file.path} must have the columns {table.columns}")
        return replace(
            table, schema=StructType([table.schema[name] for name in header])
        )

    return {table: resolve_layout(table, file) for table, file in files.items()}


def read_batch_records(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read unparsed records from the table files in ``csv_dir`` and validate their headers."""
    files = find_table_files(spark, csv_dir)
    if not files:
        raise FileNotFoundError(f"{csv_dir} has no file for any table")
    records = read_records(list(files.values()))
    for table, layout in resolve_header_layouts(records, files).items():
        if layout.columns != table.columns:
            path = files[table].path
            raise WrongHeader(
                f"{path} must list its columns in the order {table.columns}"
            )
    return records


def write_csv(df: DataFrame, path: str) -> None:
    """Write round-trippable CSV files with headers to a new directory; nulls are empty fields."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, **_CSV_OPTIONS
    )
