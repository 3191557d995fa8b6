"""Data quality reports to review before appending a CSV batch.

Each report parses the batch once for all nine tables.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from lapsewatch.ingest.records import CsvBatch, field_text, field_value
from lapsewatch.operators.frames import first_match, create_literal_df, union_all
from lapsewatch.operators.integrity import (
    find_key_violations,
    find_existing_keys,
    find_orphan_keys,
)
from lapsewatch.schemas import BASE_TABLES, INT, TEXT, Table, schema
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse

KEYED_TABLES = tuple(table for table in BASE_TABLES if table.key)
PARENT_TABLES = tuple(
    dict.fromkeys(p for table in BASE_TABLES for p in table.parents.values())
)


def column_rules(table: Table) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule name, violation condition on ``fields``) for each column rule."""
    for column in table.mandatory:
        yield column, "not_null", field_text(table, column).isNull()
    for column, max_length in table.max_lengths.items():
        yield column, "length", length(field_text(table, column)) > max_length
    for column in table.columns:
        if table.schema[column].dataType != TEXT:
            cast_failed = (
                field_text(table, column).isNotNull()
                & field_value(table, column).isNull()
            )
            yield column, "type", cast_failed


def column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each not-null, length and type rule."""
    rules_by_table = {table: list(column_rules(table)) for table in BASE_TABLES}
    violation_flags = first_match(
        (_belongs_to_table(table), array(*(is_violated for _, _, is_violated in rules)))
        for table, rules in rules_by_table.items()
    )
    violation_counts_df = (
        _read_well_formed_records(spark, data_dir)
        .select("table_name", posexplode(violation_flags).alias("rule_no", "is_broken"))
        .filter("is_broken")
        .groupBy("table_name", "rule_no")
        .agg(count("*").alias("n_bad"))
    )
    rules_df = create_literal_df(
        spark,
        [
            (t.name, i, *rule[:2])
            for t, rules in rules_by_table.items()
            for i, rule in enumerate(rules)
        ],
        schema(table_name=TEXT, rule_no=INT, column_name=TEXT, rule_name=TEXT),
    )
    return (
        rules_df.join(violation_counts_df, ["table_name", "rule_no"], "left")
        .drop("rule_no")
        .fillna(0)
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's primary keys that contain a null, are duplicated or already exist.

    ``key_id`` is the key's string component and ``key_no`` its numeric component, if it has one.
    """
    warehouse = Warehouse(spark, data_dir)
    key_columns = ("table_name", "key_id", "key_no")

    def build_key(table: Table, get_value) -> Column:
        key_number = get_value(table.key[1]) if len(table.key) > 1 else lit(0)
        return struct(
            get_value(table.key[0]).alias("key_id"), key_number.alias("key_no")
        )

    def build_batch_key(table: Table) -> Column:
        return build_key(table, lambda column: field_value(table, column))

    batch_keys_df = materialize(
        _read_well_formed_records(spark, data_dir)
        .filter(col("table_name").isin([table.name for table in KEYED_TABLES]))
        .withColumn(
            "key",
            first_match(
                (_belongs_to_table(t), build_batch_key(t)) for t in KEYED_TABLES
            ),
        )
        .select("table_name", "key.*")
    )
    existing_keys_df = union_all(
        warehouse.read(table)
        .select(lit(table.name).alias("table_name"), build_key(table, col).alias("key"))
        .select("table_name", "key.*")
        for table in KEYED_TABLES
    )
    has_composite_key = col("table_name").isin(
        [t.name for t in KEYED_TABLES if len(t.key) > 1]
    )
    violations_df = find_key_violations(
        batch_keys_df,
        key_columns,
        find_existing_keys(batch_keys_df, key_columns, existing_keys_df),
    )
    return violations_df.withColumn("key_no", when(has_composite_key, col("key_no")))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's foreign keys that have no parent in the warehouse or the batch."""
    warehouse = Warehouse(spark, data_dir)
    # A foreign key column shares its parent key's name, so the name identifies the relationship.
    join_keys = ["column_name", "missing_key"]

    def extract_keys(table: Table) -> Column:
        referenced_columns = table.key if table in PARENT_TABLES else ()
        return array(
            *(
                struct(
                    lit(column).alias("column_name"),
                    field_text(table, column).alias("missing_key"),
                    lit(column in referenced_columns).alias("is_parent"),
                )
                for column in (*referenced_columns, *table.parents)
            )
        )

    related_tables = [
        table for table in BASE_TABLES if table.parents or table in PARENT_TABLES
    ]
    exploded_keys = inline(
        first_match(
            (_belongs_to_table(table), extract_keys(table)) for table in related_tables
        )
    )
    batch_keys_df = materialize(
        _read_well_formed_records(spark, data_dir).select(
            "record_id", "table_name", exploded_keys
        )
    )
    existing_key_dfs = (
        warehouse.read(table).select(lit(table.key[0]), table.key[0]).toDF(*join_keys)
        for table in PARENT_TABLES
    )
    parent_df = union_all(
        [batch_keys_df.filter("is_parent").select(join_keys), *existing_key_dfs]
    )
    child_df = batch_keys_df.filter("NOT is_parent")
    orphan_keys_df = materialize(
        find_orphan_keys(
            child_df, join_keys, find_existing_keys(child_df, join_keys, parent_df)
        )
    )
    return child_df.join(orphan_keys_df, join_keys, "left_semi").select(
        "record_id", "table_name", *join_keys
    )


def _read_well_formed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return CsvBatch.open(spark, data_dir).split().filter("well_formed")


def _belongs_to_table(table: Table) -> Column:
    return col("table_name") == table.name
