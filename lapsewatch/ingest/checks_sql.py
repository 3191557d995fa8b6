"""DuckDB reference SQL for the batch data quality checks."""

from collections.abc import Iterable, Iterator

from lapsewatch.ingest.records_sql import (
    CSV_INGEST_SQL,
    field_text_sql,
    typed_records_sql,
    cast_failed_sql,
)
from lapsewatch.schemas import BASE_TABLES, TEXT, Table


def _union_over_batch_sql(queries: Iterable[str]) -> str:
    union_sql = " UNION ALL ".join(f"({query})" for query in queries)
    return f"WITH records AS MATERIALIZED ({CSV_INGEST_SQL}) {union_sql}"


def _rule_violation_conditions(table: Table) -> Iterator[tuple[str, str, str]]:
    for column in table.columns:
        if column in table.mandatory:
            yield column, "not_null", f"{field_text_sql(table, column)} IS NULL"
        if column.endswith("_state"):
            yield column, "length", f"length({field_text_sql(table, column)}) > 2"
        if table.schema[column].dataType != TEXT:
            yield column, "type", cast_failed_sql(table, column)


def _key_violations_sql(table: Table) -> str:
    join_condition = " AND ".join(
        f"old.{column} = batch.{column}" for column in table.key
    )
    return f"""
    SELECT '{table.name}' AS table_name, {table.key[0]} AS key_id,
           {table.key[1] if len(table.key) > 1 else "NULL"}::INT AS key_no, n_records,
           {" OR ".join(f"{column} IS NULL" for column in table.key)} AS has_null,
           EXISTS (FROM {table.name} old WHERE {join_condition}) AS is_stored
    FROM (
        SELECT {", ".join(table.key)}, count(*) AS n_records
        FROM ({typed_records_sql(table, "records")}) GROUP BY ALL
    ) batch
    """


COLUMN_RULE_CHECK_SQL = _union_over_batch_sql(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
           count(*) AS n_bad
    FROM records WHERE records.table_name = '{table.name}' AND well_formed AND {is_violated}
    """
    for table in BASE_TABLES
    for column, rule, is_violated in _rule_violation_conditions(table)
)

PRIMARY_KEY_CHECK_SQL = f"""
FROM ({_union_over_batch_sql(_key_violations_sql(table) for table in BASE_TABLES if table.key)})
WHERE n_records > 1 OR has_null OR is_stored
"""

FOREIGN_KEY_CHECK_SQL = _union_over_batch_sql(f"""
    SELECT record_id, '{table.name}' AS table_name, '{column}' AS column_name,
           {column} AS missing_key
    FROM ({typed_records_sql(table, "records")})
    ANTI JOIN {parent.name} USING ({column})
    ANTI JOIN ({typed_records_sql(parent, "records")}) USING ({column})
    WHERE {column} IS NOT NULL
    """ for table in BASE_TABLES for column, parent in table.parents.items())
