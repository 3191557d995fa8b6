"""DuckDB reference SQL for selecting, splitting and casting CSV records."""

from lapsewatch.schemas import (
    BASE_TABLES,
    DOUBLE,
    INT,
    ITEMS,
    MONEY,
    ORDERS,
    TEXT,
    TIMESTAMP,
    Table,
)

_FIELD = r"""("([^"]|"")*"|[^,"\r\n]*)"""

# Per type: the regex the input must match, and an additional condition on the cast value.
_TYPE_RULES = {
    INT: (r"-?\d+(\.0+)?", "true"),
    MONEY: (r"-?\d+(\.\d+)?", "true"),
    DOUBLE: (r"-?\d+(\.\d+)?([eE][+-]?\d+)?", "isfinite({value})"),
    TIMESTAMP: (
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
        "year({value}) >= 1",
    ),
}

_TABLE_VALUES = ", ".join(
    f"('{t.name}', '{t.file_ending}', {len(t.columns)})" for t in BASE_TABLES
)


def _split_sql(file_filter: str) -> str:
    return f"""
    SELECT record_id, table_name,
           regexp_full_match(raw_text, '{_FIELD}(,{_FIELD})*') AND len(raw) = width AS well_formed,
           CASE WHEN well_formed THEN [
               CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN v END
               FOR v IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw]
           ] END AS fields
    FROM (
        SELECT *, regexp_extract_all(',' || raw_text, ',{_FIELD}', 1) AS raw
        FROM csv_records
        JOIN (VALUES {_TABLE_VALUES}) known (table_name, ending, width) ON ends_with(file_name, ending)
        {file_filter}
    )
    WHERE NOT is_header
    """


def field_text_sql(table: Table, column: str) -> str:
    """Return SQL for a column's string value in ``fields``."""
    return f"fields[{table.columns.index(column) + 1}]"


def field_value_sql(table: Table, column: str) -> str:
    """Return SQL that casts a column's field to its declared type, giving null on failure."""
    text = field_text_sql(table, column)
    data_type = table.schema[column].dataType
    if data_type == TEXT:
        return text
    value = f"try_cast({text} AS {'TIMESTAMP' if data_type == TIMESTAMP else data_type.simpleString()})"
    pattern, condition = _TYPE_RULES[data_type]
    is_valid = (
        f"regexp_full_match({text}, '{pattern}') AND {condition.format(value=value)}"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def cast_failed_sql(table: Table, column: str) -> str:
    """Return a SQL predicate that is true when a column's field is non-null but fails to cast."""
    return f"({field_text_sql(table, column)} IS NOT NULL AND {field_value_sql(table, column)} IS NULL)"


def typed_records_sql(table: Table, source: str) -> str:
    """Return SQL that selects a table's well-formed records from ``source`` and casts them."""
    typed_columns = ", ".join(
        f"{field_value_sql(table, column)} AS {column}" for column in table.columns
    )
    n_cast_failures = " + ".join(
        f"{cast_failed_sql(table, column)}::INT" for column in table.columns
    )
    return f"""
    SELECT record_id, {typed_columns}, {n_cast_failures} AS n_unfit
    FROM {source} WHERE table_name = '{table.name}' AND well_formed
    """


CSV_INGEST_SQL = _split_sql(
    "QUALIFY file_name = min(file_name) OVER (PARTITION BY table_name)"
)

CONFORM_TYPES_SQL = typed_records_sql(ITEMS, f"({CSV_INGEST_SQL})")

READABLE_ORDERS_SQL = f"""
SELECT * EXCLUDE (n_unfit) FROM ({typed_records_sql(ORDERS, f"({_split_sql('')})")})
WHERE n_unfit = 0 AND order_id IS NOT NULL
"""
