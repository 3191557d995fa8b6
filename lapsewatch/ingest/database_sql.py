"""DuckDB reference SQL for the control totals of imported tables."""

from lapsewatch.schemas import BASE_TABLES, INT, MONEY, TEXT, TIMESTAMP, Table


def _control_totals_sql(table: Table) -> str:
    def format_columns(template: str, *data_types) -> list[str]:
        return [
            template.format(f.name) for f in table.schema if f.dataType in data_types
        ]

    null_count_sql = " + ".join(
        f"count(*) - count({column})" for column in table.columns
    )
    char_count_sql = " + ".join(format_columns("coalesce(sum(length({})), 0)", TEXT))
    numeric_sum_sql = " + ".join(
        ["0", *format_columns("coalesce(sum({}), 0)::DECIMAL(30, 2)", INT, MONEY)]
    )
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS n_rows, {null_count_sql} AS n_nulls,
           ({char_count_sql})::BIGINT AS n_chars, ({numeric_sum_sql})::DECIMAL(38, 2) AS number_sum,
           least({", ".join(["NULL::TIMESTAMP", *format_columns("min({})", TIMESTAMP)])}) AS earliest,
           greatest({", ".join(["NULL::TIMESTAMP", *format_columns("max({})", TIMESTAMP)])}) AS latest
    FROM {table.name}
    """


CONTROL_TOTALS_SQL = " UNION ALL ".join(map(_control_totals_sql, BASE_TABLES))
