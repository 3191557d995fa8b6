"""DuckDB reference SQL for the outcome of each record in an appended batch."""

from lapsewatch.ingest.records_sql import CSV_INGEST_SQL, typed_records_sql
from lapsewatch.schemas import BASE_TABLES, Table


def _any_sql(conditions) -> str:
    return " OR ".join(conditions) or "false"


def _outcome_cte_sql(table: Table) -> str:
    exceeds_max_length = _any_sql(
        f"length({column}) > 2" for column in table.max_lengths
    )
    has_missing_value = _any_sql(f"{column} IS NULL" for column in table.mandatory)
    is_orphan = _any_sql(f"""{column} IS NOT NULL AND {column} NOT IN (
            SELECT {column} FROM {parent.name}
            UNION ALL SELECT {column} FROM new_{parent.name} WHERE outcome = 'loaded'
        )""" for column, parent in table.parents.items())
    is_duplicate = "false"
    if table.key:
        join_condition = " AND ".join(
            f"old.{column} = batch.{column}" for column in table.key
        )
        is_duplicate = f"""EXISTS (FROM {table.name} old WHERE {join_condition}) OR 1 < row_number()
            OVER (PARTITION BY fault, {", ".join(table.key)} ORDER BY record_id)"""
    return f"""
    new_{table.name} AS (
        SELECT *, coalesce(fault, if({is_duplicate}, 'duplicate_key', 'loaded')) AS outcome
        FROM (
            SELECT *, CASE WHEN n_unfit > 0 OR {exceeds_max_length} THEN 'bad_value'
                           WHEN {has_missing_value} THEN 'missing_value'
                           WHEN {is_orphan} THEN 'orphan' END AS fault
            FROM ({typed_records_sql(table, "records")})
        ) batch
    )"""


APPEND_OUTCOMES_SQL = f"""
WITH records AS MATERIALIZED ({CSV_INGEST_SQL}), {", ".join(map(_outcome_cte_sql, BASE_TABLES))}
SELECT record_id, table_name, coalesce(outcome, 'malformed') AS outcome
FROM records LEFT JOIN (
    {" UNION ALL ".join(f"SELECT record_id, outcome FROM new_{t.name}" for t in BASE_TABLES)}
) USING (record_id)
"""
