"""Publishing warehouse tables as persistent views in Spark's catalog, for SQL-only sessions.

Each table becomes a view over its Parquet directories, so publishing copies no data and readers
never see a partial write. ``feature_view`` is defined on those views and reflects their updates.
The views last as long as the catalog, so they outlive the application if there is a metastore.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.analytics.cohorts import write_wide_matrix
from lapsewatch.analytics.shop import CHURN_DAYS, PURCHASE_STATUS
from lapsewatch.ingest.load import copy_from_base
from lapsewatch.ingest.updates import merge_updates
from lapsewatch.plans.analyst import list_readable_tables
from lapsewatch.plans.feature_table import FEATURE_VIEW
from lapsewatch.plans.scoring import score_warehouse
from lapsewatch.plans.training import resolve_model_dir
from lapsewatch.schemas import ORDER_UPDATES, PREDICTIONS, Table
from lapsewatch.session import run_concurrently
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import short_lived_tables
from lapsewatch.sources.versions import TRUNCATE, UPSERT, Version
from lapsewatch.sources.warehouse import DELETED_COL, Warehouse

DATABASE = "lapsewatch"

FEATURE_VIEW_DEFINITION = f"""
WITH spend AS (
    SELECT order_id, true AS has_items, sum(price + freight_value) AS spend
    FROM {{database}}.order_items GROUP BY order_id
),
scores AS (
    SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS n_scores
    FROM {{database}}.order_reviews GROUP BY order_id
),
buyers AS (
    SELECT customer_unique_id,
           count(has_items) AS order_count,
           CAST(sum(spend) AS DECIMAL(21, 2)) AS total_spend,
           min(order_purchase_timestamp) FILTER (WHERE has_items) AS first_order,
           max(order_purchase_timestamp) FILTER (WHERE has_items) AS last_order,
           try_divide(sum(score_sum), sum(n_scores)) AS avg_review_score
    FROM {{database}}.shop_orders
    JOIN {{database}}.customers USING (customer_id)
    LEFT JOIN spend USING (order_id)
    LEFT JOIN scores USING (order_id)
    WHERE order_status = '{PURCHASE_STATUS}'
    GROUP BY customer_unique_id
),
timed AS (
    SELECT *,
           (SELECT max(order_purchase_timestamp) FROM {{database}}.shop_orders) - last_order AS idle
    FROM buyers WHERE order_count > 0
)
SELECT customer_unique_id, order_count, total_spend,
       CAST(total_spend AS DOUBLE) / order_count AS avg_spend,
       CAST(extract(DAY FROM last_order - first_order) AS BIGINT) AS tenure,
       CAST(extract(DAY FROM idle) AS BIGINT) AS recency,
       avg_review_score,
       if(idle > INTERVAL {CHURN_DAYS} DAYS, 1, 0) AS is_churned
FROM timed
"""

FEATURES_AND_SCORES = """
SELECT customer_unique_id, order_count, total_spend, recency, avg_review_score, is_churned,
       churn_risk_score, scored_at
FROM {database}.feature_view FULL JOIN {database}.predictions USING (customer_unique_id)
"""


def publish_catalog(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Name the tables, ``feature_view``, ``predictions`` and ``cohort_matrix_wide`` in a database.

    Earlier views of these names are replaced. Without scores, ``predictions`` is empty. The matrix
    is computed now and stays until the next publishing. The warehouse remembers the database.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    spark = warehouse.spark
    database_dir = _get_catalogs_dir(warehouse) / database
    if not database_dir.exists():
        (database_dir / "_REGISTERED").create()
    escaped_uri = database_dir.uri().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{escaped_uri}'")
    if not warehouse.exists(PREDICTIONS):
        warehouse.truncate(PREDICTIONS)
    _create_table_views(
        warehouse,
        database,
        [*list_readable_tables(warehouse), write_wide_matrix(warehouse)],
    )
    _create_or_replace_view(
        spark, database, FEATURE_VIEW, FEATURE_VIEW_DEFINITION.format(database=database)
    )


def refresh_catalogs(warehouse: Warehouse) -> None:
    """Point the published views at the latest table versions, without copying data."""
    for database in _get_catalogs_dir(warehouse).names():
        if warehouse.spark.catalog.databaseExists(database):
            _create_table_views(warehouse, database, list_readable_tables(warehouse))


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    out_dir: str | None = None,
    model_dir: str | None = None,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Publish a scored copy of the tables, merge the order updates, and query the catalog.

    The query runs in a new session and returns each buyer's current features and pre-merge score.
    """
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    with short_lived_tables():
        copy_from_base(warehouse, afresh=True)
        score_warehouse(
            warehouse, resolve_model_dir(spark, data_dir, model_dir), scored_at
        )
        publish_catalog(warehouse, database)
        merge_updates(warehouse, warehouse.read(ORDER_UPDATES))
        refresh_catalogs(warehouse)
    return spark.newSession().sql(FEATURES_AND_SCORES.format(database=database))


def _get_catalogs_dir(warehouse: Warehouse) -> Location:
    return warehouse.location / "catalogs"


def _create_table_views(
    warehouse: Warehouse, database: str, tables: Sequence[Table]
) -> None:
    def create_view(table: Table) -> None:
        _create_or_replace_view(
            warehouse.spark,
            database,
            table.name,
            _build_read_sql(table, warehouse.versions(table)),
        )

    run_concurrently(warehouse.spark, create_view, tables)


def _create_or_replace_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def _build_read_sql(table: Table, versions: list[Version]) -> str:
    """Build the SQL equivalent of ``Warehouse.read`` for these versions."""
    columns = ", ".join(table.columns)

    def build_scan_sql(selected_versions: list[Version], projection: str) -> str:
        paths = (
            version.location.uri().replace("`", "``") for version in selected_versions
        )
        return " UNION ALL ".join(
            f"SELECT {projection} FROM parquet.`{path}`" for path in paths
        )

    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in table.schema
    )
    base_sql = build_scan_sql(
        [v for v in versions if v.kind not in (TRUNCATE, UPSERT)], columns
    )
    base_sql = base_sql or f"SELECT {', '.join(null_exprs)} WHERE false"
    upserts_sql = build_scan_sql(
        [v for v in versions if v.kind == UPSERT], f"{columns}, {DELETED_COL}, _version"
    )
    if not upserts_sql:
        return base_sql
    join_condition = " AND ".join(
        f"settled.{name} <=> changes.{name}" for name in table.key
    )
    return f"""
    SELECT * FROM ({base_sql}) settled LEFT ANTI JOIN ({upserts_sql}) changes ON {join_condition}
    UNION ALL
    SELECT newest.* FROM (
        SELECT max_by(struct({columns}), _version) AS newest FROM ({upserts_sql})
        GROUP BY {", ".join(table.key)} HAVING NOT max_by({DELETED_COL}, _version)
    )
    """
