"""Ad hoc SQL queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.analytics.cohorts import WIDE_MATRIX, cohort_matrix_wide
from lapsewatch.analytics.features import get_current_features
from lapsewatch.plans.feature_table import FEATURE_VIEW
from lapsewatch.schemas import (
    BASE_TABLES,
    KEYED_REVIEWS,
    ORDERS,
    PREDICTIONS,
    QUARANTINE,
    REVIEWS,
    Table,
)
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.jobs import get_stream_results

CHURN_SUMMARY = """
SELECT is_churned,
       count(*) AS customers,
       CAST(sum(order_count) AS BIGINT) AS purchases,
       CAST(sum(total_spend) AS DECIMAL(21, 2)) AS total_spend,
       count(avg_review_score) AS reviewed
FROM feature_view
GROUP BY is_churned
"""


def list_readable_tables(warehouse: Warehouse) -> list[Table]:
    """List the nine base tables, using keyed reviews if available, and any existing outputs."""
    reviews = KEYED_REVIEWS if warehouse.is_managed(REVIEWS) else REVIEWS
    output_tables = filter(warehouse.exists, (PREDICTIONS, QUARANTINE))
    return [
        *(reviews if table is REVIEWS else table for table in BASE_TABLES),
        *output_tables,
    ]


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for the base tables, ``feature_view`` and any predictions and quarantine.

    ``orders`` is an alias for ``shop_orders``, and each streaming job's current result is
    registered as ``live_<job>``.
    """
    for table in list_readable_tables(warehouse):
        warehouse.read(table).createOrReplaceTempView(table.name)
    warehouse.read(ORDERS).createOrReplaceTempView("orders")
    get_current_features(warehouse).createOrReplaceTempView(FEATURE_VIEW)
    for job_name, result_df in get_stream_results(warehouse).items():
        result_df.createOrReplaceTempView(f"live_{job_name}")


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = CHURN_SUMMARY
) -> DataFrame:
    """Run a Spark SQL statement; the default compares churned with active buyers.

    ``cohort_matrix_wide`` is registered only if the statement references it, because determining
    its columns requires a scan of the purchases.
    """
    register_views(Warehouse(spark, data_dir))
    if WIDE_MATRIX in statement.lower():
        cohort_matrix_wide(spark, data_dir).createOrReplaceTempView(WIDE_MATRIX)
    return spark.sql(statement)
