"""DuckDB reference queries for the profiling reports."""

from lapsewatch.analytics.shop_sql import SALES, SNAPSHOT, percent_sql
from lapsewatch.schemas import BASE_TABLES

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n_rows FROM {table.name}"
    for table in BASE_TABLES
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({column} IS NULL) AS n_nulls, count(DISTINCT {column}) AS n_distinct
    FROM {table.name}
    """ for table in BASE_TABLES for column in table.columns)

ORDER_SPAN_SQL = f"""
SELECT count(*) AS total_orders, min(order_purchase_timestamp) AS earliest_order,
       {SNAPSHOT} AS latest_order
FROM shop_orders
"""

NULL_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (order_approved_at IS NULL) AS null_approved_at,
       count(*) FILTER (order_delivered_carrier_date IS NULL) AS null_delivered_carrier,
       count(*) FILTER (order_delivered_customer_date IS NULL) AS null_delivered_customer,
       count(*) FILTER (order_purchase_timestamp IS NULL) AS null_purchase_ts
FROM shop_orders
"""

STATUS_COUNTS_SQL = (
    "SELECT order_status, count(*) AS total_orders FROM shop_orders GROUP BY 1"
)

ORDERS_PER_CUSTOMER_ID_SQL = (
    f"SELECT customer_id, count(*) AS n_orders FROM {SALES} GROUP BY 1"
)

FILTER_SELECTIVITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS filter_value,
           count(*) AS n_rows, {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS pct
    FROM {table} GROUP BY {column}
    """
    for table, column in (
        ("shop_orders", "order_status"),
        ("order_payments", "payment_type"),
    )
)

LOOKUP_COVERAGE_SQL = """
SELECT product_category_name, count(*) AS n_products
FROM products ANTI JOIN category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL GROUP BY 1
"""
