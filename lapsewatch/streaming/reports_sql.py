"""DuckDB reference SQL for the streaming churn labels. The other streams match batch reports."""

from lapsewatch.analytics.shop_sql import PURCHASES, is_churned_sql

LABELS_WITH_COUNTS_SQL = f"""
SELECT customer_unique_id, count(*) AS purchases, max(bought_at) AS last_order,
       {is_churned_sql("max(bought_at)")} AS is_churned
FROM {PURCHASES} GROUP BY 1
"""
