"""DuckDB reference queries for the cohort reports."""

from lapsewatch.analytics.shop_sql import (
    ITEM_AMOUNTS,
    PURCHASES,
    month_start_sql,
    percent_sql,
)

COHORT_ASSIGNMENT_SQL = f"""
SELECT *, printf('%-9s %04d', monthname(cohort_date), year(cohort_date)) AS cohort_month
FROM (
    SELECT customer_unique_id, {month_start_sql("min(bought_at)")} AS cohort_date
    FROM {PURCHASES} GROUP BY 1
)
"""

_COHORT_SIZES = f"""(
    SELECT cohort_date, count(*) AS cohort_n FROM ({COHORT_ASSIGNMENT_SQL}) GROUP BY 1
)"""

COHORT_ORDER_OFFSETS_SQL = f"""
SELECT order_id, customer_unique_id, cohort_date,
       date_diff('month', cohort_date, bought_at)::INT AS months_since
FROM {PURCHASES} JOIN ({COHORT_ASSIGNMENT_SQL}) USING (customer_unique_id)
"""

COHORT_ACTIVITY_SQL = f"""
SELECT cohort_date, months_since, count(*) AS active_customers, any_value(cohort_n) AS cohort_n
FROM (SELECT DISTINCT * EXCLUDE (order_id) FROM ({COHORT_ORDER_OFFSETS_SQL}))
JOIN {_COHORT_SIZES} USING (cohort_date)
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
SELECT cohort_date, strftime(cohort_date, '%B %Y') AS cohort, * EXCLUDE (cohort_date),
       {percent_sql("active_customers", "cohort_n")} AS pct_retained
FROM ({COHORT_ACTIVITY_SQL}) ORDER BY 1, 3 NULLS LAST
"""

DATED_RETENTION_SQL = f"""
SELECT * EXCLUDE (cohort) FROM ({COHORT_RETENTION_SQL}) WHERE months_since IS NOT NULL
"""

COHORT_MATRIX_SQL = f"""
WITH cells AS ({DATED_RETENTION_SQL})
SELECT cohort_date, offsets, [shares[list_position(seen, n)] FOR n IN offsets] AS pct_retained
FROM (
    SELECT cohort_date, list(months_since ORDER BY months_since) AS seen,
           list(pct_retained ORDER BY months_since) AS shares,
           (SELECT list_sort(list(DISTINCT months_since))[2:] FROM cells) AS offsets
    FROM cells GROUP BY 1
)
ORDER BY 1
"""

COHORT_REVENUE_SQL = f"""
SELECT *, (sum(revenue) OVER timeline)::DECIMAL(21, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_n AS value_per_customer
FROM (
    SELECT cohort_date, months_since, cohort_n, coalesce(sum(amount), 0)::DECIMAL(21, 2) AS revenue
    FROM ({COHORT_ORDER_OFFSETS_SQL})
    JOIN {_COHORT_SIZES} USING (cohort_date)
    LEFT JOIN {ITEM_AMOUNTS} USING (order_id)
    WHERE months_since IS NOT NULL GROUP BY 1, 2, 3
)
WINDOW timeline AS (PARTITION BY cohort_date ORDER BY months_since)
"""
