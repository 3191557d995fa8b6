"""DuckDB reference queries for the revenue reports."""

from lapsewatch.analytics.shop_sql import (
    CATEGORISED_ITEMS,
    ITEM_AMOUNTS,
    SALES,
    CUSTOMER_SPEND,
    month_start_sql,
)

_MONTH = f"{month_start_sql('bought_at')} AS order_month"
_REVENUE = "sum(amount)::DECIMAL(21, 2) AS total_revenue"
_MOM_CHANGE = """lag(total_revenue) OVER months AS previous_month_revenue,
    (total_revenue - previous_month_revenue)::DECIMAL(21, 2) AS mom_change"""

REVENUE_PER_MONTH_SQL = f"""
SELECT {_MONTH}, count(*) AS n_items, {_REVENUE}
FROM {SALES} JOIN {ITEM_AMOUNTS} USING (order_id) GROUP BY 1
"""

MONTHLY_REVENUE_CHANGE_SQL = f"""
SELECT * EXCLUDE (n_items), {_MOM_CHANGE} FROM ({REVENUE_PER_MONTH_SQL})
WINDOW months AS (ORDER BY order_month NULLS LAST)
ORDER BY 1 NULLS LAST
"""

CUMULATIVE_REVENUE_SQL = f"""
SELECT * EXCLUDE (n_items), (sum(total_revenue) OVER months)::DECIMAL(21, 2) AS cumulative_revenue
FROM ({REVENUE_PER_MONTH_SQL})
WINDOW months AS (ORDER BY order_month NULLS LAST)
ORDER BY 1 NULLS LAST
"""

CATEGORY_REVENUE_CHANGE_SQL = f"""
SELECT *, {_MOM_CHANGE}
FROM (
    SELECT category, {_MONTH}, {_REVENUE}
    FROM {SALES} JOIN {CATEGORISED_ITEMS} USING (order_id)
    WHERE bought_at IS NOT NULL GROUP BY 1, 2
)
WINDOW months AS (PARTITION BY category ORDER BY order_month)
"""

TOP_LIFETIME_VALUE_SQL = f"""
SELECT (row_number() OVER by_spend)::INT AS rank, customer_unique_id, total_spend
FROM {CUSTOMER_SPEND}
WINDOW by_spend AS (ORDER BY total_spend DESC NULLS FIRST, customer_unique_id)
QUALIFY rank <= 20 ORDER BY 1
"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT *, (paid_total - items_total)::DECIMAL(21, 2) AS difference
FROM (
    SELECT order_id,
           (SELECT count(*) FROM order_items WHERE order_id = sale.order_id) AS n_items,
           (SELECT count(*) FROM order_payments WHERE order_id = sale.order_id) AS n_payments,
           (SELECT coalesce(sum(amount), 0) FROM {ITEM_AMOUNTS}
            WHERE order_id = sale.order_id)::DECIMAL(21, 2) AS items_total,
           (SELECT coalesce(sum(payment_value), 0) FROM order_payments
            WHERE order_id = sale.order_id)::DECIMAL(21, 2) AS paid_total
    FROM {SALES} sale
)
WHERE paid_total <> items_total OR n_items * n_payments = 0
"""
