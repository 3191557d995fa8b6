"""DuckDB reference queries for the churn reports."""

from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.analytics.shop_sql import (
    CATEGORISED_ITEMS,
    DATED_PURCHASES,
    MICROS_PER_DAY,
    ITEM_AMOUNTS,
    PURCHASES,
    CHURN_METRICS,
    CHURN_METRICS_WITH_REPEAT_CUSTOMERS,
    SNAPSHOT,
    CUSTOMER_SPEND,
    is_churned_sql,
    micros_between_sql,
    month_start_sql,
    percent_sql,
)
from lapsewatch.ingest.updates_sql import with_merged_orders_sql

_CHURN_LABEL = f"{is_churned_sql('max(bought_at)')} AS is_churned"


def _churn_rates_by_sql(group_col: str, purchases: str) -> str:
    return f"""
    SELECT {group_col}, {CHURN_METRICS}
    FROM (SELECT {group_col}, {_CHURN_LABEL} FROM {purchases} GROUP BY customer_unique_id, {group_col})
    GROUP BY 1 ORDER BY churn_rate DESC, 1 NULLS LAST
    """


SNAPSHOT_DATE_SQL = f"SELECT {SNAPSHOT} AS snap_date"

CHURN_LABELS_SQL = f"""
SELECT customer_unique_id, max(bought_at) AS last_order, {_CHURN_LABEL} FROM {PURCHASES} GROUP BY 1
"""

CHURN_OVERALL_SQL = f"SELECT {CHURN_METRICS} FROM ({CHURN_LABELS_SQL})"

CHURN_BY_STATE_SQL = _churn_rates_by_sql("customer_state", PURCHASES)

CHURN_BY_PAYMENT_TYPE_SQL = _churn_rates_by_sql(
    "payment_type", f"{PURCHASES} JOIN order_payments USING (order_id)"
)

CHURN_BY_CATEGORY_SQL = _churn_rates_by_sql(
    "category", f"{PURCHASES} JOIN {CATEGORISED_ITEMS} USING (order_id)"
)

CHURN_BY_FIRST_MONTH_SQL = f"""
SELECT cohort_month, {CHURN_METRICS}
FROM (
    SELECT {month_start_sql("min(bought_at)")} AS cohort_month, {_CHURN_LABEL}
    FROM {PURCHASES} GROUP BY customer_unique_id, customer_state
)
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CHURN_BY_SPEND_TIER_SQL = f"""
SELECT spend_tier, {CHURN_METRICS}
FROM (
    SELECT *, ntile(4) OVER (ORDER BY total_spend NULLS LAST, customer_unique_id)::INT AS spend_tier
    FROM {CUSTOMER_SPEND}
)
GROUP BY 1 ORDER BY 1
"""

CHURN_BY_SELLER_SQL = f"""
SELECT seller_id, seller_state, sum(spend)::DECIMAL(21, 2) AS revenue, {CHURN_METRICS_WITH_REPEAT_CUSTOMERS}
FROM (
    SELECT seller_id, sum(amount) AS spend, count(DISTINCT order_id) AS order_count, {_CHURN_LABEL}
    FROM {PURCHASES} JOIN {ITEM_AMOUNTS} USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, customer_unique_id
)
LEFT JOIN sellers USING (seller_id)
GROUP BY 1, 2
"""

CHURN_BY_REVIEW_SCORE_SQL = f"""
SELECT round(avg_review_score)::INT AS stars, {CHURN_METRICS_WITH_REPEAT_CUSTOMERS}
FROM ({FEATURE_VIEW_SQL}) GROUP BY 1
"""

CHURN_BY_DELIVERY_DELAY_SQL = f"""
SELECT CASE WHEN delay > 7 THEN 'very_late' WHEN delay > 0 THEN 'late'
            WHEN delay <= 0 THEN 'on_time' ELSE 'unknown' END AS delivery,
       {CHURN_METRICS_WITH_REPEAT_CUSTOMERS}
FROM (
    SELECT count(*) AS order_count, {_CHURN_LABEL},
           first(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE
                 ORDER BY bought_at NULLS LAST, order_id) AS delay
    FROM {PURCHASES} GROUP BY customer_unique_id
)
GROUP BY 1
"""

CHURN_BY_ZIP_SQL = f"""
SELECT rates.*, lat, lng
FROM ({_churn_rates_by_sql("customer_zip_code_prefix", PURCHASES)}) rates
LEFT JOIN (
    SELECT geolocation_zip_code_prefix AS area,
           median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    GROUP BY 1
) ON area = customer_zip_code_prefix
"""

CHURN_WINDOW_SENSITIVITY_SQL = f"""
SELECT *, {percent_sql("churned", "total_customers")} AS churn_rate
FROM (
    SELECT window_days,
           (SELECT count(*) FROM ({CHURN_LABELS_SQL})) AS total_customers,
           (SELECT count(*) FROM ({CHURN_LABELS_SQL})
            WHERE {is_churned_sql("last_order", "window_days")} = 1) AS churned
    FROM (SELECT unnest([30, 60, 90, 180, 270, 365]) AS window_days)
)
"""

CHURN_TREND_SQL = f"""
SELECT as_of, {CHURN_METRICS}
FROM (
    SELECT as_of, ({micros_between_sql("max(bought_at)", "as_of")} > 180 * {MICROS_PER_DAY})::INT AS is_churned
    FROM (
        SELECT unnest(generate_series({month_start_sql("min(bought_at)")}, {SNAPSHOT}, INTERVAL 1 MONTH))
        FROM {DATED_PURCHASES}
    ) calendar (as_of)
    JOIN {DATED_PURCHASES} ON bought_at < as_of
    GROUP BY as_of, customer_unique_id
)
GROUP BY 1 ORDER BY 1
"""

CHURN_LABEL_CHANGES_SQL = f"""
SELECT customer_unique_id,
       coalesce(['active', 'churned'][was.is_churned + 1], 'none') AS state_before,
       coalesce(['active', 'churned'][becomes.is_churned + 1], 'none') AS state_after,
       was.last_order AS last_order_before, becomes.last_order AS last_order_after
FROM ({CHURN_LABELS_SQL}) was
FULL JOIN ({with_merged_orders_sql(CHURN_LABELS_SQL)}) becomes USING (customer_unique_id)
WHERE was.is_churned IS DISTINCT FROM becomes.is_churned
"""
