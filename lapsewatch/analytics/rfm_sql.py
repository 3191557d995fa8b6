"""DuckDB reference queries for the RFM reports."""

from lapsewatch.analytics.features_sql import ORDER_FEATURES_SQL
from lapsewatch.analytics.shop_sql import (
    PURCHASES,
    CHURN_METRICS,
    SNAPSHOT,
    CUSTOMER_SPEND,
    micros_between_sql,
    month_start_sql,
    percent_sql,
)

RFM_BASE_SQL = f"""
SELECT customer_unique_id, {micros_between_sql("last_order", SNAPSHOT)} / 1000000 AS recency_seconds,
       order_count AS frequency, total_spend AS monetary
FROM {CUSTOMER_SPEND}
"""

RFM_SCORES_SQL = f"""
SELECT *,
    ntile(5) OVER (ORDER BY recency_seconds DESC NULLS FIRST, customer_unique_id)::INT AS r_score,
    ntile(5) OVER (ORDER BY frequency, customer_unique_id)::INT AS f_score,
    ntile(5) OVER (ORDER BY monetary NULLS LAST, customer_unique_id)::INT AS m_score
FROM ({RFM_BASE_SQL})
"""

# Segment lookup matrix: one row per r_score, one column per f_score.
RFM_SEGMENTS_SQL = f"""
SELECT *, [
    ['lost', 'lost', 'at-risk', 'at-risk', 'at-risk'],
    ['lost', 'lost', 'at-risk', 'at-risk', 'at-risk'],
    ['regular', 'regular', 'regular', 'regular', 'regular'],
    ['recent', 'recent', 'recent', 'champions', 'champions'],
    ['recent', 'recent', 'recent', 'champions', 'champions']
][r_score][f_score] AS segment
FROM ({RFM_SCORES_SQL}) ORDER BY r_score DESC, f_score DESC, customer_unique_id
"""

_SEGMENTED_FEATURES = (
    f"({RFM_SEGMENTS_SQL}) JOIN ({ORDER_FEATURES_SQL}) USING (customer_unique_id)"
)

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT *, {percent_sql("revenue * 100", "sum(revenue * 100) OVER ()")} AS revenue_pct
FROM (
    SELECT segment, {CHURN_METRICS}, coalesce(sum(monetary), 0)::DECIMAL(21, 2) AS revenue
    FROM {_SEGMENTED_FEATURES} GROUP BY 1
)
"""

CUSTOMER_PROFILE_SQL = f"""
SELECT customer_unique_id, order_count, total_spend, recency, is_churned, segment,
       cohort_date, customer_state, payment_type
FROM {_SEGMENTED_FEATURES}
JOIN (
    SELECT customer_unique_id, {month_start_sql("min(bought_at)")} AS cohort_date,
           last(customer_state ORDER BY bought_at NULLS FIRST, order_id) AS customer_state
    FROM {PURCHASES} GROUP BY 1
) USING (customer_unique_id)
LEFT JOIN (
    SELECT customer_unique_id, payment_type
    FROM {PURCHASES} JOIN order_payments USING (order_id)
    WHERE payment_type IS NOT NULL GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY count(DISTINCT order_id) DESC, payment_type
    )
) USING (customer_unique_id)
"""
