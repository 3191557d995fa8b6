"""DuckDB reference queries for the buyer features."""

from lapsewatch.analytics.shop_sql import (
    MICROS_PER_DAY,
    PURCHASES,
    SNAPSHOT,
    CUSTOMER_SPEND,
    micros_between_sql,
)

ORDER_FEATURES_SQL = f"""
SELECT customer_unique_id, order_count, total_spend, total_spend::DOUBLE / order_count AS avg_spend,
       {micros_between_sql("first_order", "last_order")} // {MICROS_PER_DAY} AS tenure,
       {micros_between_sql("last_order", SNAPSHOT)} // {MICROS_PER_DAY} AS recency, is_churned
FROM {CUSTOMER_SPEND}
"""

REVIEW_FEATURES_SQL = f"""
SELECT customer_unique_id, count(*) AS n_reviews, avg(review_score) AS avg_review_score
FROM {PURCHASES} JOIN order_reviews USING (order_id) GROUP BY 1
"""

FEATURE_VIEW_SQL = f"""
SELECT * EXCLUDE (is_churned, n_reviews), is_churned
FROM ({ORDER_FEATURES_SQL}) LEFT JOIN ({REVIEW_FEATURES_SQL}) USING (customer_unique_id)
"""
