"""DuckDB reference query for point-in-time features."""

from lapsewatch.analytics.shop_sql import (
    MICROS_PER_DAY,
    ITEM_AMOUNTS,
    PURCHASES,
    SNAPSHOT,
    micros_between_sql,
)

POINT_IN_TIME_FEATURES_SQL = f"""
WITH cutoffs AS (SELECT {SNAPSHOT} - to_days(unnest([360, 180])) AS cutoff),
known AS (
    SELECT * FROM {PURCHASES}
    JOIN cutoffs ON bought_at < cutoff AND order_delivered_customer_date < cutoff
),
spending AS (
    SELECT cutoff, customer_unique_id, count(DISTINCT order_id) AS order_count,
           sum(amount)::DECIMAL(21, 2) AS total_spend,
           min(bought_at) AS first_order, max(bought_at) AS last_order
    FROM known JOIN {ITEM_AMOUNTS} USING (order_id) GROUP BY ALL
),
opinions AS (
    SELECT cutoff, customer_unique_id, avg(review_score) AS avg_review_score
    FROM known JOIN order_reviews USING (order_id)
    WHERE review_answer_timestamp < cutoff GROUP BY ALL
),
returners AS (
    SELECT DISTINCT cutoff, customer_unique_id, 0 AS label
    FROM {PURCHASES} JOIN order_items USING (order_id)
    JOIN cutoffs ON bought_at BETWEEN cutoff AND cutoff + to_days(180)
)
SELECT cutoff, customer_unique_id, order_count, total_spend,
       total_spend::DOUBLE / order_count AS avg_spend,
       {micros_between_sql("first_order", "last_order")} // {MICROS_PER_DAY} AS tenure,
       {micros_between_sql("last_order", "cutoff")} // {MICROS_PER_DAY} AS recency,
       avg_review_score, coalesce(label, 1) AS is_churned
FROM spending
LEFT JOIN opinions USING (cutoff, customer_unique_id)
LEFT JOIN returners USING (cutoff, customer_unique_id)
"""
