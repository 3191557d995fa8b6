"""DuckDB reference queries for the repeat-buying reports."""

from lapsewatch.analytics.shop_sql import (
    DATED_PURCHASES,
    MICROS_PER_DAY,
    PURCHASES,
    SNAPSHOT,
    micros_between_sql,
    percent_sql,
    rounded_ratio_sql,
)

_ORDER_COUNTS = f"(SELECT count(*) AS n FROM {PURCHASES} GROUP BY customer_unique_id)"
_ORDER_HISTORY_WINDOW = "history AS (PARTITION BY customer_unique_id ORDER BY bought_at NULLS LAST, order_id)"

DELIVERED_PURCHASES_SQL = f"""
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp,
       row_number() OVER history AS order_seq
FROM {PURCHASES} WINDOW {_ORDER_HISTORY_WINDOW}
"""

ORDER_SEQUENCE_SQL = f"""
SELECT customer_unique_id, * EXCLUDE (customer_unique_id, customer_state)
FROM ({DELIVERED_PURCHASES_SQL}) ORDER BY order_seq DESC, customer_unique_id LIMIT 20
"""

REPEAT_RATE_SQL = f"""
SELECT count(*) AS total_customers, count(*) FILTER (n >= 2) AS repeating_customers,
       {percent_sql("repeating_customers", "total_customers")} AS repeat_pct
FROM {_ORDER_COUNTS}
"""

FREQUENCY_SEGMENTS_SQL = f"""
SELECT tile::INT AS frequency_segment, count(*) AS customers, min(n) AS min_orders,
       max(n) AS max_orders, {rounded_ratio_sql("sum(n)", "count(*)", 2)} AS avg_orders
FROM (SELECT n, ntile(5) OVER (ORDER BY n) AS tile FROM {_ORDER_COUNTS})
GROUP BY 1 ORDER BY 1
"""

ORDER_GAP_PROFILE_SQL = f"""
SELECT least(place - 1, 5)::INT AS gap_no, count(*) AS n_gaps,
       count(DISTINCT customer_unique_id) AS customers, count(*) FILTER (gap > 180) AS over_180,
       quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM (
    SELECT customer_unique_id, row_number() OVER history AS place,
           {micros_between_sql("lag(bought_at) OVER history", "bought_at")} / {MICROS_PER_DAY} AS gap
    FROM {DATED_PURCHASES} WINDOW {_ORDER_HISTORY_WINDOW}
)
WHERE place > 1 GROUP BY 1
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH waits AS (
    SELECT {micros_between_sql("times[1]", f"coalesce(times[2], {SNAPSHOT})")} // {MICROS_PER_DAY} AS wait,
           len(times) > 1 AS came_back
    FROM (
        SELECT list(bought_at ORDER BY bought_at) AS times
        FROM {DATED_PURCHASES} GROUP BY customer_unique_id
    )
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY duration_days) AS survival
FROM (
    SELECT wait AS duration_days, (sum(count(*)) OVER (ORDER BY wait DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS returned, count(*) FILTER (NOT came_back) AS censored
    FROM waits GROUP BY wait
)
"""
