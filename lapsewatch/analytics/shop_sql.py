"""Shared business definitions as DuckDB SQL fragments, used to build the reference queries."""


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a ratio of integers, using the remainder to round half away from zero."""
    dividend = f"abs({numerator})::HUGEINT * {10**scale}"
    divisor = f"nullif(abs({denominator}), 0)::HUGEINT"
    quotient = f"(({dividend}) // {divisor} + (2 * (({dividend}) % {divisor}) >= {divisor})::INT)"
    return (
        f"(sign({numerator}) * sign({denominator}) * {quotient} / {10**scale})::DOUBLE"
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimal places."""
    return rounded_ratio_sql(f"100 * ({numerator})", denominator, 2)


def month_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start of its month."""
    return f"date_trunc('month', {timestamp})::TIMESTAMP"


def micros_between_sql(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def is_churned_sql(last_order: str, days: int | str = 180) -> str:
    """Return SQL that derives the churn label from the last order timestamp."""
    return f"(({micros_between_sql(last_order, SNAPSHOT)} > {days} * {MICROS_PER_DAY}) IS TRUE)::INT"


MICROS_PER_DAY = "86400000000"

SNAPSHOT = "(SELECT max(order_purchase_timestamp) FROM shop_orders)"

SALES = """(
    SELECT *, order_purchase_timestamp AS bought_at FROM shop_orders
    WHERE order_status = 'delivered'
)"""

PURCHASES = f"(SELECT * FROM {SALES} JOIN customers USING (customer_id))"

DATED_PURCHASES = f"(SELECT * FROM {PURCHASES} WHERE bought_at IS NOT NULL)"

ITEM_AMOUNTS = "(SELECT *, price + freight_value AS amount FROM order_items)"

CATEGORISED_ITEMS = f"""(
    SELECT order_id, amount,
           coalesce(product_category_name_english, product_category_name) AS category
    FROM {ITEM_AMOUNTS}
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
)"""

CUSTOMER_SPEND = f"""(
    SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
           sum(amount)::DECIMAL(21, 2) AS total_spend,
           min(bought_at) AS first_order, max(bought_at) AS last_order,
           {is_churned_sql("max(bought_at)")} AS is_churned
    FROM {PURCHASES} JOIN {ITEM_AMOUNTS} USING (order_id)
    GROUP BY 1
)"""

CHURNED_COUNT = "count(*) FILTER (is_churned = 1)"

CHURN_COUNT_AND_RATE = f"{CHURNED_COUNT} AS churned, {percent_sql(CHURNED_COUNT, 'count(*)')} AS churn_rate"

CHURN_METRICS = f"count(*) AS total_customers, {CHURN_COUNT_AND_RATE}"

CHURN_METRICS_WITH_REPEAT_CUSTOMERS = f"""count(*) AS total_customers,
    count(*) FILTER (order_count > 1) AS repeating_customers, {CHURN_COUNT_AND_RATE}"""
