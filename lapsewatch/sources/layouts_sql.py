"""DuckDB reference SQL for partitioned and bucketed queries. Layout never affects results."""

VOUCHER_PAYMENTS_SQL = "SELECT * FROM order_payments WHERE payment_type = 'voucher'"

REVIEWED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, review_id, review_score
FROM order_reviews JOIN shop_orders USING (order_id)
"""
