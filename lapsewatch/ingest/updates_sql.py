"""DuckDB reference queries for the expected result of merging the order change log."""

ORDER_STATE_SQL = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS n_versions
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

ORDER_UPSERT_SQL = f"""
WITH newest AS (SELECT * EXCLUDE (update_id, updated_at, n_versions) FROM ({ORDER_STATE_SQL})),
     different AS (FROM newest EXCEPT FROM shop_orders)
SELECT *, 'unchanged' AS merge_action FROM shop_orders ANTI JOIN different USING (order_id)
UNION ALL
SELECT *, 'updated' FROM different SEMI JOIN shop_orders USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM different ANTI JOIN shop_orders USING (order_id)
"""


def with_merged_orders_sql(statement: str) -> str:
    """Wrap ``statement`` so that it reads the merged orders instead of the stored ones."""
    return f"""
    WITH merged AS ({ORDER_UPSERT_SQL})
    SELECT * FROM (WITH shop_orders AS (FROM merged) SELECT * FROM ({statement}))
    """
