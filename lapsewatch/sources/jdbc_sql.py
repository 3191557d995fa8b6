"""DuckDB reference SQL for the expected result of a JDBC round trip."""

ALL_ITEMS_SQL = "SELECT * FROM order_items"
