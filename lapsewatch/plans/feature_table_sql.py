"""DuckDB SQL that fully recomputes the features after the order updates are merged."""

from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.ingest.updates_sql import with_merged_orders_sql

REFRESHED_FEATURES_SQL = with_merged_orders_sql(FEATURE_VIEW_SQL)
