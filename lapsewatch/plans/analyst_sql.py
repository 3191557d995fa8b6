"""DuckDB SQL for the default analyst query over the base tables."""

from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.plans.analyst import CHURN_SUMMARY

CHURN_SUMMARY_SQL = f"WITH feature_view AS ({FEATURE_VIEW_SQL}) {CHURN_SUMMARY}"
