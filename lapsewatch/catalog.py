"""Registry of reports that can be run by name."""

from __future__ import annotations

from lapsewatch.analytics import (
    churn,
    cohorts,
    estimates,
    features,
    profiling,
    repeat_buying,
    revenue,
    rfm,
)
from lapsewatch.ingest import checks, load, records
from lapsewatch.modeling import (
    backtest,
    clusters,
    dataset,
    history,
    metrics,
    scaling,
    studies,
)
from lapsewatch.plans import scoring, training
from lapsewatch.sources import layouts

# Each report takes a SparkSession and a data directory and returns a DataFrame.
REPORT_GROUPS = {
    "Profiling": (
        profiling.table_row_counts,
        profiling.column_profile,
        profiling.order_span,
        profiling.null_profile,
        profiling.status_counts,
        profiling.orders_per_customer_id,
        profiling.filter_selectivity,
        profiling.lookup_coverage,
        estimates.approx_frequent_keys,
    ),
    "Churn": (
        churn.snapshot_date,
        churn.churn_labels,
        churn.churn_overall,
        churn.churn_by_state,
        churn.churn_by_first_month,
        churn.churn_by_payment_type,
        churn.churn_by_spend_tier,
        churn.churn_by_category,
        churn.churn_by_seller,
        churn.churn_by_review_score,
        churn.churn_by_delivery_delay,
        churn.churn_by_zip,
        churn.churn_window_sensitivity,
        churn.churn_trend,
        churn.churn_label_changes,
    ),
    "Revenue": (
        revenue.monthly_revenue_change,
        revenue.cumulative_revenue,
        revenue.category_revenue_change,
        revenue.top_lifetime_value,
        revenue.payment_reconciliation,
    ),
    "Repeat buying": (
        repeat_buying.delivered_purchases,
        repeat_buying.order_sequence,
        repeat_buying.repeat_rate,
        repeat_buying.frequency_segments,
        repeat_buying.order_gap_profile,
        repeat_buying.repurchase_survival,
        estimates.approx_active_customers,
    ),
    "Cohorts": (
        cohorts.cohort_assignment,
        cohorts.cohort_order_offsets,
        cohorts.cohort_activity,
        cohorts.cohort_retention,
        cohorts.cohort_matrix,
        cohorts.cohort_matrix_wide,
        cohorts.cohort_revenue,
    ),
    "Segments": (
        rfm.rfm_base,
        rfm.rfm_scores,
        rfm.rfm_segments,
        rfm.rfm_segment_summary,
        rfm.customer_profile,
        estimates.approx_rfm_cutpoints,
        clusters.rfm_clusters,
    ),
    "Model input": (
        features.order_features,
        features.review_features,
        dataset.impute_reviews,
        dataset.model_matrix,
        dataset.stratified_split,
        dataset.training_set,
        dataset.class_balance,
        dataset.class_weights,
        scaling.standard_scale,
        history.point_in_time_features,
    ),
    "Models and scores": (
        metrics.roc_auc,
        metrics.confusion_matrix,
        metrics.classification_report,
        studies.logistic_regression,
        studies.logistic_coefficients,
        studies.random_forest,
        studies.forest_importances,
        studies.leakage_audit,
        studies.churn_cross_validation,
        studies.risk_calibration,
        backtest.churn_backtest,
        training.model_roundtrip,
        scoring.top_at_risk,
        scoring.revenue_at_risk,
    ),
    "CSV batch checks": (
        records.csv_file_records,
        records.csv_ingest,
        records.conform_types,
        checks.column_rule_check,
        checks.primary_key_check,
        checks.foreign_key_check,
    ),
    "Keys and layouts": (
        load.surrogate_key,
        layouts.partitioned_lookup,
        layouts.bucketed_join,
    ),
}

REPORTS = {
    report.__name__: report for group in REPORT_GROUPS.values() for report in group
}
