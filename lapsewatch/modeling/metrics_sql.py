"""DuckDB reference queries for evaluating individual features and rule-based baselines."""

from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL, ORDER_FEATURES_SQL
from lapsewatch.analytics.shop_sql import rounded_ratio_sql
from lapsewatch.modeling.dataset import FEATURES

_BASELINES = {"always": "1", "one_order": "(order_count = 1)::INT"}


def _rank_sum_auc(score: str) -> str:
    """Build the AUC query using Mann-Whitney U: the churned mid-rank sum minus its lower bound."""
    twice_u_statistic = "twice_ranks - n_churned * (n_churned + 1)"
    return f"""
    SELECT '{score}' AS score_name, n_churned, n_active,
           {rounded_ratio_sql(twice_u_statistic, "2 * n_churned * n_active", 3)} AS roc_auc
    FROM (
        SELECT count(*) FILTER (is_churned = 1) AS n_churned,
               count(*) FILTER (is_churned = 0) AS n_active,
               sum(lowest + highest) FILTER (is_churned = 1) AS twice_ranks
        FROM (
            SELECT is_churned, rank() OVER up AS lowest, count(*) OVER up AS highest
            FROM people WHERE {score} IS NOT NULL WINDOW up AS (ORDER BY {score})
        )
    )
    """


ROC_AUC_SQL = f"""
WITH people AS (SELECT *, avg_review_score IS NOT NULL AS has_review FROM ({FEATURE_VIEW_SQL}))
{" UNION ALL ".join(map(_rank_sum_auc, (*FEATURES, "recency")))}
"""

CONFUSION_MATRIX_SQL = f"WITH people AS ({ORDER_FEATURES_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS baseline, {actual} AS actual, {predicted} AS predicted, count(*) AS n
    FROM people WHERE is_churned = {actual} AND {rule} = {predicted}
    """
    for name, rule in _BASELINES.items()
    for actual in (0, 1)
    for predicted in (0, 1)
)

CLASSIFICATION_REPORT_SQL = f"""
WITH cells AS ({CONFUSION_MATRIX_SQL}),
classes AS (
    SELECT baseline, actual::VARCHAR AS row_name, n AS hits,
           (sum(n) OVER (PARTITION BY baseline, actual))::BIGINT AS support,
           coalesce(n / nullif(sum(n) OVER (PARTITION BY baseline, predicted), 0), 0) AS p,
           coalesce(n / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM cells QUALIFY actual = predicted
)
SELECT baseline, row_name, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT baseline, 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT baseline, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT baseline, 'weighted avg', sum(p * support) / greatest(sum(support), 1),
       sum(r * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM classes GROUP BY 1
"""
