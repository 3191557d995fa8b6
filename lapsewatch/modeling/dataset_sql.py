"""DuckDB reference queries for the model input."""

from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL, ORDER_FEATURES_SQL
from lapsewatch.modeling.dataset import FEATURES

_IMPUTED_FEATURE_EXPRS = {name: f"coalesce({name}, 0)::DOUBLE" for name in FEATURES}

IMPUTE_REVIEWS_SQL = f"""
SELECT * REPLACE (
           coalesce(avg_review_score, median(avg_review_score) OVER (), 0) AS avg_review_score
       ),
       (people.avg_review_score IS NOT NULL)::INT AS has_review
FROM ({FEATURE_VIEW_SQL}) people
"""

MODEL_MATRIX_SQL = f"""
SELECT customer_unique_id, [{", ".join(_IMPUTED_FEATURE_EXPRS.values())}] AS features, is_churned
FROM ({IMPUTE_REVIEWS_SQL})
"""

STRATIFIED_SPLIT_SQL = f"""
WITH people AS ({ORDER_FEATURES_SQL}),
quotas AS (
    SELECT is_churned, (n + 4) // 5 AS places, places * own // n AS whole,
           places * own % n AS remainder
    FROM (SELECT is_churned, count(*) AS own, sum(count(*)) OVER () AS n FROM people GROUP BY 1)
),
seats AS (
    SELECT is_churned, whole + (
        row_number() OVER (ORDER BY remainder DESC, is_churned) <= places - sum(whole) OVER ()
    )::INT AS held_out
    FROM quotas
)
SELECT customer_unique_id, is_churned,
       if(row_number() OVER lot <= held_out, 'test', 'train') AS split
FROM people JOIN seats USING (is_churned)
WINDOW lot AS (PARTITION BY is_churned ORDER BY md5('42:' || customer_unique_id))
"""

TRAINING_SET_SQL = f"""
SELECT customer_unique_id, {", ".join(f"{value} AS {name}" for name, value in _IMPUTED_FEATURE_EXPRS.items())},
       is_churned, split
FROM ({IMPUTE_REVIEWS_SQL}) JOIN ({STRATIFIED_SPLIT_SQL}) USING (customer_unique_id, is_churned)
"""

CLASS_BALANCE_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER part AS share,
       CASE split WHEN 'train' THEN avg(n_rows) OVER part / n_rows END AS class_weight
FROM (SELECT split, is_churned, count(*) AS n_rows FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY 1, 2)
WINDOW part AS (PARTITION BY split)
"""

CLASS_WEIGHTS_SQL = f"""
SELECT customer_unique_id, is_churned, class_weight AS weight
FROM ({STRATIFIED_SPLIT_SQL}) JOIN ({CLASS_BALANCE_SQL}) USING (split, is_churned)
WHERE split = 'train'
"""


def _standardize_sql(name: str) -> str:
    train_agg_suffix = f"({name}) FILTER (split = 'train') OVER ()"
    return f"({name} - avg{train_agg_suffix}) / coalesce(nullif(stddev_pop{train_agg_suffix}, 0), 1) AS {name}"


STANDARD_SCALE_SQL = f"""
SELECT customer_unique_id, {", ".join(map(_standardize_sql, FEATURES))}, is_churned, split
FROM ({TRAINING_SET_SQL}) QUALIFY bool_or(split = 'train') OVER ()
"""
