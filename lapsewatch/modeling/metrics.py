"""Exact evaluation metrics for any DataFrame of binary labels with scores or predictions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from lapsewatch.analytics.features import get_current_features, order_features
from lapsewatch.functions.numbers import null_to_zero, ratio_or_zero, rounded_ratio
from lapsewatch.modeling.dataset import FEATURES, LABEL_COL
from lapsewatch.operators.frames import create_literal_df, explode_mappings
from lapsewatch.operators.windows import sliced_window, total
from lapsewatch.schemas import DOUBLE, TEXT, schema
from lapsewatch.sources.warehouse import Warehouse

# Confusion matrix cells keyed by (actual, predicted); churn is the positive class.
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def area_under_roc(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = (), label: str = LABEL_COL
) -> DataFrame:
    """Compute ``n_churned``, ``n_active`` and ``roc_auc`` (to three decimals) per group.

    AUC is the fraction of churned-active pairs in which the churned customer scores higher, with
    ties counting as half. No cross join is needed: each distinct score only requires the number of
    active customers with a lower score. Rows with a null score are excluded.
    """
    score_counts_df = (
        scored_df.filter(isnotnull(score_col))
        .groupBy(*by, score_col)
        .agg(
            count_if(col(label) == 1).alias("churned"),
            count_if(col(label) == 0).alias("active"),
        )
    )
    cumulative_df = sliced_window(
        score_counts_df, by, [score_col], before={"active_below": total("active")}
    )
    # With billions of customers, the pair count would overflow a BIGINT.
    churned = col("churned").cast("decimal(18,0)")
    twice_u_statistic = F.sum(churned * (2 * col("active_below") + col("active")))
    return cumulative_df.groupBy(*by).agg(
        null_to_zero(F.sum("churned")).alias("n_churned"),
        null_to_zero(F.sum("active")).alias("n_active"),
        rounded_ratio(
            twice_u_statistic, F.sum(churned) * (2 * F.sum("active")), 3
        ).alias("roc_auc"),
    )


def hold_out_auc(scored_df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n_test``, ``n_test_churned`` and ``roc_auc`` per group of scored test rows."""
    return area_under_roc(scored_df, score_col, by).select(
        *by,
        (col("n_churned") + col("n_active")).alias("n_test"),
        col("n_churned").alias("n_test_churned"),
        "roc_auc",
    )


def confusion_counts(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL_COL,
    prediction_col: str = "predicted",
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return predictions_df.groupBy(*by).agg(
        *(
            count_if((col(label) == actual) & (col(prediction_col) == predicted)).alias(
                name
            )
            for (actual, predicted), name in CONFUSION_CELLS.items()
        )
    )


def build_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``confusion_counts`` to one row per cell, including zero counts."""
    cells = (
        {"actual": lit(actual), "predicted": lit(predicted), "n": col(name)}
        for (actual, predicted), name in CONFUSION_CELLS.items()
    )
    return counts_df.select(*by, explode_mappings(cells))


def build_classification_report(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, accuracy and averages from ``confusion_counts``."""

    def compute_class_metrics(label: int) -> dict[str, Column]:
        n_correct = col(CONFUSION_CELLS[label, label])
        support = n_correct + col(CONFUSION_CELLS[label, 1 - label])
        n_predicted = n_correct + col(CONFUSION_CELLS[1 - label, label])
        return {
            "precision": ratio_or_zero(n_correct, n_predicted),
            "recall": ratio_or_zero(n_correct, support),
            "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
            "support": support,
        }

    active = compute_class_metrics(0)
    churned = compute_class_metrics(1)
    total_support = active["support"] + churned["support"]

    def average_metrics(
        active_weight: Column, churned_weight: Column
    ) -> dict[str, Column]:
        means = {
            name: ratio_or_zero(
                active[name] * active_weight + churned[name] * churned_weight,
                active_weight + churned_weight,
            )
            for name in ("precision", "recall", "f1")
        }
        return {**means, "support": total_support}

    null_metric = lit(None).cast(DOUBLE)
    accuracy = ratio_or_zero(col("tn") + col("tp"), total_support)
    rows = {
        "0": active,
        "1": churned,
        "accuracy": {
            "precision": null_metric,
            "recall": null_metric,
            "f1": accuracy,
            "support": total_support,
        },
        "macro avg": average_metrics(lit(1), lit(1)),
        "weighted avg": average_metrics(active["support"], churned["support"]),
    }
    named_rows = ({"row_name": lit(name), **row} for name, row in rows.items())
    return counts_df.select(*by, explode_mappings(named_rows))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC-AUC, as a model baseline and a target leakage check."""
    feature_names = (*FEATURES, "recency")
    scores_df = (
        get_current_features(Warehouse(spark, data_dir))
        .withColumn("has_review", isnotnull("avg_review_score"))
        .select(
            LABEL_COL,
            explode_mappings(
                {"score_name": lit(n), "score": col(n).cast(DOUBLE)}
                for n in feature_names
            ),
        )
    )
    auc_df = area_under_roc(scores_df, "score", by=["score_name"])
    return _fill_missing_groups(auc_df, "score_name", feature_names).fillna(
        0, ["n_churned", "n_active"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each rule-based baseline."""
    return build_confusion_matrix(_baseline_counts(spark, data_dir), by=["baseline"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for each rule-based baseline."""
    return build_classification_report(
        _baseline_counts(spark, data_dir), by=["baseline"]
    )


def _baseline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = {"always": lit(1), "one_order": (col("order_count") == 1).cast("int")}
    predictions = explode_mappings(
        {"baseline": lit(n), "predicted": rule} for n, rule in rules.items()
    )
    counts_df = confusion_counts(
        order_features(spark, data_dir).select(LABEL_COL, predictions), ["baseline"]
    )
    return _fill_missing_groups(counts_df, "baseline", rules).fillna(0)


def _fill_missing_groups(
    metrics_df: DataFrame, group_col: str, group_names: Iterable[str]
) -> DataFrame:
    """Return a row for every expected group, with null metrics for groups that have no data."""
    expected_df = create_literal_df(
        metrics_df.sparkSession, zip(group_names), schema(**{group_col: TEXT})
    )
    return expected_df.join(metrics_df, group_col, "left")
