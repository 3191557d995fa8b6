"""Out-of-time backtest of how well the models predict future churn.

Standard training computes both features and labels as of today. Here the models are trained on
buyer features as of two inactivity windows ago. They are then tested on all buyers as of one
window ago, by which time the training labels were fully observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lapsewatch.analytics.shop import CHURN_DAYS, Shop
from lapsewatch.modeling.dataset import (
    FEATURES,
    Dataset,
    LabelCounts,
    impute_features,
    review_median,
)
from lapsewatch.modeling.history import (
    cutoffs_before_snapshot,
    build_point_in_time_features,
)
from lapsewatch.modeling.metrics import hold_out_auc
from lapsewatch.modeling.models import MODEL_CLASSES, PROBABILITY_COL, ChurnModel
from lapsewatch.operators.frames import create_empty_df, union_all
from lapsewatch.schemas import DOUBLE, LONG, TEXT, schema
from lapsewatch.session import run_concurrently
from lapsewatch.sources.scratch import materialize

# Recency at the cutoff doesn't determine a future label, so it causes no target leakage here.
FORECAST_FEATURES = (*FEATURES, "recency")


def split_by_time(shop: Shop, days: int = CHURN_DAYS) -> Dataset:
    """Build a temporal split: train on buyers at the earlier cutoff and test at the later one."""
    train_cutoff, test_cutoff = cutoffs_before_snapshot(shop, [2 * days, days])
    split = when(col("cutoff") == train_cutoff, "train").otherwise("test")
    features = build_point_in_time_features(shop, [train_cutoff, test_cutoff], days)
    features = materialize(
        features.withColumns({"split": split, "recency": col("recency").cast(DOUBLE)})
    )
    train, test = (features.filter(col("split") == name) for name in ("train", "test"))
    median = review_median(train)
    return Dataset(
        impute_features(features, median),
        median,
        LabelCounts.of(train),
        LabelCounts.of(test),
    )


def churn_backtest(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return each model's churn ROC-AUC over ``days`` (default 180), trained ``days`` earlier."""
    dataset = split_by_time(Shop.open(spark, data_dir), days)
    if not dataset.can_train:
        return create_empty_df(
            spark, schema(model=TEXT, n_test=LONG, n_test_churned=LONG, roc_auc=DOUBLE)
        )

    def fit_and_score(model_cls: type[ChurnModel]) -> DataFrame:
        predictions = model_cls.fit(dataset, FORECAST_FEATURES).predict(dataset.test)
        return predictions.withColumn("model", lit(model_cls.name))

    predictions = union_all(run_concurrently(spark, fit_and_score, MODEL_CLASSES))
    return hold_out_auc(predictions, PROBABILITY_COL, by=["model"])
