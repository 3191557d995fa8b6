"""Churn model diagnostics: predictions, feature effects, cross-validation and leakage checks.

Each analysis refits its models and returns no rows unless the training split has both classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from lapsewatch.analytics.churn import compute_churn_rates
from lapsewatch.functions.numbers import null_to_zero
from lapsewatch.modeling.dataset import (
    FEATURES,
    LABEL_COL,
    Dataset,
    LabelCounts,
    impute_features,
    review_median,
    load_features,
    with_folds,
)
from lapsewatch.modeling.metrics import hold_out_auc
from lapsewatch.modeling.models import (
    MODEL_CLASSES,
    PROBABILITY_COL,
    ChurnModel,
    Forest,
    Logistic,
)
from lapsewatch.operators.frames import (
    first_match,
    create_literal_df,
    create_empty_df,
    union_all,
)
from lapsewatch.operators.ranks import even_sizes, with_tiles
from lapsewatch.operators.slices import sort_key
from lapsewatch.schemas import DOUBLE, INT, LONG, PERSON_ID_COL, TEXT, schema
from lapsewatch.session import run_concurrently
from lapsewatch.sources.scratch import materialize

# Each fit caches its own copy of the training rows, which limits how many should run concurrently.
# A random forest caches about 500 bytes per row, so this is about 1.5 GB.
CACHED_ROWS_PER_CORE = 3_000_000

_PREDICTIONS_SCHEMA = schema(
    customer_unique_id=TEXT,
    is_churned=INT,
    split=TEXT,
    churn_probability=DOUBLE,
    predicted=INT,
)
_COEFFICIENTS_SCHEMA = schema(feature=TEXT, coefficient=DOUBLE, intercept=DOUBLE)
_IMPORTANCES_SCHEMA = schema(feature=TEXT, importance=DOUBLE)
_AUDIT_SCHEMA = schema(
    variant=TEXT, n_features=INT, n_test=LONG, roc_auc=DOUBLE, suspect_importance=DOUBLE
)
_FOLD_SCORES_SCHEMA = schema(
    model=TEXT, fold=INT, n_test=LONG, n_test_churned=LONG, roc_auc=DOUBLE
)


def get_coefficients(spark: SparkSession, model: Logistic) -> DataFrame:
    """Return the model's coefficients in ascending order; positive values raise churn risk."""
    ranked = sorted(zip(model.coefficients, model.features))
    return create_literal_df(
        spark, [(name, c, model.intercept) for c, name in ranked], _COEFFICIENTS_SCHEMA
    )


def get_feature_importances(spark: SparkSession, model: Forest) -> DataFrame:
    """Return the random forest's feature importances in descending order."""
    ranked = sorted(model.importances.items(), key=lambda entry: (-entry[1], entry[0]))
    return create_literal_df(spark, ranked, _IMPORTANCES_SCHEMA)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and class with logistic regression."""
    return _fit_predict(Logistic, Dataset.open(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and class with a random forest."""
    return _fit_predict(Forest, Dataset.open(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in log odds of churn per standard deviation of each feature."""
    dataset = Dataset.open(spark, data_dir)
    if not dataset.can_train:
        return create_empty_df(spark, _COEFFICIENTS_SCHEMA)
    return get_coefficients(spark, Logistic.fit(dataset))


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its feature importances."""
    dataset = Dataset.open(spark, data_dir)
    if not dataset.can_train:
        return create_empty_df(spark, _IMPORTANCES_SCHEMA)
    return get_feature_importances(spark, Forest.fit(dataset))


def leakage_audit(
    spark: SparkSession, data_dir: str, suspect_col: str = "recency"
) -> DataFrame:
    """Compare random forests fitted with and without a suspect column of the feature view.

    A near-perfect test AUC that depends on that column indicates target leakage.
    """
    dataset = Dataset.open(spark, data_dir)
    if not dataset.can_train:
        return create_empty_df(spark, _AUDIT_SCHEMA)
    dataset = replace(
        dataset,
        people=dataset.people.withColumn(
            suspect_col, null_to_zero(suspect_col).cast(DOUBLE)
        ),
    )
    base_features = tuple(name for name in FEATURES if name != suspect_col)
    variants = {
        f"without_{suspect_col}": base_features,
        f"with_{suspect_col}": (*base_features, suspect_col),
    }
    forests = run_concurrently(
        spark, lambda features: Forest.fit(dataset, features), variants.values()
    )

    scored_df = union_all(
        forest.predict(dataset.test).withColumn("variant", lit(variant))
        for variant, forest in zip(variants, forests)
    )

    def lookup_by_variant(get_value: Callable[[Forest], object]) -> Column:
        cases = zip(variants, map(get_value, forests))
        return first_match(
            (col("variant") == variant, lit(value)) for variant, value in cases
        )

    return hold_out_auc(scored_df, PROBABILITY_COL, by=["variant"]).select(
        "variant",
        lookup_by_variant(lambda forest: len(forest.features)).alias("n_features"),
        "n_test",
        "roc_auc",
        lookup_by_variant(lambda forest: forest.importances.get(suspect_col)).alias(
            "suspect_importance"
        ),
    )


def churn_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Compute both models' ROC-AUC per fold, to compare their gap with the variation across folds.

    Scaling, class weights and fitting use only the training folds. Each class needs at least one
    customer per fold.
    """
    features = load_features(spark, data_dir)
    counts = LabelCounts.of(features)
    if min(counts) < n_folds:
        return create_empty_df(spark, _FOLD_SCORES_SCHEMA)
    median = review_median(features)
    customers_df = materialize(
        impute_features(with_folds(features, counts, n_folds), median)
    )
    fold_counts = [
        LabelCounts(*sizes) for sizes in zip(*(even_sizes(n, n_folds) for n in counts))
    ]
    parallelism = _choose_fold_parallelism(
        n_folds, sum(counts), spark.sparkContext.defaultParallelism
    )

    def score_fold(kind: type[ChurnModel], fold: int) -> DataFrame:
        split = when(col("fold") == fold, "test").otherwise("train")
        test_counts = fold_counts[fold - 1]
        dataset = Dataset(
            customers_df.withColumn("split", split),
            median,
            counts.without(test_counts),
            test_counts,
        )
        scored_df = (
            kind.fit(dataset).predict(dataset.test).withColumn("model", lit(kind.name))
        )
        # Materialize before the union, or every task would load the models of all folds.
        return materialize(
            scored_df.select("model", "fold", LABEL_COL, PROBABILITY_COL)
        )

    def score_folds(kind: type[ChurnModel]) -> DataFrame:
        fold_ids = range(1, n_folds + 1)
        return union_all(
            run_concurrently(spark, partial(score_fold, kind), fold_ids, parallelism)
        )

    # Use a separate queue per model type. A logistic fit runs many short jobs that wait behind the
    # long forest jobs, so in a shared queue it would block a forest fit for that whole time.
    scored_df = union_all(run_concurrently(spark, score_folds, MODEL_CLASSES))
    return hold_out_auc(scored_df, PROBABILITY_COL, by=["model", "fold"])


def risk_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare the forest's mean score with observed churn in equal-sized bands of the test split.

    Band 1 has the lowest scores. Class weighting biases scores towards 0.5, so check calibration
    here before using them as probabilities in monetary estimates.
    """
    dataset = Dataset.open(spark, data_dir)
    test_df = _fit_predict(Forest, dataset).filter(col("split") == "test")
    banded_df = with_tiles(
        test_df, n_bands, {"band": sort_key(PROBABILITY_COL, PERSON_ID_COL)}
    )
    return compute_churn_rates(
        banded_df, "band", also=[avg(PROBABILITY_COL).alias("mean_risk")]
    ).orderBy("band")


def _choose_fold_parallelism(n_folds: int, n_customers: int, n_cores: int) -> int:
    """Return how many folds to run concurrently, balanced over the fewest batches the cache allows."""
    n_batches = math.ceil(
        (n_folds - 1) * n_customers / (n_cores * CACHED_ROWS_PER_CORE)
    )
    return math.ceil(n_folds / max(n_batches, 1))


def _fit_predict(kind: type[ChurnModel], dataset: Dataset) -> DataFrame:
    if not dataset.can_train:
        return create_empty_df(dataset.people.sparkSession, _PREDICTIONS_SCHEMA)
    return (
        kind.fit(dataset)
        .predict(dataset.people)
        .select(_PREDICTIONS_SCHEMA.fieldNames())
    )
