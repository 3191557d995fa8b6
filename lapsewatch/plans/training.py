"""The training job: fit both churn models, evaluate them on the hold-out set and save them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from lapsewatch.analytics.features import get_current_features, source_fingerprint
from lapsewatch.modeling.dataset import LABEL_COL, Dataset, load_features
from lapsewatch.modeling.metrics import (
    confusion_counts,
    hold_out_auc,
    build_classification_report,
)
from lapsewatch.modeling.models import PROBABILITY_COL, ChurnModel, Forest, Logistic
from lapsewatch.modeling.studies import get_coefficients, get_feature_importances
from lapsewatch.operators.frames import create_empty_df, union_all
from lapsewatch.schemas import DOUBLE, LONG, PERSON_ID_COL, TEXT, Table, schema
from lapsewatch.session import background, run_concurrently
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import (
    get_app_scratch_dir,
    materialize,
    new_scratch_dir,
    short_lived_tables,
)
from lapsewatch.sources.warehouse import Warehouse

# Report tables that training writes alongside the saved models.
HOLD_OUT_SUMMARY = Table(
    "hold_out_summary",
    schema(
        model=TEXT,
        n_train=LONG,
        n_test=LONG,
        n_test_churned=LONG,
        roc_auc=DOUBLE,
        tn=LONG,
        fp=LONG,
        fn=LONG,
        tp=LONG,
    ),
)
LABEL_REPORT = Table(
    "label_report",
    schema(
        model=TEXT,
        row_name=TEXT,
        precision=DOUBLE,
        recall=DOUBLE,
        f1=DOUBLE,
        support=LONG,
    ),
)
COEFFICIENTS = Table("coefficients", schema(feature=TEXT, coefficient=DOUBLE))
IMPORTANCES = Table("importances", schema(feature=TEXT, importance=DOUBLE))
TRAINING_REPORTS = (HOLD_OUT_SUMMARY, LABEL_REPORT, COEFFICIENTS, IMPORTANCES)


def resolve_model_dir(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Location:
    """Return ``model_dir`` if given, otherwise the warehouse's ``models`` directory if it exists.

    The fallback is a shared application scratch directory keyed by the source tables' fingerprint.
    """
    if model_dir:
        return Location(spark, model_dir)
    warehouse = Warehouse(spark, data_dir)
    if warehouse.models.exists():
        return warehouse.models
    return get_app_scratch_dir(spark) / f"models-{source_fingerprint(warehouse)}"


def fit_and_save(
    dataset: Dataset, model_location: Location, **forest_params
) -> list[ChurnModel]:
    """Fit both models concurrently and save them to ``model_location``, replacing earlier ones."""

    def train_model(fit_fn: Callable[[Dataset], ChurnModel]) -> ChurnModel:
        model = fit_fn(dataset)
        model.save(model_location)
        return model

    return run_concurrently(
        model_location.spark,
        train_model,
        (Logistic.fit, partial(Forest.fit, **forest_params)),
    )


@short_lived_tables()
def train_models(
    warehouse: Warehouse, model_location: Location, **forest_params
) -> bool:
    """Train and save both models with reports; return False if the training set is missing a class.

    The summary is written last, tagged with the source fingerprint, as the completion marker.
    """
    spark = warehouse.spark
    tag = source_fingerprint(warehouse)
    dataset = Dataset.from_stored(get_current_features(warehouse, many_passes=True))
    if not dataset.can_train:
        return False
    logistic, forest = fit_and_save(dataset, model_location, **forest_params)

    reports = Warehouse(spark, model_location.path)
    with background(spark) as submit:
        futures = [
            submit(reports.replace, COEFFICIENTS, get_coefficients(spark, logistic)),
            submit(
                reports.replace, IMPORTANCES, get_feature_importances(spark, forest)
            ),
        ]
        scored_df = _score_hold_out(dataset, [logistic, forest])
        counts = confusion_counts(scored_df, by=["model"])
        futures.append(
            submit(
                reports.replace,
                LABEL_REPORT,
                build_classification_report(counts, by=["model"]),
            )
        )
        summary = counts.join(
            hold_out_auc(scored_df, PROBABILITY_COL, by=["model"]), "model"
        )
    for future in futures:
        future.result()
    n_train = lit(sum(dataset.train_counts)).cast(LONG)
    reports.replace(HOLD_OUT_SUMMARY, summary.withColumn("n_train", n_train), tag)
    return True


def is_trained_on(warehouse: Warehouse, model_location: Location) -> bool:
    """Return whether ``model_location`` holds a completed training run on the current tables."""
    reports = Warehouse(warehouse.spark, model_location.path)
    return reports.last_tag(HOLD_OUT_SUMMARY) == source_fingerprint(warehouse)


def train_churn_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save both models, and return their hold-out ROC-AUC and confusion matrix counts.

    Precision, recall and F1, the coefficients and the feature importances are saved as tables in
    ``model_dir``.
    """
    model_location = resolve_model_dir(spark, data_dir, model_dir)
    if not train_models(Warehouse(spark, data_dir), model_location):
        return create_empty_df(spark, HOLD_OUT_SUMMARY.schema)
    return Warehouse(spark, model_location.path).read(HOLD_OUT_SUMMARY)


def model_roundtrip(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each buyer's churn probability per model, before and after a save/load round trip."""
    features = load_features(spark, data_dir)
    dataset = Dataset.from_stored(features)
    if not dataset.can_train:
        columns = dict(fitted_probability=DOUBLE, loaded_probability=DOUBLE)
        return create_empty_df(
            spark, schema(model=TEXT, customer_unique_id=TEXT, **columns)
        )
    model_location = (
        Location(spark, model_dir) if model_dir else new_scratch_dir(spark, "models")
    )

    def compare_with_reloaded(fitted_model: ChurnModel) -> DataFrame:
        fitted_scores = fitted_model.score(
            features.withColumn("raw", struct(*features.columns))
        )
        restored_features = fitted_scores.select(
            "raw.*", col(PROBABILITY_COL).alias("fitted_probability")
        )
        loaded_scores = type(fitted_model).load(model_location).score(restored_features)
        return loaded_scores.select(
            lit(fitted_model.name).alias("model"),
            PERSON_ID_COL,
            "fitted_probability",
            col(PROBABILITY_COL).alias("loaded_probability"),
        )

    return union_all(map(compare_with_reloaded, fit_and_save(dataset, model_location)))


def _score_hold_out(dataset: Dataset, models: list[ChurnModel]) -> DataFrame:
    scored_df = union_all(
        m.predict(dataset.test).withColumn("model", lit(m.name)) for m in models
    )
    return materialize(
        scored_df.select("model", LABEL_COL, PROBABILITY_COL, "predicted")
    )
