"""End-to-end churn pipeline, from CSV ingestion to the list of at-risk buyers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lapsewatch.ingest.append import append_batch
from lapsewatch.ingest.load import copy_from_base
from lapsewatch.ingest.records import CsvBatch
from lapsewatch.plans.feature_table import publish_features
from lapsewatch.plans.scoring import (
    clear_predictions,
    get_top_risk_scores,
    score_warehouse,
)
from lapsewatch.plans.training import is_trained_on, train_models
from lapsewatch.sources.files import Location
from lapsewatch.sources.warehouse import Warehouse


def run_loop(
    warehouse: Warehouse,
    batch: CsvBatch,
    model_location: Location,
    scored_at: datetime | None = None,
    k: int = 100,
) -> DataFrame:
    """Append the batch, publish the features, train, score and return the top ``k`` risk scores.

    Ingestion, feature publishing and training each skip completed work, so repeating the call
    resumes an interrupted run. If training is not possible on the current tables, the predictions
    are cleared rather than generated by a random forest trained on other data.
    """
    append_batch(warehouse, batch)
    publish_features(warehouse)
    if is_trained_on(warehouse, model_location) or train_models(
        warehouse, model_location
    ):
        predictions = score_warehouse(warehouse, model_location, scored_at)
    else:
        predictions = clear_predictions(warehouse)
    n_scored = predictions.agg(count("*")).scalar()
    return get_top_risk_scores(predictions, k).withColumn("n_scored", n_scored)


def churn_closed_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Copy ``data_dir``'s tables to ``out_dir`` and run the pipeline with its ``csv_records``."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    copy_from_base(warehouse)
    batch = CsvBatch.open(spark, data_dir)
    return run_loop(warehouse, batch, warehouse.models, scored_at)
