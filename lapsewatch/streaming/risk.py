"""Rescore buyers with a saved random forest model as their purchases arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lapsewatch.analytics.features import (
    BUYER_TOTALS,
    add_up_totals,
    purchase_feature_columns,
    mean_review_score,
    compute_buyer_totals_for_subset,
)
from lapsewatch.analytics.shop import SALE_COLUMNS, Shop, resolve_purchases
from lapsewatch.modeling.dataset import Dataset
from lapsewatch.modeling.models import PROBABILITY_COL, Forest
from lapsewatch.operators.frames import create_empty_df
from lapsewatch.plans.scoring import RISK_SCORE_COL
from lapsewatch.schemas import CUSTOMERS, DOUBLE, ITEMS, ORDERS, PERSON_ID_COL, REVIEWS
from lapsewatch.sources.files import Location
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import StreamJob, merge_increments, select_columns

RISK_SCORES = replace(
    BUYER_TOTALS.with_columns(**{RISK_SCORE_COL: DOUBLE}), name="risk_scores"
)


def risk_score_job(model: Forest) -> StreamJob:
    """Build a job that adds each order to its buyer's totals and upserts the new risk score.

    Missing review scores are imputed with the median saved with the model.
    """

    def rescore_buyers(warehouse: Warehouse, orders: DataFrame, tag: str) -> None:
        purchases = resolve_purchases(orders, warehouse.read(CUSTOMERS))
        increments = compute_buyer_totals_for_subset(purchases, Shop(warehouse.read))
        totals = merge_increments(warehouse, RISK_SCORES, increments, add_up_totals)
        features = totals.select(
            struct(*BUYER_TOTALS.columns).alias("totals"),
            *purchase_feature_columns(),
            mean_review_score(),
        )
        scores = model.score(features).select(
            "totals.*", col(PROBABILITY_COL).alias(RISK_SCORE_COL)
        )
        warehouse.upsert(RISK_SCORES, scores, tag)

    return StreamJob(
        RISK_SCORES.name,
        ORDERS,
        outputs=(RISK_SCORES,),
        prepare=select_columns(*SALE_COLUMNS),
        apply=rescore_buyers,
        result=current_scores,
        joins=(CUSTOMERS, ITEMS, REVIEWS),
        model=model.trees.uid,
    )


def current_scores(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's order count, spend and risk score as of the latest micro-batch."""
    return _filter_buyers_with_orders(warehouse.read(RISK_SCORES))


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each buyer's risk score, training a random forest first if none is saved."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    model_location = Location(spark, model_dir) if model_dir else warehouse.models
    if Forest.saved(model_location) is None:
        dataset = Dataset.open(spark, data_dir)
        if not dataset.can_train:
            return _filter_buyers_with_orders(
                create_empty_df(spark, RISK_SCORES.schema)
            )
        Forest.fit(dataset).save(model_location)
    return risk_score_job(Forest.load(model_location)).catch_up(
        spark, data_dir, warehouse.location.path
    )


def _filter_buyers_with_orders(scores: DataFrame) -> DataFrame:
    # Buyers whose purchases have no items yet are stored only to preserve their review totals.
    return scores.filter(col("order_count") > 0).select(
        PERSON_ID_COL, "order_count", "total_spend", RISK_SCORE_COL
    )
