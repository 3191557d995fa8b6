"""The batch scoring job and the reports built on its predictions table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from lapsewatch.analytics.features import get_current_features
from lapsewatch.analytics.rfm import compute_rfm_segments
from lapsewatch.analytics.shop import Shop
from lapsewatch.functions.numbers import money_sum, null_to_zero
from lapsewatch.modeling.dataset import Dataset, impute_features, review_median
from lapsewatch.modeling.models import PROBABILITY_COL, Forest
from lapsewatch.operators.frames import create_empty_df
from lapsewatch.operators.ranks import rank_top_k
from lapsewatch.plans.training import resolve_model_dir
from lapsewatch.schemas import PERSON_ID_COL, PREDICTIONS, TIMESTAMP
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import short_lived_tables
from lapsewatch.sources.warehouse import Warehouse

RISK_SCORE_COL = "churn_risk_score"


def load_or_train_forest(
    model_location: Location, features: DataFrame
) -> Forest | None:
    """Load the saved random forest, first training one on the materialized ``features`` if missing.

    Return None if training is needed but the training set is missing a class.
    """
    if Forest.saved(model_location) is None:
        dataset = Dataset.from_stored(features)
        if not dataset.can_train:
            return None
        Forest.fit(dataset).save(model_location)
    return Forest.load(model_location)


def write_predictions(
    warehouse: Warehouse, scores: DataFrame, scored_at: datetime | None = None
) -> DataFrame:
    """Overwrite the predictions table with ``scores``, register its temp view and return it."""
    timestamp = lit((scored_at or datetime.now()).isoformat(sep=" ")).cast(TIMESTAMP)
    warehouse.replace(PREDICTIONS, scores.withColumn("scored_at", timestamp))
    predictions = warehouse.read(PREDICTIONS)
    predictions.createOrReplaceTempView(PREDICTIONS.name)
    return predictions


def clear_predictions(warehouse: Warehouse) -> DataFrame:
    """Empty the predictions table. Used when no model is available for scoring."""
    return write_predictions(
        warehouse, create_empty_df(warehouse.spark, PREDICTIONS.schema)
    )


@short_lived_tables()
def score_warehouse(
    warehouse: Warehouse, model_location: Location, scored_at: datetime | None = None
) -> DataFrame:
    """Score every buyer with the random forest in ``model_location`` and overwrite the predictions.

    The score estimates the current label, so buyers who have already churned are scored too.
    Missing review scores are imputed with the median of the buyers being scored. ``scored_at``
    defaults to the current time.
    """
    features = get_current_features(warehouse, many_passes=True)
    forest = load_or_train_forest(model_location, features)
    if forest is None:
        return clear_predictions(warehouse)
    scored_df = forest.predict(impute_features(features, review_median(features)))
    scores = scored_df.select(PERSON_ID_COL, col(PROBABILITY_COL).alias(RISK_SCORE_COL))
    return write_predictions(warehouse, scores, scored_at)


def get_top_risk_scores(predictions: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` scores with their ``rank``, rounding to three decimal places first."""
    return rank_top_k(
        predictions.withColumn(RISK_SCORE_COL, F.round(RISK_SCORE_COL, 3)),
        k,
        desc(RISK_SCORE_COL),
        PERSON_ID_COL,
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Run the scoring job on the tables in ``data_dir``; ``scored_at`` defaults to the run time."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return score_warehouse(
        warehouse, resolve_model_dir(spark, data_dir, model_dir), scored_at
    )


def top_at_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the highest-risk buyers in the existing predictions table, whichever job wrote it."""
    return get_top_risk_scores(Warehouse(spark, data_dir).read(PREDICTIONS), k).drop(
        "rank"
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score all buyers, then sum active buyers' risk-weighted spend by segment and quintile."""
    predictions = score_customers(spark, data_dir, model_dir, out_dir)
    return (
        compute_rfm_segments(Shop.open(spark, data_dir))
        .filter(col("is_churned") == 0)
        .join(predictions, PERSON_ID_COL)
        .groupBy("segment", "m_score")
        .agg(
            count("*").alias("customers"),
            null_to_zero(money_sum("monetary")).alias("total_spend"),
            avg(RISK_SCORE_COL).alias("mean_risk"),
            F.sum(col(RISK_SCORE_COL) * null_to_zero("monetary")).alias(
                "spend_at_risk"
            ),
        )
    )
