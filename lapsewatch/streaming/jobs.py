"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.modeling.models import Forest
from lapsewatch.sources.files import Location
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming import orders, reports, risk
from lapsewatch.streaming.runner import StreamJob

_JOBS_WITHOUT_MODEL = {
    job.name: job
    for job in (
        orders.ORDER_INGEST,
        orders.ORDER_STATE,
        reports.MONTHLY_REVENUE,
        reports.REVIEW_FEATURES,
        reports.CHURN_LABELS,
        reports.COHORT_RETENTION,
    )
}

STREAM_NAMES = (*_JOBS_WITHOUT_MODEL, risk.RISK_SCORES.name)


def get_stream_job(name: str, model_location: Location) -> StreamJob:
    """Return the job with the given name. Only the risk score job uses ``model_location``."""
    if name == risk.RISK_SCORES.name:
        return risk.risk_score_job(Forest.load(model_location))
    return _JOBS_WITHOUT_MODEL[name]


def get_stream_results(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current result of every job that has run or is running on this warehouse."""
    results = {
        name: job.result(warehouse)
        for name, job in _JOBS_WITHOUT_MODEL.items()
        if all(map(warehouse.exists, job.outputs))
    }
    if warehouse.exists(risk.RISK_SCORES):
        results[risk.RISK_SCORES.name] = risk.current_scores(warehouse)
    return results
