"""K-means clustering of buyers by recency, frequency and monetary value (RFM).

When nearly everyone buys once, frequency quintiles split identical buyers arbitrarily. Clusters
keep them together and are only accepted if their sum of squared errors (SSE) is no higher than
that of the RFM segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    var_pop,
)

from lapsewatch.analytics.rfm import compute_rfm_segments
from lapsewatch.analytics.shop import Shop
from lapsewatch.functions.times import SECONDS_PER_DAY
from lapsewatch.modeling.dataset import SEED
from lapsewatch.modeling.scaling import Scaling
from lapsewatch.schemas import PERSON_ID_COL
from lapsewatch.sources.scratch import materialize

RFM_COLUMNS = ("r", "f", "m")
MAX_ITERATIONS = 200
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3
MAX_STARTS = 10


class _ClusterStats(NamedTuple):
    group: Column
    in_order: list
    squared_error: float


def rfm_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster buyers with known recency and spend, numbering clusters by ascending mean recency.

    ``r`` is recency in days, ``f`` is log(frequency) and ``m`` is log(1 + spend).
    Distances are computed on standardised features.
    """
    features = (
        compute_rfm_segments(Shop.open(spark, data_dir))
        .dropna(subset=["recency_seconds", "monetary"])
        .select(
            PERSON_ID_COL,
            (F.col("recency_seconds") / SECONDS_PER_DAY).alias("r"),
            log("frequency").alias("f"),
            log1p(greatest("monetary", lit(0))).alias("m"),
            "segment",
        )
    )
    scaling = Scaling.fit(features, RFM_COLUMNS)
    weighted_points = materialize(scaling.apply(features).groupBy(*RFM_COLUMNS).count())
    k = min(k, weighted_points.count())
    if k < 2:
        return features.select(PERSON_ID_COL, *RFM_COLUMNS, lit(1).alias("cluster_no"))

    # Fewer clusters than segments can't be expected to match their SSE. The epsilon covers rounding.
    baseline = _compute_cluster_stats(features, scaling, F.col("segment"))
    max_sse = (
        baseline.squared_error + 1e-9 if k >= len(baseline.in_order) else float("inf")
    )
    for centroids in _fit_centroids(weighted_points, k):
        stats = _compute_cluster_stats(
            features, scaling, _nearest_centroid(scaling, centroids)
        )
        if len(stats.in_order) == k and stats.squared_error <= max_sse:
            cluster_no = array_position(lit(stats.in_order), stats.group).cast("int")
            return features.select(
                PERSON_ID_COL, *RFM_COLUMNS, cluster_no.alias("cluster_no")
            )
    raise RuntimeError(
        f"none of {MAX_STARTS} starts gave {k} clusters as tight as the segments"
    )


def _fit_centroids(weighted_points: DataFrame, k: int) -> Iterator[list[list[float]]]:
    """Yield centroids for each restart; random initialisation also works on very small datasets."""
    training_df = weighted_points.select(
        array_to_vector(array(*RFM_COLUMNS)).alias("features"), "count"
    )
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=k,
            weightCol="count",
            initMode="random" if attempt % 2 else "k-means||",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=SEED + attempt,
        ).fit(training_df)
        yield [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(scaling: Scaling, centroids: list[list[float]]) -> Column:
    def build_candidate(index: int, centroid: list[float]) -> Column:
        distance = sum(
            (scaling.scaled(col) - coord) ** 2
            for col, coord in zip(RFM_COLUMNS, centroid)
        )
        return struct(distance.alias("distance"), lit(index).alias("index"))

    return array_min(
        array(*(build_candidate(*entry) for entry in enumerate(centroids)))
    )["index"]


def _compute_cluster_stats(
    features: DataFrame, scaling: Scaling, group_col: Column
) -> _ClusterStats:
    """Return group labels sorted by mean and the total SSE. Groups must be few enough to collect."""
    sse = count("*") * sum(var_pop(scaling.scaled(col)) for col in RFM_COLUMNS)
    groups = (
        features.groupBy(group_col.alias("group"))
        .agg(array(*map(avg, RFM_COLUMNS)).alias("mean"), sse.alias("scatter"))
        .collect()
    )
    sorted_labels = [
        row["group"] for row in sorted(groups, key=lambda row: row["mean"])
    ]
    return _ClusterStats(
        group_col, sorted_labels, sum(row["scatter"] for row in groups)
    )
