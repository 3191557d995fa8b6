"""Quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
fit linear. The normal equations are accumulated per partition and then summed by Spark, so every
labelled row is used while the size of the linear system depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, floor, stddev_pop

from lapsewatch.llm.corpus import in_fold, null_to_empty, read_table
from lapsewatch.llm.text_statistics import Statistics, describe
from lapsewatch.llm.workers import as_matrix, prepare_workers
from lapsewatch.sources.scratch import materialize, short_lived_tables

N_FEATURES = 256
RIDGE_PENALTY = 0.1
THRESHOLD = 0.3

# For calibration, ridge scores from -0.5 to 1.5 are grouped into bins of this width.
_SCORE_BIN_WIDTH = 0.002
_N_STATISTICS = len(Statistics._fields)
# Floor the standard deviation so a near-constant statistic doesn't make all other values outliers.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random features whose dot product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a feature map for the kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        features = np.cos(stats @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve defined by ``knots`` and ``rates``."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def score(self, stats: Column | str) -> Column:
        """Predict the probability of label 1 from a ``text_statistics`` column."""
        prepare_workers()

        @arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(as_matrix(batch)) @ self.weights
            # Round so that floating-point noise can't give identical texts different scores.
            return pa.array(np.interp(ridge_scores, self.knots, self.rates).round(9))

        return quality_score(stats)


def text_statistics(text: Column | str) -> Column:
    """Compute the ``Statistics`` of the full text as an array. Null text is treated as empty."""
    prepare_workers()

    @arrow_udf("array<double>")
    def describe_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(describe, texts.to_pylist()), pa.list_(pa.float64()))

    return describe_texts(null_to_empty(text))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = N_FEATURES,
    ridge: float = RIDGE_PENALTY,
    seed: int = 42,
) -> QualityModel:
    """Fit on the ``statistics`` and ``label`` columns, ignoring labels other than 0 and 1.

    Duplicate rows count separately. With no examples, every text scores 0.5. Calibration uses each
    example's exact leave-one-out score, so no holdout set is needed.
    """
    prepare_workers(examples.sparkSession)
    label = col("label").cast("double")
    with short_lived_tables():
        examples = materialize(
            examples.select("statistics", label).filter(label.isin(0, 1))
        )
        stddevs = examples.agg(
            *(stddev_pop(col("statistics")[i]) for i in range(_N_STATISTICS))
        ).first()
        stddevs = np.array([max(stddev or 0, _MIN_SPREAD) for stddev in stddevs])
        feature_map = FourierFeatureMap.draw(
            stddevs * np.sqrt(_N_STATISTICS), n_features, seed
        )

        gram = _compute_normal_equations(examples, feature_map)
        # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after forking the JVM.
        penalised = gram[:-1, :-1] + ridge * np.eye(n_features + 1)
        inverse = np.linalg.pinv(penalised, hermitian=True)
        weights = inverse @ gram[:-1, -1]
        bins = _bin_leave_one_out_scores(examples, feature_map, weights, inverse)
    return QualityModel(feature_map, weights, *fit_isotonic_curve(bins))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and score every row of ``docs``.

    Returns ``doc_id``, ``score`` and ``predicted``, which is 1 when ``score >= threshold``. Scores
    depend only on the full text, so identical texts tie, and null and empty texts are scored like
    any other. Duplicate rows are preserved, and empty input gives empty output. Label rows that
    contain a null or have no matching document are ignored.
    """
    prepare_workers(docs.sparkSession)
    doc_stats = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    examples = doc_stats.join(labels.select("doc_id", "label").distinct(), "doc_id")
    model = fit_quality_model(examples, **options)
    scored = doc_stats.select("doc_id", model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds from training."""
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    scored = score_quality(read_table(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return mean scores and positive rates.

    ``bins`` holds one (count, score sum, label sum) tuple per score bin, in ascending score order.
    """
    blocks: list[np.ndarray] = []
    for block in np.array(bins or [(1, 0.0, 0.5)], float):
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0]:
            block = block + blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.transpose(blocks)
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute the Gram matrix of the features, with the label appended as the last column."""
    size = len(feature_map.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [feature_map(as_matrix(batch["statistics"])), batch["label"]]
            )
            gram += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, product double")
    sums = partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((size, size))
    upper.ravel()[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    @arrow_udf("double")
    def leave_one_out_score(stats: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(as_matrix(stats))
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(scores.clip(-0.5, 1.5))

    scored = examples.select(
        leave_one_out_score("statistics", "label").alias("score"), "label"
    )
    bins = scored.groupBy(floor(col("score") / _SCORE_BIN_WIDTH)).agg(
        count("*"), F.sum("score"), F.sum("label")
    )
    return [row[1:] for row in sorted(bins.collect())]
