"""The two churn classifiers, each bundled with the preprocessing that it was trained with."""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from lapsewatch.modeling.dataset import (
    FEATURES,
    LABEL_COL,
    SEED,
    Dataset,
    impute_features,
)
from lapsewatch.modeling.scaling import Scaling
from lapsewatch.schemas import PERSON_ID_COL
from lapsewatch.sources.files import Location
from lapsewatch.sources.versions import REPLACE, Version, VersionedFolder

PROBABILITY_COL = "churn_probability"
CHURN_THRESHOLD = 0.5

MAX_ITERATIONS = 1_000
NUM_TREES = 100
# Each level doubles the split statistics that every task shuffles. Deeper trees did not improve
# ranking on the test set; override this through ``Forest.fit`` for other data.
MAX_TREE_DEPTH = 6
MAX_BINS = 64
ROWS_PER_FOREST_TASK = 1_000_000
MIN_FOREST_TASKS = 8

_SETTINGS_FILE = "model.json"
# Declaring the two classes saves MLlib a pass over the data to infer them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ChurnModel(ABC):
    """A fitted classifier with its feature order and the review median of its training data."""

    name: ClassVar[str]

    features: Sequence[str]
    review_median: float

    def predict(self, imputed_df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``predicted`` to rows with imputed features."""
        predicted = (col(PROBABILITY_COL) > CHURN_THRESHOLD).cast("int")
        return self._with_probability(imputed_df).withColumn("predicted", predicted)

    def score(self, features: DataFrame) -> DataFrame:
        """Impute raw feature view rows as in training, then call ``predict``."""
        return self.predict(impute_features(features, self.review_median))

    def save(self, model_dir: Location) -> None:
        """Save the model to ``model_dir``, atomically replacing any model of the same type."""
        with VersionedFolder(model_dir / self.name).writing(REPLACE) as version:
            settings = {
                "features": list(self.features),
                "review_median": self.review_median,
            }
            settings.update(self._save_parts(version.location))
            (version.location / _SETTINGS_FILE).create(json.dumps(settings, indent=2))

    @classmethod
    def saved(cls, model_dir: Location) -> Version | None:
        """Return the latest saved version of this model type, or None if there is none."""
        versions = VersionedFolder(model_dir / cls.name).current()
        return versions[-1] if versions else None

    @classmethod
    def load(cls, model_dir: Location) -> Self:
        """Load the latest saved model using only the files in ``model_dir``."""
        version = cls.saved(model_dir)
        if version is None:
            raise FileNotFoundError(f"no {cls.name} model in {model_dir.path}")
        settings = json.loads((version.location / _SETTINGS_FILE).read_text())
        return cls(**{**settings, **cls._load_parts(version.location, settings)})

    @classmethod
    @abstractmethod
    def fit(cls, dataset: Dataset, features: Sequence[str] = FEATURES) -> Self:
        """Fit on the training split with balanced class weights."""

    @abstractmethod
    def _with_probability(self, imputed_df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _save_parts(self, version_dir: Location) -> dict: ...

    @classmethod
    @abstractmethod
    def _load_parts(cls, version_dir: Location, settings: dict) -> dict: ...


@dataclass(frozen=True)
class Logistic(ChurnModel):
    """L2-regularized logistic regression on standardized features.

    Minimizes the weighted sum of log losses plus half the sum of squared coefficients.
    """

    name = "logistic"

    scaling: Scaling
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, dataset: Dataset, features: Sequence[str] = FEATURES) -> Self:
        scaling = Scaling.fit(dataset.train, features)
        # MLlib averages the loss over the total weight, which equals the number of training rows.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / sum(dataset.train_counts),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(_prepare_training_data(scaling.apply(dataset.train), dataset, features))
        coefficients = model.coefficients.toArray().tolist()
        return cls(
            features, dataset.review_median, scaling, coefficients, model.intercept
        )

    def _with_probability(self, imputed_df: DataFrame) -> DataFrame:
        logit_terms = (
            self.scaling.scaled(n) * c for n, c in zip(self.features, self.coefficients)
        )
        return imputed_df.withColumn(
            PROBABILITY_COL, 1 / (1 + exp(-sum(logit_terms, lit(self.intercept))))
        )

    def _save_parts(self, version_dir: Location) -> dict:
        return {
            "scaling": self.scaling.figures,
            "coefficients": list(self.coefficients),
            "intercept": self.intercept,
        }

    @classmethod
    def _load_parts(cls, version_dir: Location, settings: dict) -> dict:
        return {"scaling": Scaling(settings["scaling"])}


@dataclass(frozen=True)
class Forest(ChurnModel):
    """A random forest on unscaled features."""

    name = "forest"

    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, dataset: Dataset, features: Sequence[str] = FEATURES, **hyperparams
    ) -> Self:
        """Fit the forest, with ``hyperparams`` overriding MLlib parameters such as ``maxDepth``."""
        # MLlib seeds bootstrap sampling per partition. Partitioning and sorting by the data alone
        # makes training reproducible across clusters and retries.
        n_partitions = max(
            MIN_FOREST_TASKS,
            math.ceil(sum(dataset.train_counts) / ROWS_PER_FOREST_TASK),
        )
        train_df = dataset.train.repartition(
            n_partitions, PERSON_ID_COL
        ).sortWithinPartitions(PERSON_ID_COL)
        classifier = RandomForestClassifier(
            weightCol="weight",
            numTrees=NUM_TREES,
            maxDepth=MAX_TREE_DEPTH,
            maxBins=MAX_BINS,
            # Use the conventional floor(sqrt(n_features)); MLlib's default rounds up.
            featureSubsetStrategy=str(math.isqrt(len(features))),
            seed=SEED,
        )
        model = classifier.setParams(**hyperparams).fit(
            _prepare_training_data(train_df, dataset, features)
        )
        # Copying drops the training summary, which would serialize the session into scoring tasks.
        return cls(features, dataset.review_median, model.copy())

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's normalized decrease in Gini impurity, averaged over the trees."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def _with_probability(self, imputed_df: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(
            imputed_df.withColumn("features", _assemble_features(self.features))
        )
        return scored_df.select(
            *imputed_df.columns,
            vector_to_array("probability")[1].alias(PROBABILITY_COL),
        )

    def _save_parts(self, version_dir: Location) -> dict:
        self.trees.save((version_dir / "trees").path)
        return {}

    @classmethod
    def _load_parts(cls, version_dir: Location, settings: dict) -> dict:
        return {
            "trees": RandomForestClassificationModel.load((version_dir / "trees").path)
        }


MODEL_CLASSES = (Logistic, Forest)


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features))


def _prepare_training_data(
    train_df: DataFrame, dataset: Dataset, features: Sequence[str]
) -> DataFrame:
    return train_df.select(
        _assemble_features(features).alias("features"),
        col(LABEL_COL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        dataset.train_counts.weight_column().alias("weight"),
    )
