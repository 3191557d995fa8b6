"""Feature standardization.

MLlib's ``StandardScaler`` uses the sample standard deviation and operates on vectors; this module
uses the population standard deviation and operates on scalar columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from lapsewatch.modeling.dataset import FEATURES, LABEL_COL, Dataset
from lapsewatch.operators.frames import create_literal_df
from lapsewatch.schemas import DOUBLE, PERSON_ID_COL, TEXT, Table, schema
from lapsewatch.sources.warehouse import Warehouse

FEATURE_SCALING = Table(
    "feature_scaling",
    schema(feature=TEXT, mean=DOUBLE, deviation=DOUBLE),
    key=("feature",),
)


@dataclass(frozen=True)
class Scaling:
    """Each column's mean and standard deviation."""

    figures: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute column statistics in one pass. Constant columns get a standard deviation of 1."""

        def compute_stats(name: str) -> Column:
            # Rounding error can give a constant column a nonzero stddev, so compare min and max.
            stats = array(avg(name), stddev_pop(name))
            constant_stats = array(coalesce(F.min(name), lit(0.0)), lit(1.0))
            return when(F.min(name) < F.max(name), stats).otherwise(constant_stats)

        return cls(dict(zip(columns, df.agg(*map(compute_stats, columns)).first())))

    @classmethod
    def load(cls, warehouse: Warehouse) -> Scaling:
        """Load the scaling parameters written by ``store``."""
        rows = warehouse.read(FEATURE_SCALING).collect()
        return cls({feature: [mean, stddev] for feature, mean, stddev in rows})

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the ``feature_scaling`` table so that new data can be scaled consistently."""
        rows = [(name, *stats) for name, stats in self.figures.items()]
        table = FEATURE_SCALING
        warehouse.replace(table, create_literal_df(warehouse.spark, rows, table.schema))

    def scaled(self, name: str) -> Column:
        """Return the z-score expression for a column."""
        mean, stddev = self.figures[name]
        return (col(name) - mean) / stddev

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize every fitted column in ``df``."""
        return df.withColumns({name: self.scaled(name) for name in self.figures})


def standard_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save scaling parameters on the training split, then standardize both splits."""
    dataset = Dataset.open(spark, data_dir)
    customers_df = dataset.people.select(PERSON_ID_COL, *FEATURES, LABEL_COL, "split")
    if not sum(dataset.train_counts):
        return customers_df.limit(0)
    scaling = Scaling.fit(dataset.train, FEATURES)
    scaling.store(Warehouse.over(spark, data_dir, out_dir))
    return scaling.apply(customers_df)
