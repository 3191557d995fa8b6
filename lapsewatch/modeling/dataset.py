"""Prepare model input from the feature view: imputation, stratified splits and class weights."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    md5,
    when,
)

from lapsewatch.analytics.features import get_current_features, order_features
from lapsewatch.functions.numbers import null_to_zero
from lapsewatch.operators.frames import create_literal_df
from lapsewatch.operators.quantiles import exact_median
from lapsewatch.operators.ranks import assign_rank_buckets, even_sizes
from lapsewatch.operators.slices import sort_key
from lapsewatch.schemas import DOUBLE, INT, LONG, PERSON_ID_COL, TEXT, schema
from lapsewatch.session import background
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.warehouse import Warehouse

# Recency is excluded to avoid target leakage: the label is derived from it.
FEATURES = (
    "order_count",
    "total_spend",
    "avg_spend",
    "tenure",
    "avg_review_score",
    "has_review",
)
LABEL_COL = "is_churned"
SEED = 42
TEST_FRACTION = 0.2


class LabelCounts(NamedTuple):
    """Customer counts per class, indexed by label."""

    active: int
    churned: int

    @classmethod
    def of(cls, customers_df: DataFrame) -> LabelCounts:
        """Count the labels in one pass."""
        return cls(
            *customers_df.agg(
                *(count_if(col(LABEL_COL) == label) for label in (0, 1))
            ).first()
        )

    def held_out(self, test_fraction: float) -> LabelCounts:
        """Return test counts per class, rounding the total up and allocating by largest remainder."""
        if not 0 <= test_fraction <= 1:
            raise ValueError("the hold-out share must lie between 0 and 1")
        test_size = math.ceil(Fraction(str(test_fraction)) * sum(self))
        active_quota = Fraction(test_size * self.active, max(sum(self), 1))
        # The remainders sum to 1 and ties go to label 0, so this reduces to rounding half up.
        n_active = math.floor(active_quota + Fraction(1, 2))
        return LabelCounts(n_active, test_size - n_active)

    def without(self, other: LabelCounts) -> LabelCounts:
        """Subtract ``other`` from these counts, class by class."""
        return LabelCounts(self.active - other.active, self.churned - other.churned)

    def weight(self, label: int) -> float | None:
        """Return the balanced class weight for ``label``, or None if the class is empty."""
        n_classes = sum(count > 0 for count in self)
        return sum(self) / (n_classes * self[label]) if self[label] else None

    def weight_column(self) -> Column:
        """Return an expression for each row's class weight."""
        return (
            when(col(LABEL_COL) == 1, self.weight(1))
            .otherwise(self.weight(0))
            .cast(DOUBLE)
        )


@dataclass(frozen=True)
class Dataset:
    """All customers with imputed features and a train/test ``split`` column."""

    people: DataFrame
    review_median: float
    train_counts: LabelCounts
    test_counts: LabelCounts

    @classmethod
    def from_stored(
        cls, features: DataFrame, test_fraction: float = TEST_FRACTION
    ) -> Dataset:
        """Impute and split a materialized feature view, computing the median before the split."""
        with background(features.sparkSession) as submit:
            median_future = submit(review_median, features)
            counts = LabelCounts.of(features)
            test_counts = counts.held_out(test_fraction)
            customers_df = with_split(features, counts, test_counts)
            median = median_future.result()
        return cls(
            impute_features(customers_df, median),
            median,
            counts.without(test_counts),
            test_counts,
        )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Dataset:
        """Build the dataset from a warehouse directory."""
        return cls.from_stored(load_features(spark, data_dir))

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.people.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.people.filter(col("split") == "test")

    @property
    def can_train(self) -> bool:
        """Whether the training split contains both classes."""
        return min(self.train_counts) > 0


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature view from a warehouse directory, prepared for repeated reads."""
    return get_current_features(Warehouse(spark, data_dir), many_passes=True)


def review_median(features: DataFrame) -> float:
    """Return the exact median of customers' average review scores, or 0 if there are none."""
    return exact_median(features, "avg_review_score") or 0.0


def with_imputed_reviews(features: DataFrame, median: float) -> DataFrame:
    """Add a ``has_review`` indicator and impute missing review scores with the median."""
    return features.withColumns(
        {
            "has_review": isnotnull("avg_review_score").cast(INT),
            "avg_review_score": coalesce("avg_review_score", lit(median)),
        }
    )


def impute_features(features: DataFrame, median: float) -> DataFrame:
    """Impute nulls in the six features and cast them to double, leaving other columns unchanged."""
    feature_exprs = {name: null_to_zero(col(name).cast(DOUBLE)) for name in FEATURES}
    return with_imputed_reviews(features, median).withColumns(feature_exprs)


def with_split(
    customers_df: DataFrame, counts: LabelCounts, test_counts: LabelCounts
) -> DataFrame:
    """Add a ``split`` column with exactly ``test_counts`` customers per class in ``test``."""
    train_counts = counts.without(test_counts)
    bucket = _assign_stratified_splits(
        customers_df,
        [
            test_counts.active,
            train_counts.active,
            test_counts.churned,
            train_counts.churned,
        ],
    )
    return customers_df.withColumn(
        "split", when(bucket % 2 == 0, "test").otherwise("train")
    )


def with_folds(customers_df: DataFrame, counts: LabelCounts, n_folds: int) -> DataFrame:
    """Add a stratified ``fold`` column, numbered from 1."""
    bucket = _assign_stratified_splits(
        customers_df,
        even_sizes(counts.active, n_folds) + even_sizes(counts.churned, n_folds),
    )
    return customers_df.withColumn("fold", bucket % n_folds + 1)


def impute_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature view with missing review scores flagged and imputed with the median."""
    features = load_features(spark, data_dir)
    return with_imputed_reviews(features, review_median(features))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's feature array and label, for use in external ML tools."""
    features = load_features(spark, data_dir)
    imputed_df = impute_features(features, review_median(features))
    return imputed_df.select(
        PERSON_ID_COL, array(*FEATURES).alias("features"), LABEL_COL
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Assign each customer to the train or test split, stratified by label."""
    customers_df = materialize(
        order_features(spark, data_dir).select(PERSON_ID_COL, LABEL_COL)
    )
    counts = LabelCounts.of(customers_df)
    return with_split(customers_df, counts, counts.held_out(test_fraction))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's six imputed features, label and split."""
    return Dataset.open(spark, data_dir).people.select(
        PERSON_ID_COL, *FEATURES, LABEL_COL, "split"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class weight of each customer in the training split."""
    train_df = stratified_split(spark, data_dir).filter(col("split") == "train")
    return train_df.select(
        PERSON_ID_COL,
        LABEL_COL,
        LabelCounts.of(train_df).weight_column().alias("weight"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and proportions per split, with class weights for the training split.

    These are derived from the two label counts, so the rows never need to be split.
    """
    counts = LabelCounts.of(order_features(spark, data_dir))
    test_counts = counts.held_out(TEST_FRACTION)
    rows = [
        (
            split,
            label,
            n_rows,
            n_rows / sum(split_counts),
            split_counts.weight(label) if split == "train" else None,
        )
        for split, split_counts in (
            ("train", counts.without(test_counts)),
            ("test", test_counts),
        )
        for label, n_rows in enumerate(split_counts)
        if n_rows
    ]
    output_schema = schema(
        split=TEXT, is_churned=INT, n_rows=LONG, share=DOUBLE, class_weight=DOUBLE
    )
    return create_literal_df(spark, rows, output_schema)


def _assign_stratified_splits(customers_df: DataFrame, sizes: list[int]) -> Column:
    """Assign customers to buckets of the given ``sizes``, ordered by label and a seeded ID hash.

    ``randomSplit`` only approximates the sizes, and its result depends on the partitioning.
    """
    id_hash = md5(concat(lit(f"{SEED}:"), PERSON_ID_COL))
    (bucket,) = assign_rank_buckets(
        customers_df, [sort_key(LABEL_COL, id_hash, PERSON_ID_COL)], sizes
    )
    return bucket
