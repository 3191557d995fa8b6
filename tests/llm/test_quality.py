"""Test the quality classifier against NumPy reference results and held-out documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import quality
from lapsewatch.llm.text_statistics import Statistics, describe
from tests.llm.samples import make_edge_case_rows, generate_text, read_parquet_rows

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def scores(spark, market_dir):
    return {
        row.doc_id: row for row in quality.quality_scores(spark, market_dir).collect()
    }


def test_held_out_predictions_are_accurate_and_calibrated(market_dir, scores):
    assert len(scores) == len(read_parquet_rows(market_dir))
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values()
    )
    labelled = [
        (scores[r["doc_id"]], r["quality"])
        for r in read_parquet_rows(market_dir, "labels")
    ]
    held_out = [(row, label) for row, label in labelled if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, true_label in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.03


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, market_dir, tmp_path, scores
):
    labels = read_parquet_rows(market_dir, "labels")
    docs = read_parquet_rows(market_dir)
    for row in labels:
        row["quality"] ^= scores[row["doc_id"]].held_out
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    text_table = pa.Table.from_pylist(docs[::-1]).select(["doc_id", "text"])
    pq.write_table(text_table, tmp_path / "documents.parquet")
    rescored = quality.quality_scores(spark, str(tmp_path)).collect()
    assert max(abs(row.score - scores[row.doc_id].score) for row in rescored) < 1e-6


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatureMap.draw(bandwidths, 20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_distributed_fit_matches_direct_solution_and_learns_nonlinear_boundary(spark):
    points = np.zeros((1_500, len(Statistics._fields)))
    points[:, :2] = np.random.default_rng(0).normal(size=(len(points), 2))
    labels = (np.hypot(*points[:, :2].T) < 1).astype(int)
    rows = [*zip(points.tolist(), labels.tolist()), (points[0].tolist(), None)]
    train_df = spark.createDataFrame(
        rows, "statistics array<double>, label int"
    ).repartition(5)
    model = quality.fit_quality_model(train_df, n_features=64)

    design_matrix = np.vstack(
        [model.features(points), np.sqrt(quality.RIDGE_PENALTY) * np.eye(65)]
    )
    expected_weights, *_ = np.linalg.lstsq(
        design_matrix, np.append(labels, np.zeros(65))
    )
    assert np.allclose(model.weights, expected_weights, atol=1e-8)
    assert (np.diff(model.knots) > 0).all() and (np.diff(model.rates) >= 0).all()
    scored = train_df.dropna().select("label", model.score("statistics")).collect()
    assert np.mean([label == (score > 0.5) for label, score in scored]) > 0.95


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, rates = quality.fit_isotonic_curve(
        [(2, 0.0, 0), (1, 0.4, 1), (3, 1.6, 1), (1, 0.9, 1)]
    )
    assert np.allclose(knots, [0, 0.5, 0.9]) and np.allclose(rates, [0, 0.5, 1])


def test_statistics_are_computed_over_full_text():
    assert set(describe("")) == {0}
    stats = describe("Ab ab 1$\nAb ab 1$")
    assert (stats.capitals, stats.digits, stats.symbols) == (2 / 17,) * 3
    assert (stats.repeated_lines, stats.repeated_trigrams, stats.word_variety) == (
        0.5,
        1 / 6,
        0.5,
    )
    assert describe(generate_text(0, 50_000) + " ###" * 50_000).symbols > 0.2


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 1)], 1.0),
        ([(1, 0), (1, 0), (2, 0), (3, None), (None, 1), (777, 1)], 0.0),
    ],
    ids=["no labels", "one label", "one class"],
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(
    spark, odd_docs, labels, expected
):
    scored = quality.score_quality(
        odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect()
    assert [row.score for row in scored] == [expected] * len(make_edge_case_rows())


def test_empty_input_returns_no_scores(spark, no_docs):
    assert (
        quality.score_quality(
            no_docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )
