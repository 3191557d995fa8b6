"""Tests for classifiers and clustering: NumPy parity, holdout metrics and save/load round trips."""

from dataclasses import replace
from datetime import datetime
from threading import Barrier, get_ident

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lapsewatch.analytics import features
from lapsewatch.analytics.features_sql import FEATURE_VIEW_SQL
from lapsewatch.analytics.rfm_sql import RFM_SEGMENTS_SQL
from lapsewatch.modeling import backtest, history, studies
from lapsewatch.modeling.clusters import RFM_COLUMNS, rfm_clusters
from lapsewatch.modeling.dataset import FEATURES, LABEL_COL, Dataset, LabelCounts
from lapsewatch.modeling.dataset_sql import STANDARD_SCALE_SQL, TRAINING_SET_SQL
from lapsewatch.modeling.metrics import area_under_roc, roc_auc
from lapsewatch.modeling.models import PROBABILITY_COL, Forest, Logistic
from lapsewatch.modeling.scaling import Scaling, standard_scale
from lapsewatch.plans import scoring, training
from lapsewatch.plans.feature_table import publish_features
from lapsewatch.schemas import PERSON_ID_COL, PREDICTIONS, REVIEWS
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.risk import stream_risk_scores
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.made_up import Tables, parse_datetime, write_rows

# Maximum amount by which a model's holdout AUC may fall below that of the best single feature.
SHORTFALL_TOLERANCE = 0.08


def to_pandas_by_person(df) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_rows(df), columns=df.columns)
        .set_index(PERSON_ID_COL)
        .sort_index()
    )


def sql_by_person(data_dir, query) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir).sql(query).df().set_index(PERSON_ID_COL).sort_index()
    )


def pairwise_auc(labels, scores) -> float:
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def exact_logistic_fit(train_pdf: pd.DataFrame) -> np.ndarray:
    """Fit class-weighted L2 logistic regression by Newton's method; the intercept is last."""
    x = np.c_[train_pdf[list(FEATURES)], np.ones(len(train_pdf))]
    y = train_pdf[LABEL_COL].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - y)) + penalty @ beta
        beta -= np.linalg.solve((x.T * weights * p * (1 - p)) @ x + penalty, gradient)
    assert np.abs(gradient).max() < 1e-8
    return beta


@pytest.fixture(scope="module")
def people(market_dir):
    return sql_by_person(market_dir, TRAINING_SET_SQL)


@pytest.fixture(scope="module")
def quality_floor(people):
    test_pdf = people[people.split == "test"]
    assert len(test_pdf) >= 500
    best_feature_auc = (
        max(
            abs(pairwise_auc(test_pdf[LABEL_COL], test_pdf[name]) - 0.5)
            for name in FEATURES
        )
        + 0.5
    )
    return best_feature_auc - SHORTFALL_TOLERANCE


@pytest.fixture(scope="module")
def predictions(spark, market_dir):
    return {
        "logistic": to_pandas_by_person(studies.logistic_regression(spark, market_dir)),
        "forest": to_pandas_by_person(studies.random_forest(spark, market_dir)),
    }


@pytest.fixture(scope="module")
def trained(spark, market_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    return (
        model_dir,
        training.train_churn_models(spark, market_dir, model_dir).collect(),
    )


@pytest.mark.parametrize(
    ("counts", "held_out"),
    [
        ((0, 0), (0, 0)),
        ((1, 1), (1, 0)),
        ((3, 12), (1, 2)),
        ((0, 6), (0, 2)),
        ((1, 9), (0, 2)),
    ],
)
def test_holdout_counts_are_allocated_by_largest_remainder(counts, held_out):
    assert LabelCounts(*counts).held_out(0.2) == held_out


def test_logistic_model_matches_exact_solution(spark, market_dir, predictions):
    scaled_pdf = sql_by_person(market_dir, STANDARD_SCALE_SQL)
    *coefs, intercept = exact_logistic_fit(scaled_pdf[scaled_pdf.split == "train"])
    expected_probs = 1 / (1 + np.exp(-(scaled_pdf[list(FEATURES)] @ coefs + intercept)))
    assert (
        np.abs(predictions["logistic"][PROBABILITY_COL] - expected_probs).max() < 1e-3
    )

    actual = studies.logistic_coefficients(spark, market_dir).collect()
    assert [row.feature for row in actual] == [
        name for _, name in sorted(zip(coefs, FEATURES))
    ]
    assert [row.coefficient for row in actual] == pytest.approx(sorted(coefs), abs=5e-3)
    assert [row.intercept for row in actual] == pytest.approx([intercept] * 6, abs=5e-3)


@pytest.mark.parametrize("model", ["logistic", "forest"])
def test_training_summary_matches_predictions(
    trained, predictions, quality_floor, model
):
    scored_pdf = predictions[model]
    assert scored_pdf[PROBABILITY_COL].between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf[PROBABILITY_COL] > 0.5)).all()

    test_pdf = scored_pdf[scored_pdf.split == "test"]
    (row,) = (row for row in trained[1] if row.model == model)
    assert row[1:4] == (
        len(scored_pdf) - len(test_pdf),
        len(test_pdf),
        test_pdf[LABEL_COL].sum(),
    )
    assert (
        row.roc_auc
        == round(pairwise_auc(test_pdf[LABEL_COL], test_pdf[PROBABILITY_COL]), 3)
        >= quality_floor
    )
    assert list(row[-4:]) == list(
        np.bincount(2 * test_pdf[LABEL_COL] + test_pdf.predicted)
    )


def test_training_writes_reports_to_model_dir(spark, market_dir, trained):
    reports = Warehouse(spark, trained[0])
    importances = collect_rows(reports.read(training.IMPORTANCES))
    assert_same_rows(
        importances, collect_rows(studies.forest_importances(spark, market_dir)), True
    )
    scores = [importance for _, importance in importances]
    assert scores == sorted(scores, reverse=True) and sum(scores) == pytest.approx(1)

    coefs = [row.coefficient for row in reports.read(training.COEFFICIENTS).collect()]
    assert len(coefs) == 6 and coefs == sorted(coefs)
    recall_df = (
        reports.read(training.LABEL_REPORT)
        .where("row_name = '1'")
        .select("model", "recall")
    )
    assert dict(recall_df.collect()) == {
        row.model: row.tp / (row.tp + row.fn) for row in trained[1]
    }


def test_scoring_loads_saved_forest_and_overwrites_predictions(
    spark, market_dir, trained, predictions, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Forest, "fit", lambda *args: pytest.fail("scoring must not train")
    )
    write_rows(
        tmp_path / "predictions.parquet", PREDICTIONS, [("from an earlier run", 1.0)]
    )
    started_at = datetime.now()
    scoring.score_customers(
        spark, market_dir, trained[0], str(tmp_path), scored_at=None
    )

    scores_pdf = to_pandas_by_person(spark.sql("SELECT * FROM predictions"))
    assert list(scores_pdf.index) == list(predictions["forest"].index)
    assert (
        np.abs(
            scores_pdf[scoring.RISK_SCORE_COL] - predictions["forest"][PROBABILITY_COL]
        ).max()
        < 1e-9
    )
    (scored_at,) = set(scores_pdf.scored_at)
    assert started_at <= scored_at <= datetime.now()


def test_revenue_at_risk_weights_spend_by_churn_probability(
    spark, market_dir, trained, predictions
):
    buyers_pdf = sql_by_person(market_dir, RFM_SEGMENTS_SQL).join(predictions["forest"])
    active_pdf = buyers_pdf[buyers_pdf[LABEL_COL] == 0].fillna({"monetary": 0})
    expected = [
        (
            *key,
            len(g),
            g.monetary.sum(),
            g[PROBABILITY_COL].mean(),
            g[PROBABILITY_COL] @ g.monetary,
        )
        for key, g in active_pdf.astype({"m_score": object}).groupby(
            ["segment", "m_score"]
        )
    ]
    actual_df = scoring.revenue_at_risk(spark, market_dir, trained[0]).orderBy(
        "segment", "m_score"
    )
    actual_df = actual_df.withColumn("total_spend", col("total_spend").cast("double"))
    assert_same_rows(collect_rows(actual_df), expected, ordered=True)


def test_top_at_risk_treats_equal_rounded_scores_as_ties(spark, tmp_path):
    scores = [("d", 0.9999), ("c", 0.9996), ("b", 0.8875), ("a", 0.1)]
    write_rows(tmp_path / "predictions.parquet", PREDICTIONS, scores)
    top_df = scoring.top_at_risk(spark, str(tmp_path), k=3).drop("scored_at")
    assert collect_rows(top_df) == [("c", 1.0), ("d", 1.0), ("b", 0.888)]


def test_loaded_models_match_fitted_model_scores(spark, awkward_dir):
    rows = training.model_roundtrip(spark, awkward_dir).collect()
    assert len(rows) == 2 * len(sql_by_person(awkward_dir, FEATURE_VIEW_SQL))
    assert (
        max(abs(row.fitted_probability - row.loaded_probability) for row in rows)
        < 1e-12
    )


def test_saved_scaling_params_reproduce_scaled_features(spark, small_dir, tmp_path):
    scaled_df = standard_scale(spark, small_dir, str(tmp_path))
    saved_params = Scaling.load(Warehouse(spark, str(tmp_path)))
    rescaled_df = saved_params.apply(Dataset.open(spark, small_dir).people).select(
        scaled_df.columns
    )
    assert_same_rows(collect_rows(rescaled_df), collect_rows(scaled_df))


@pytest.mark.parametrize("kind", [Logistic, Forest], ids=lambda kind: kind.name)
def test_fit_ignores_test_rows_partitioning_and_constant_features(
    spark, small_dir, kind
):
    dataset = Dataset.open(spark, small_dir)
    dataset = replace(dataset, people=dataset.people.withColumn("tenure", lit(0.1)))
    spend_with_outliers = when(col("split") == "test", 1e9).otherwise(
        col("total_spend")
    )
    perturbed = replace(
        dataset,
        people=dataset.people.withColumn(
            "total_spend", spend_with_outliers
        ).repartition(3),
    )

    models = kind.fit(dataset), kind.fit(perturbed)
    baseline_probs, perturbed_probs = (
        to_pandas_by_person(model.predict(dataset.people))[PROBABILITY_COL]
        for model in models
    )
    assert np.abs(baseline_probs - perturbed_probs).max() < 1e-6
    feature_weights = (
        models[0].importances.values() if kind is Forest else models[0].coefficients
    )
    assert list(feature_weights)[FEATURES.index("tenure")] == 0


def test_audit_detects_target_leakage_from_recency(spark, market_dir, quality_floor):
    rows_by_variant = {
        row.variant: row for row in studies.leakage_audit(spark, market_dir).collect()
    }
    leaky = rows_by_variant["with_recency"]
    baseline = rows_by_variant["without_recency"]
    assert (baseline.n_features, leaky.n_features, baseline.suspect_importance) == (
        6,
        7,
        None,
    )
    assert leaky.roc_auc >= 0.98 and leaky.suspect_importance > 0.5
    assert quality_floor <= baseline.roc_auc < 0.9


def test_cross_validation_uses_same_stratified_folds_for_both_models(
    spark, market_dir, people
):
    rows = (
        studies.churn_cross_validation(spark, market_dir)
        .orderBy("model", "fold")
        .collect()
    )
    active_counts, churned_counts = (
        [len(fold) for fold in np.array_split(range(n), 5)]
        for n in np.bincount(people[LABEL_COL])
    )
    folds = [
        (i + 1, active_counts[i] + churned_counts[i], churned_counts[i])
        for i in range(5)
    ]
    assert [row[:4] for row in rows] == [
        (m, *f) for m in ("forest", "logistic") for f in folds
    ]
    assert all(0.55 < row.roc_auc < 0.9 for row in rows)


def cross_validate_by_spend(spark, data_dir, monkeypatch, on_forest_fit):
    """Cross-validate on ten buyers, stubbing both models to rank them perfectly by spend."""
    shop = Tables()
    for i in range(5):
        shop.order(f"old{i}", f"gone{i}", "2020-01-01", [("2", "0")])
        shop.order(f"new{i}", f"here{i}", "2021-01-01", [("1", "0")])
    stub_model = Logistic(
        ["total_spend"], 0.0, Scaling({"total_spend": [0.0, 1.0]}), [1.0], 0.0
    )

    def fake_forest_fit(dataset):
        on_forest_fit()
        return stub_model

    monkeypatch.setattr(Logistic, "fit", lambda dataset: stub_model)
    monkeypatch.setattr(Forest, "fit", fake_forest_fit)
    actual_df = studies.churn_cross_validation(spark, shop.write(data_dir))
    expected = [
        (model, fold, 2, 1, 1.0)
        for model in ("forest", "logistic")
        for fold in range(1, 6)
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_forests_train_concurrently_when_memory_allows(spark, tmp_path, monkeypatch):
    cross_validate_by_spend(spark, tmp_path, monkeypatch, Barrier(5, timeout=30).wait)


def test_forests_train_sequentially_when_memory_is_limited(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        studies, "CACHED_ROWS_PER_CORE", 8 / spark.sparkContext.defaultParallelism
    )
    thread_ids = []
    cross_validate_by_spend(
        spark, tmp_path, monkeypatch, lambda: thread_ids.append(get_ident())
    )
    assert thread_ids == thread_ids[:1] * 5


def test_calibration_bins_holdout_scores_into_deciles(spark, market_dir, predictions):
    test_pdf = (
        predictions["forest"]
        .query("split == 'test'")
        .sort_values([PROBABILITY_COL, PERSON_ID_COL])
    )
    bins = [
        test_pdf.iloc[indices] for indices in np.array_split(range(len(test_pdf)), 10)
    ]
    expected = [
        (i, len(b), b[PROBABILITY_COL].mean(), b[LABEL_COL].sum())
        for i, b in enumerate(bins, 1)
    ]
    actual_df = studies.risk_calibration(spark, market_dir).drop("churn_rate")
    assert_same_rows(collect_rows(actual_df), expected, ordered=True)


def test_features_use_data_before_cutoff_and_labels_use_later_data(spark, tmp_path):
    cutoff = parse_datetime("2020-07-04 12:00")
    before_cutoff = parse_datetime("2020-07-04 11:59:59.999999")
    shop = Tables().order("last", "Z", "2020-12-31 12:00", status="canceled")
    shop.order("a1", "A", "2020-06-01", arrived=before_cutoff).order("a2", "A", cutoff)
    shop.order("b1", "B", "2020-06-01", arrived=cutoff).order("c1", "C", "2020-06-01")
    shop.order("d1", "D", "2020-06-01", arrived=before_cutoff).order(
        "d2", "D", "2020-08-01", items=[]
    )
    shop.order("d3", "D", before_cutoff, arrived="2020-07-09").order(
        "d4", "D", before_cutoff, [], arrived=before_cutoff
    )
    reviews = [("a1", 2, before_cutoff), ("a1", 5, cutoff), ("a1", 5, None)]
    reviews += [("d3", 1, before_cutoff), ("d4", 4, before_cutoff)]
    shop.add(
        REVIEWS,
        *(
            ("r", order_id, score, None, None, None, answered_at)
            for order_id, score, answered_at in reviews
        ),
    )
    features_df = history.point_in_time_features(spark, shop.write(tmp_path))
    assert_same_rows(
        collect_rows(features_df.drop("total_spend")),
        [(cutoff, "A", 1, 11.0, 0, 33, 2.0, 0), (cutoff, "D", 1, 11.0, 0, 33, 4.0, 1)],
    )


def test_backtest_learns_repurchase_signal_and_evaluates_all_buyers_out_of_time(
    spark, tmp_path
):
    shop = Tables()
    for i in range(200):
        is_repeat_buyer = i >= 150
        items = [(str(i % 7 + 50 * is_repeat_buyer), "0")]
        for day in ("2019-12-01", "2020-03-01", "2021-01-01")[
            : 3 if is_repeat_buyer else 1
        ]:
            shop.order(f"{day}-{i}", f"p{i}", day, items, arrived=day)
    rows = (
        backtest.churn_backtest(spark, shop.write(tmp_path)).orderBy("model").collect()
    )
    assert rows == [("forest", 200, 150, 1.0), ("logistic", 200, 150, 1.0)]


@pytest.mark.parametrize(
    "job",
    [
        studies.logistic_regression,
        studies.logistic_coefficients,
        studies.random_forest,
        studies.forest_importances,
        studies.leakage_audit,
        studies.churn_cross_validation,
        studies.risk_calibration,
        backtest.churn_backtest,
        training.train_churn_models,
        training.model_roundtrip,
        scoring.score_customers,
        scoring.revenue_at_risk,
        stream_risk_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_returns_no_rows_when_training_set_is_missing_a_class(spark, tmp_path, job):
    shop = Tables().order("o1", "A", "2020-01-01").order("o2", "B", "2021-01-01")
    assert job(spark, shop.write(tmp_path)).collect() == []


def test_roc_auc_accepts_custom_columns_and_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, -0.0), (0, 0.0), (1, None)]
    scored_df = spark.createDataFrame(rows, "truth int, guess double")
    assert collect_rows(area_under_roc(scored_df, "guess", label="truth")) == [
        (2, 3, 0.917)
    ]


def test_clusters_are_converged_ordered_and_have_lower_sse_than_segments(
    spark, market_dir
):
    points_pdf = to_pandas_by_person(rfm_clusters(spark, market_dir))
    buyers_pdf = sql_by_person(market_dir, RFM_SEGMENTS_SQL).dropna()
    expected_rfm = (
        buyers_pdf.recency_seconds / 86_400,
        np.log(buyers_pdf.frequency),
        np.log1p(buyers_pdf.monetary),
    )
    assert np.allclose(points_pdf[list(RFM_COLUMNS)], np.column_stack(expected_rfm))

    scaled_pdf = points_pdf[list(RFM_COLUMNS)] / points_pdf[list(RFM_COLUMNS)].std(
        ddof=0
    )
    centroids = scaled_pdf.groupby(points_pdf.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5] and centroids.r.is_monotonic_increasing
    )
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances.argmin(axis=1) + 1 == points_pdf.cluster_no
    ).mean() >= 0.99

    def compute_sse(groups):
        return (
            ((scaled_pdf - scaled_pdf.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_sse(points_pdf.cluster_no) <= compute_sse(buyers_pdf.segment)


@pytest.mark.parametrize("n_points", [1, 3, 5, 7])
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, n_points):
    shop = Tables()
    for i in range(3 * n_points):
        shop.order(f"o{i}", f"p{i}", datetime(2000 + 3 ** (i % n_points), 1, 1))
    points_pdf = to_pandas_by_person(rfm_clusters(spark, shop.write(tmp_path)))
    assert set(points_pdf.cluster_no) == set(range(1, min(n_points, 5) + 1))
    assert (points_pdf.groupby("r").cluster_no.nunique() == 1).all()
