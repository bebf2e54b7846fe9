"""Tests that compare regressors with brute-force results and a linear baseline on held-out data."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from gridtally.catalog import JOBS
from gridtally.concurrency import run_concurrently
from gridtally.domain import DEMAND_COLUMN
from gridtally.models.linear import Lasso, LeastSquares, Ridge
from gridtally.models.metrics_log import MetricsLog
from gridtally.models.mllib import MllibRegressor
from gridtally.models.neighbours import NearestNeighbours
from gridtally.models.samples import Samples, predict
from gridtally.models.trees import GradientBoosting, RandomForest
from gridtally.plans import regression
from gridtally.plans.features_sql import DAILY_FEATURES
from gridtally.plans.regression_sql import READING_SAMPLES
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from tests.support import Broken, assert_same_rows, rmse, collect_sorted_rows, run_sql
from tests.tables import make_reading, rough_tables, write_tables

FEATURES = list(regression.READING_FEATURES)


@pytest.fixture(scope="module", params=["rough_dir", "sample_dir"])
def problem(request):
    """Return the input directory, standardised features, centred labels and label mean."""
    input_dir = request.getfixturevalue(request.param)
    samples = run_sql(READING_SAMPLES, input_dir).to_pandas()
    x = samples[FEATURES].to_numpy(float)
    y = samples.energy_sum.to_numpy()
    return input_dir, (x - x.mean(axis=0)) / x.std(axis=0), y - y.mean(), y.mean()


def coefficients_by_alpha(fits_df) -> pd.DataFrame:
    return fits_df.toPandas().pivot(index="alpha", columns="term", values="coefficient")


def test_linear_fit_matches_numpy_least_squares(spark, problem):
    input_dir, x, y, y_mean = problem
    fit = regression.linear_fit(spark, input_dir).toPandas().set_index("term")
    expected = [y_mean, *np.linalg.lstsq(x, y)[0]]
    np.testing.assert_allclose(
        fit.coefficient[["intercept", *FEATURES]], expected, atol=1e-9
    )
    assert set(fit.samples) == {len(y)}


def test_ridge_fit_matches_closed_form_solution(spark, problem):
    input_dir, x, y, y_mean = problem
    fits = coefficients_by_alpha(regression.ridge_fit(spark, input_dir))
    assert list(fits.index) == [1, 100, 10000]
    for alpha, fit in fits.iterrows():
        expected = np.linalg.solve(x.T @ x + alpha * np.eye(5), x.T @ y)
        np.testing.assert_allclose(
            fit[["intercept", *FEATURES]], [y_mean, *expected], atol=1e-9
        )


def test_lasso_fit_satisfies_kkt_conditions(spark, problem):
    input_dir, x, y, _ = problem
    fits = coefficients_by_alpha(regression.lasso_fit(spark, input_dir))[FEATURES]
    assert list(fits.index) == [0.01, 0.1, 1] and (fits.loc[1] == 0).any()
    for alpha, weights in zip(fits.index, fits.to_numpy()):
        neg_gradient = x.T @ (y - x @ weights) / len(y)
        active = weights != 0
        np.testing.assert_allclose(
            neg_gradient[active], alpha * np.sign(weights[active]), atol=1e-9
        )
        assert (np.abs(neg_gradient[~active]) <= alpha).all()


@pytest.mark.parametrize(
    "job", [regression.linear_fit, regression.lasso_fit, regression.knn_regression]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_collinear_features_share_weight_and_constant_feature_has_zero_weight(spark):
    columns = (
        "id AS a",
        "5 * id AS b",
        "0.1D AS c",
        "2D * id AS y",
        "'train' AS split",
    )
    df = spark.range(9).selectExpr(*columns)
    model = Samples.of(df, list("abc"), "y").fit(LeastSquares())
    assert model.coefficients == pytest.approx([np.std(range(9)), np.std(range(9)), 0])
    unseen_df = spark.sql(
        "SELECT * FROM VALUES (20, 100, 0.1D), (1, NULL, 0.1D) AS fresh(a, b, c)"
    )
    assert collect_sorted_rows(predict(model, unseen_df, "abc"), "prediction") == [
        (pytest.approx(40),),
        (None,),
    ]


def test_unscaled_features_are_penalised_in_original_units(spark):
    df = spark.range(2).selectExpr("4 * id AS x", "12D * id AS y", "'train' AS split")
    samples = Samples.of(df, ["x"], "y", standardize=False)
    assert samples.fit(Ridge(alpha=4.0)).coefficients == [pytest.approx(24 / (8 + 4))]
    assert samples.fit(Lasso(alpha=2.0)).coefficients == [pytest.approx((12 - 2) / 4)]


def test_gradient_boosting_scales_residual_correction_by_learning_rate(spark):
    df = spark.range(4).selectExpr("id % 2 AS a", "id div 2 AS b", "'train' AS split")
    samples = Samples.of(df.selectExpr("*", "100D * a + 2 * b AS y"), ["a", "b"], "y")
    scored_df = samples.score(samples.fit(GradientBoosting(trees=2, depth=1, rate=0.1)))
    predictions = [row[0] for row in collect_sorted_rows(scored_df, "prediction")]
    assert predictions == pytest.approx([0.9, 1.1, 100.9, 101.1])


def test_gradient_boosting_matches_mllib(spark):
    columns = ("id % 7 AS a", "id % 11 AS b", "sin(id % 7) * (id % 11) + sin(id) AS y")
    df = spark.range(500, numPartitions=1).selectExpr(*columns, "'train' AS split")
    samples = Samples.of(df, ["a", "b"], "y")
    # Halve the step size: MLlib fits each tree to the loss gradient, which is twice the residual.
    mllib_gbt = MllibRegressor(GBTRegressor(maxIter=4, maxDepth=3, stepSize=0.05))
    assert_same_rows(
        *(samples.score(samples.fit(x)) for x in (GradientBoosting(trees=4), mllib_gbt))
    )


def test_random_forest_bootstraps_rows_not_distinct_feature_vectors(spark):
    def fit_and_predict(num_rows: int) -> list[float]:
        columns = ("id % 4 AS x", "IF(id % 4 = 3, 100D, 0D) AS y", "'train' AS split")
        samples = Samples.of(spark.range(num_rows).selectExpr(*columns), ["x"], "y")
        scored_df = (
            samples.score(samples.fit(RandomForest()))
            .select("x", "prediction")
            .distinct()
        )
        return [prediction for _, prediction in collect_sorted_rows(scored_df)]

    assert fit_and_predict(4000) == pytest.approx([0, 0, 0, 100])
    assert fit_and_predict(4)[3] == pytest.approx(100 * (1 - 1 / math.e), abs=15)


def test_duplicates_do_not_skew_split_ratio_or_reassign_other_rows(
    spark, rough_dir, tmp_path
):
    def load_and_split(input_dir: str) -> Samples:
        inputs = Inputs(spark, input_dir)
        return regression.split_readings(
            regression.build_reading_samples(inputs.readings, inputs)
        )

    readings = (
        rough_tables()["daily_readings"]
        + [make_reading("rich", date(2014, 2, 2), 3.0)] * 1000
    )
    samples = load_and_split(
        write_tables(tmp_path, {**rough_tables(), "daily_readings": readings})
    )
    is_duplicate = "energy_sum = 3 AND lclid = 'rich'"
    assert samples.rows.where(is_duplicate).count() == 1000
    assert 0.17 <= samples.n_test / (samples.n_train + samples.n_test) <= 0.23
    assert_same_rows(
        samples.rows.where(f"NOT ({is_duplicate})"), load_and_split(rough_dir).rows
    )


def mae(actual, predicted) -> float:
    return float(np.mean(np.abs(actual - predicted)))


FLEXIBLE_MODELS = {
    "forest_regression": rmse,
    "boosted_regression": rmse,
    "network_regression": rmse,
    "kernel_regression": mae,
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Run the slow training jobs concurrently; each future holds a job's output and metrics log."""

    def run_job(name, output_dir):
        result = JOBS[name](spark, sample_dir, output_dir).toArrow().to_pandas()
        return result, MetricsLog(Outputs(spark, output_dir)).read()

    job_names = [*FLEXIBLE_MODELS, "regressor_comparison"]
    jobs = {
        name: partial(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    return run_concurrently(spark, jobs)


@pytest.mark.parametrize(("name", "error"), list(FLEXIBLE_MODELS.items()))
def test_nonlinear_models_beat_linear_baseline_and_log_metrics(
    trained, sample_dir, name, error
):
    scored, log_df = trained[name].result()
    assert len(scored) == len(run_sql(READING_SAMPLES, sample_dir))
    assert np.isfinite(scored.predicted_kwh).all()
    assert (scored.groupby(FEATURES).predicted_kwh.nunique() == 1).all()
    train, test = (
        scored[scored.split == split].assign(one=1) for split in ("train", "test")
    )
    assert 0.17 <= len(test) / len(scored) <= 0.23
    baseline_weights = np.linalg.lstsq(train[["one", *FEATURES]], train.energy_sum)[0]
    baseline_error = error(test.energy_sum, test[["one", *FEATURES]] @ baseline_weights)
    assert error(test.energy_sum, test.predicted_kwh) < baseline_error
    (entry,) = log_df.collect()
    assert entry.model_type == name
    assert entry.rmse == pytest.approx(
        rmse(test.energy_sum, test.predicted_kwh), abs=1e-4
    )


def test_random_forest_predictions_stay_within_training_label_range(trained):
    scored, _ = trained["forest_regression"].result()
    train_labels = scored.energy_sum[scored.split == "train"]
    assert scored.predicted_kwh.between(train_labels.min(), train_labels.max()).all()


def test_knn_matches_brute_force_search(spark, problem):
    scored = regression.knn_regression(spark, problem[0]).toArrow().to_pandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert len(scored) == len(problem[1])
    assert train.predicted_kwh.isna().all() and train.farthest.isna().all()
    scale = train[FEATURES].std(ddof=0).to_numpy()
    # For duplicate feature vectors, the five lowest and five highest labels bound the mean.
    by_features = train.sort_values("energy_sum").groupby(FEATURES)
    train = train.loc[by_features.head(5).index.union(by_features.tail(5).index)]
    points = train[FEATURES].to_numpy(float)
    labels = train.energy_sum.to_numpy()
    predictions = (
        test[[*FEATURES, "predicted_kwh", "farthest"]].drop_duplicates().to_numpy(float)
    )
    for *point, predicted, kth_distance in predictions:
        distances = np.linalg.norm((points - point) / scale, axis=1)
        assert kth_distance == pytest.approx(np.partition(distances, 4)[4])
        closer = labels[distances < kth_distance - 1e-9]
        tied = np.sort(labels[abs(distances - kth_distance) <= 1e-9])
        n_remaining = 5 - len(closer)
        remaining_sum = 5 * predicted - closer.sum()
        assert (
            tied[:n_remaining].sum() - 1e-9
            <= remaining_sum
            <= tied[-n_remaining:].sum() + 1e-9
        )


def test_knn_uses_all_training_samples_when_fewer_than_k(spark):
    columns = ("double(id) AS x", "id AS y", "IF(id = 3, 'test', 'train') AS split")
    df = spark.range(4).selectExpr(*columns)
    samples = Samples.of(df, ["x"], "y")
    scored_df = samples.score(samples.fit(NearestNeighbours(axis="x"))).where(
        "split = 'test'"
    )
    assert collect_sorted_rows(scored_df, "prediction", "farthest") == [
        (1, pytest.approx(3 / np.std([0, 1, 2])))
    ]


def test_default_regressors_use_same_train_test_split(trained, sample_dir):
    metrics, log_df = trained["regressor_comparison"].result()
    daily_features = run_sql(DAILY_FEATURES, sample_dir).to_pandas()
    n_samples = len(daily_features.dropna(subset=[DEMAND_COLUMN, "temperature_high"]))
    assert list(metrics.model_type) == list(regression.build_default_regressors())
    assert set(zip(metrics.n_train + metrics.n_test, metrics.n_test)) == {
        (n_samples, math.ceil(n_samples / 5))
    }
    np.testing.assert_allclose(metrics.rmse**2, metrics.mse)
    np.testing.assert_allclose(
        metrics.mse / (1 - metrics.r2), metrics.mse[0] / (1 - metrics.r2[0])
    )
    assert (metrics.r2[metrics.model_type != "Lasso"] > 0.2).all()
    v1_log_df = log_df.where("data_schema_version = '1.0'")
    joined = metrics.merge(v1_log_df.toPandas(), on="model_type")
    np.testing.assert_allclose(joined.mse_y, metrics.mse.round(4))


def test_failed_model_is_reported_and_rerun_adds_no_log_rows(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        metrics_df = regression.regressor_comparison(
            spark, rough_dir, tmp_path, {"Broken": Broken(), "Ridge": Ridge()}
        )
    assert collect_sorted_rows(metrics_df, "model_type", "mse IS NULL") == [
        ("Broken", True),
        ("Ridge", False),
    ]
    outputs = Outputs(spark, tmp_path)
    assert outputs.documents("comparison_notes").latest() == {
        "skipped_features": ["acorn_grouped", "stdortou"],
        "failed_models": {"Broken": "no luck"},
    }
    assert MetricsLog(outputs).read().count() == len(rough_tables()["prior_metrics"])
