"""Test forecasts against naive baselines on held-out days, model persistence and restarts."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from gridtally.domain import DEMAND_COLUMN
from gridtally.errors import NoTrainingDataError, NotTrainedError
from gridtally.models.analogues import SearchConfig, nearest_windows
from gridtally.models.forecaster import Forecaster, best_model, train_forecaster
from gridtally.operators.series import NEXT_DAY, LookbackConfig, PackedSeries
from gridtally.plans import forecasting
from gridtally.plans.baselines_sql import FORECAST_BASELINE_RESIDUALS
from gridtally.plans.common_sql import WITH_COMMON
from gridtally.plans.features_sql import DAILY_FEATURES
from gridtally.plans.preparation import STEP_CHANNELS
from gridtally.plans.preparation_sql import HOUSEHOLD_LOOKBACK_WINDOWS
from gridtally.sources.outputs import Documents, Outputs
from tests.support import (
    assert_same_rows,
    assert_early_stopping,
    rmse,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import make_reading, rough_tables, write_tables

LATEST_WINDOWS = f"""{WITH_COMMON}
SELECT lclid, max(day) AS last_day, list(kwh ORDER BY day)[-24:] AS inputs
FROM series GROUP BY lclid HAVING count(*) >= 24 ORDER BY lclid"""


def make_series(spark, **households) -> PackedSeries:
    rows = [
        (lclid, date(2012, 1, 1) + timedelta(n), float(kwh))
        for lclid, values in households.items()
        for n, kwh in enumerate(values)
    ]
    daily_df = spark.createDataFrame(rows, "lclid string, day date, kwh double")
    return PackedSeries.pack(daily_df, ["kwh"], by=["lclid"]).materialized()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (forecasting.forecast_next_day, "next_day"),
        (forecasting.forecast_multivariate, "multivariate"),
    ],
)
def test_next_day_forecasts_beat_naive_baselines(
    spark, sample_dir, tmp_path, job, name
):
    features = (
        run_sql(DAILY_FEATURES, sample_dir)
        .to_pandas()
        .dropna(subset=list(STEP_CHANNELS))
    )
    demand = features.sort_values("day")[DEMAND_COLUMN].to_numpy()
    rows = job(spark, sample_dir, tmp_path).toPandas().sort_values("sample_no")
    n_train = len(rows) * 4 // 5
    np.testing.assert_allclose(rows.actual_kwh, demand[24:])
    assert list(rows.split) == ["train"] * n_train + ["test"] * (len(rows) - n_train)
    actual = demand[24 + n_train :]
    test_rmse = rmse(actual, rows.predicted_kwh[n_train:])
    assert test_rmse < rmse(actual, demand[24 : 24 + n_train].mean())
    assert test_rmse < rmse(actual, demand[23 + n_train : -1])
    outputs = Outputs(spark, tmp_path)
    assert outputs.documents(f"{name}_scores").latest()["rmse"] == pytest.approx(
        test_rmse
    )
    model = Forecaster.load(outputs.documents(f"{name}_model"))
    channels = features[list(model.channels)].astype(float)
    np.testing.assert_allclose(
        model.ranges, np.column_stack([channels.min(), channels.max()])
    )
    assert np.all(model.weights)


def test_three_day_export_beats_mean_and_last_value_baselines(
    spark, sample_dir, tmp_path
):
    forecasts = forecasting.forecast_three_days_export(
        spark, sample_dir, tmp_path
    ).toArrow()
    baseline = run_sql(FORECAST_BASELINE_RESIDUALS, sample_dir)
    common_columns = ["day", "actual_kwh", "split"]
    assert_same_rows(forecasts.select(common_columns), baseline.select(common_columns))
    rows = forecasts.to_pandas()
    naive = baseline.to_pandas().query("split == 'test'")
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    test_rmse = rmse(test.actual_kwh, test.predicted_kwh)
    assert test_rmse < min(
        rmse(test.actual_kwh, train.actual_kwh.mean()), rmse(naive.residual, 0)
    )
    scores = Outputs(spark, tmp_path).documents("three_days_scores").latest()
    assert scores["rmse"] == pytest.approx(test_rmse)
    (csv_file,) = (tmp_path / "forecast_three_days_export.csv").glob("*.csv")
    assert csv_file.read_text().startswith("day,actual_kwh,predicted_kwh,split\n")


def test_residuals_include_value_range_per_split(spark, rough_dir):
    rows = forecasting.forecast_residuals(spark, rough_dir).toPandas()
    assert len(rows) == len(run_sql(FORECAST_BASELINE_RESIDUALS, rough_dir))
    np.testing.assert_allclose(rows.residual, rows.actual_kwh - rows.predicted_kwh)
    for _, group in rows.groupby("split"):
        values = group[["actual_kwh", "predicted_kwh"]].to_numpy()
        assert set(zip(group.range_low, group.range_high)) == {
            (values.min(), values.max())
        }


def test_comparison_scores_all_forecasters_on_same_test_set(spark, rough_dir):
    scores = (
        forecasting.forecast_comparison(spark, rough_dir)
        .toPandas()
        .set_index("forecaster")
    )
    rows = (
        forecasting.forecast_next_day(spark, rough_dir)
        .toPandas()
        .sort_values("sample_no")
    )
    test = rows.assign(before=rows.actual_kwh.shift()).query("split == 'test'")
    assert list(scores.n_test) == [len(test)] * 3
    assert scores.rmse["next_day"] == pytest.approx(
        rmse(test.actual_kwh, test.predicted_kwh)
    )
    assert scores.rmse["last_value"] == pytest.approx(
        rmse(test.actual_kwh, test.before)
    )


@pytest.fixture(scope="module", params=["rough_dir", "sample_dir"])
def households(request):
    """Return the input directory, all household samples and each household's latest window."""
    input_dir = request.getfixturevalue(request.param)
    samples = run_sql(
        f"{HOUSEHOLD_LOOKBACK_WINDOWS} ORDER BY lclid, target_day", input_dir
    )
    return (
        input_dir,
        samples.to_pandas(),
        run_sql(LATEST_WINDOWS, input_dir).to_pandas(),
    )


def test_global_household_model_beats_last_value_baseline(spark, households, tmp_path):
    input_dir, samples, _ = households
    rows = (
        forecasting.household_forecast(spark, input_dir, tmp_path).toArrow().to_pandas()
    )
    rows = rows.sort_values(["lclid", "target_day"])
    np.testing.assert_allclose(rows.actual_kwh, samples.target_kwh)
    np.testing.assert_allclose(rows.last_kwh, np.stack(samples.inputs)[:, -1])
    assert list(rows.split) == list(samples.split.replace("validation", "train"))
    test = rows[rows.split == "test"]
    assert np.isfinite(rows.predicted_kwh).all()
    assert rmse(test.actual_kwh, test.predicted_kwh) < rmse(
        test.actual_kwh, test.last_kwh
    )
    scores = Outputs(spark, tmp_path).documents("household_scores").latest()
    assert scores["rmse"] == pytest.approx(rmse(test.actual_kwh, test.predicted_kwh))


def test_lookback_horizon_train_share_and_epochs_are_configurable(
    spark, rough_dir, tmp_path
):
    settings = {"lookback": 5, "horizon": 7, "train_share": 0.5, "epochs": 2}
    rows = forecasting.forecast_next_day(
        spark, rough_dir, tmp_path, **settings
    ).toPandas()
    features = (
        run_sql(DAILY_FEATURES, rough_dir)
        .to_pandas()
        .dropna(subset=list(STEP_CHANNELS))
    )
    assert sorted(rows.day) == sorted(features.day)[11:]
    assert (rows.split == "train").sum() == len(rows) // 2
    assert len(Outputs(spark, tmp_path).documents("next_day_history").latest()) == 2


def test_reloaded_model_reproduces_forecasts(spark, households, tmp_path):
    input_dir, _, latest = households
    scored_df = forecasting.saved_model_scoring(spark, input_dir, tmp_path)
    served_df = forecasting.forecast_from_saved_model(
        spark, input_dir, tmp_path / "serving_model"
    )
    assert_same_rows(served_df, scored_df.select(served_df.columns))
    rows = scored_df.toPandas().sort_values("lclid")
    assert list(zip(rows.lclid, rows.last_day)) == list(
        zip(latest.lclid, latest.last_day)
    )
    np.testing.assert_allclose(rows.recent_mean, np.stack(latest.inputs).mean(axis=1))
    assert list(rows.reloaded_kwh) == list(rows.predicted_kwh)
    assert ((rows.predicted_kwh / rows.recent_mean - 1).abs() <= 0.3).mean() >= 0.8


def test_training_resumes_and_reports_correct_metrics(
    spark, households, tmp_path, monkeypatch
):
    input_dir, samples, _ = households
    uninterrupted_df = forecasting.forecast_training_history(spark, input_dir)
    original_add = Documents.add

    def add_or_fail(self, document):
        if len(list(tmp_path.glob("household_epochs/*.json"))) == 3:
            raise RuntimeError("stopped by the test")
        original_add(self, document)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Documents, "add", add_or_fail)
        forecasting.forecast_training_history(spark, input_dir, tmp_path)
    resumed_df = forecasting.forecast_training_history(spark, input_dir, tmp_path)
    assert_same_rows(resumed_df, uninterrupted_df)

    history = resumed_df.toPandas()
    assert len(list(tmp_path.glob("household_epochs/*.json"))) == len(history)
    assert_early_stopping(history, "validation_mse", limit=50, patience=10)
    best_epoch = history[history.is_best].iloc[0]
    saved_model = Forecaster.load(Outputs(spark, tmp_path).documents("household_model"))
    weights, intercept = saved_model.unscaled()
    for split in ("train", "validation"):
        split_samples = samples[samples.split == split]
        errors = (
            np.stack(split_samples.inputs) @ weights
            + intercept
            - split_samples.target_kwh
        )
        assert best_epoch[f"n_{split}"] == len(split_samples)
        assert best_epoch[f"{split}_mse"] == pytest.approx((errors**2).mean())
        assert best_epoch[f"{split}_mae"] == pytest.approx(errors.abs().mean())
        assert best_epoch[f"{split}_mse"] < split_samples.target_kwh.var(ddof=0)


def test_training_restarts_when_cutoff_or_readings_change(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", rough_tables())
    cutoff = date(2013, 12, 1)
    forecasting.forecast_training_history(spark, input_dir, tmp_path)
    for part in (1, 2):
        rerun_df = forecasting.forecast_training_history(
            spark, input_dir, tmp_path, cutoff
        )
        expected_df = forecasting.forecast_training_history(
            spark, input_dir, cutoff=cutoff
        )
        assert_same_rows(rerun_df, expected_df)
        write_tables(
            tmp_path / "in",
            {"daily_readings": [make_reading("rich", cutoff, 90.0)]},
            part,
        )


def test_training_and_scoring_use_same_samples(spark):
    daily_df = spark.range(80).selectExpr(
        "DATE '2013-01-01' + int(id) AS day", "sin(id * id) AS y"
    )
    series = PackedSeries.pack(daily_df.selectExpr("*", "day(day) AS x"), ["x", "y"])
    lookback = LookbackConfig(
        length=4, horizon=3, held_back=2, train_share=0.7, fit_share=0.8
    )
    last_epoch = train_forecaster(series, lookback)[-1]
    rows = last_epoch.model.predict(series.samples(lookback)).toPandas()
    mse = ((rows.predicted_kwh - rows.target) ** 2).groupby(rows.split).mean()
    assert (last_epoch.train_mse, last_epoch.validation_mse) == pytest.approx(
        (mse.train, mse.validation)
    )


def test_held_out_samples_do_not_leak_into_training(spark):
    shared_history = np.append([0, 20], 10 + np.random.default_rng(0).normal(size=110))
    lookback = NEXT_DAY.with_validation()
    models = [
        best_model(
            train_forecaster(
                make_series(spark, a=[*shared_history, *[test_kwh] * 12]), lookback
            )
        )
        for test_kwh in (3, 17)
    ]
    assert models[0] == models[1]


def test_constant_series_is_forecast_exactly_and_short_series_raises(spark):
    series = make_series(spark, a=[2.5] * 60)
    model = best_model(train_forecaster(series, NEXT_DAY.with_validation()))
    assert collect_sorted_rows(model.predict(series.latest(24)), "predicted_kwh") == [
        (pytest.approx(2.5),)
    ]
    with pytest.raises(NoTrainingDataError):
        train_forecaster(make_series(spark, a=range(24)), NEXT_DAY)


def test_untrained_model_raises_on_predict_evaluate_and_save(spark, tmp_path):
    model = Forecaster(NEXT_DAY, ["kwh"], [(0, 1)])
    for method in (model.predict, model.evaluate):
        with pytest.raises(NotTrainedError):
            method(spark.range(1))
    with pytest.raises(NotTrainedError):
        model.save(Outputs(spark, tmp_path).documents("model"))
    assert not list(tmp_path.iterdir())


def test_similar_windows_are_valid_approximate_nearest_neighbours(spark, households):
    input_dir, samples, latest = households
    windows = np.stack(samples.inputs)
    queries = latest.set_index("lclid").inputs
    matches = forecasting.similar_window_forecast(spark, input_dir).toPandas()
    candidates = samples.rename(
        columns={"lclid": "match_lclid", "target_day": "match_day"}
    )
    matches = matches.merge(candidates, on=["match_lclid", "match_day"]).sort_values(
        "place"
    )
    assert set(matches.lclid) == set(latest.lclid)
    assert not matches.duplicated(["lclid", "match_lclid", "match_day"]).any()
    np.testing.assert_allclose(matches.match_kwh, matches.target_kwh)
    squared_norms = (windows**2).sum(axis=1)
    within_tolerance = []
    for lclid, group in matches.groupby("lclid"):
        query = queries[lclid]
        assert (
            list(group.place) == [1, 2, 3, 4, 5]
            and group.distance.is_monotonic_increasing
        )
        true_distances = np.linalg.norm(np.stack(group.inputs) - query, axis=1)
        np.testing.assert_allclose(group.distance, true_distances)
        np.testing.assert_allclose(group.predicted_kwh, group.match_kwh.mean())
        exact_neighbours = windows[
            np.argpartition(squared_norms - 2 * (windows @ query), 5)[:5]
        ]
        best_mean_distance = np.linalg.norm(exact_neighbours - query, axis=1).mean()
        within_tolerance.append(group.distance.mean() <= 1.25 * best_mean_distance)
    assert np.mean(within_tolerance) >= 0.9


def test_nearest_windows_returns_all_candidates_when_fewer_than_k(spark):
    series = make_series(spark, long=range(27), just=[500] * 24, short=range(23))
    assert collect_sorted_rows(
        nearest_windows(series), "lclid", "place", "match_kwh"
    ) == [(lclid, rank, 27 - rank) for lclid in ("just", "long") for rank in (1, 2, 3)]


def test_nearest_windows_is_batch_and_partition_invariant_and_handles_duplicates(spark):
    rng = np.random.default_rng(0)
    households = {f"h{n}": np.round(rng.gamma(9, 1, 200) * 8) / 8 for n in range(40)}
    households |= {f"flat{n}": np.full(200, 9.0) for n in range(20)}

    def search(batch_size: int, num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return collect_sorted_rows(
            nearest_windows(
                make_series(session, **households), SearchConfig(bucket_size=128)
            )
        )

    matches = search(10_000, 2)
    assert matches == search(7, 5) and len(matches) == 5 * len(households)
    windows = np.vstack(
        [sliding_window_view(values[:-1], 24) for values in households.values()]
    )
    within_tolerance = [
        np.mean([row[-1] for row in matches if row[0] == lclid])
        <= 1.25 * np.sort(np.linalg.norm(windows - values[-24:], axis=1))[:5].mean()
        for lclid, values in households.items()
    ]
    assert np.mean(within_tolerance[:40]) >= 0.9 and all(within_tolerance[40:])
