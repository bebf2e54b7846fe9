"""Tests for jobs that score with saved models: output rows, accuracy and model validation."""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gridtally import cli
from gridtally.domain import (
    DEMAND_COLUMN,
    ACORN_GROUPS,
    FORECAST_START,
    TIER_WEATHER_FEATURES,
    TIERS,
)
from gridtally.errors import NotTrainedError, InvalidModelError
from gridtally.models.kernel import KernelRidge
from gridtally.models.linear import Ridge
from gridtally.models.saved import SavedRegressor
from gridtally.plans import forecasting, outlook
from gridtally.plans.demand_sql import DAILY_DEMAND
from gridtally.plans.features_sql import DAILY_FEATURES, TIER_DATASET
from gridtally.plans.forecasting_sql import BACKTEST_SAMPLES
from gridtally.plans.regression import build_default_regressors
from gridtally.plans.weather_sql import WEATHER_DAILY_MEAN
from gridtally.sources.outputs import Outputs
from tests.support import Broken, assert_same_rows, rmse, collect_sorted_rows, run_sql
from tests.tables import make_reading, rough_tables, write_tables


def test_demand_outlook_matches_saved_models_and_beats_naive_baselines(
    spark, sample_dir, tmp_path
):
    outlook_df = outlook.demand_outlook(spark, sample_dir, tmp_path)
    demand = (
        run_sql(DAILY_DEMAND, sample_dir)
        .to_pandas()
        .dropna(subset=DEMAND_COLUMN)
        .sort_values("day")
    )
    demand = demand.assign(
        last=demand[DEMAND_COLUMN], level=demand[DEMAND_COLUMN].rolling(48).mean()
    )
    joined = outlook_df.toPandas().merge(demand, left_on="origin_day", right_on="day")
    assert len(joined) == 7 * (len(demand) - 47)
    train, test, future = (
        joined[joined.split == split] for split in ("train", "test", "future")
    )
    n_labelled = len(demand) - 47 - np.arange(1, 8)
    assert (len(train), len(train) + len(test)) == (
        np.floor(n_labelled * 0.7).sum(),
        n_labelled.sum(),
    )
    baseline_rmse = min(
        rmse(test.actual_kwh, baseline)
        for baseline in (train.actual_kwh.mean(), test["last"])
    )
    assert rmse(test.actual_kwh, test.predicted_kwh) < baseline_rmse
    assert (
        len(future) == 28
        and ((future.predicted_kwh / future.level - 1).abs() <= 0.25).all()
    )

    served_df = outlook.demand_from_saved_models(spark, sample_dir, tmp_path)
    assert_same_rows(served_df, outlook_df.where("split = 'future'"))
    outputs = Outputs(spark, tmp_path)
    horizon_7 = test[test.horizon == 7]
    metrics = outputs.documents("outlook_scores").latest()
    assert metrics[6]["rmse"] == pytest.approx(
        rmse(horizon_7.actual_kwh, horizon_7.predicted_kwh)
    )
    for epoch in outputs.documents("horizon_7_history").latest():
        assert 0 < epoch["validation_mae"] ** 2 <= epoch["validation_mse"]


def test_outlook_accepts_cli_options_and_rerun_overwrites_export(spark, tmp_path):
    days = [date(2013, 1, day) for day in (1, 2, 4, 5, 9)]
    readings = [make_reading("a", day, float(day.day)) for day in days]
    input_dir = write_tables(tmp_path / "in", {"daily_readings": readings})
    for horizons in (["1"], ["2", "3"]):
        options = [
            "--lookback",
            "2",
            "--epochs",
            "3",
            "--train-share",
            "0.5",
            "--horizons",
        ]
        command = ["demand_outlook", input_dir, f"--output-dir={tmp_path}"]
        assert cli.main([*command, *options, *horizons]) == 0
    export_df = spark.read.csv(
        str(tmp_path / "demand_outlook.csv"), header=True, inferSchema=True
    )
    assert collect_sorted_rows(export_df.drop("predicted_kwh")) == [
        (days[1], 2, days[3], "train", 5),
        (days[2], 2, days[4], "test", 9),
        (days[3], 2, date(2013, 1, 10), "future", None),
        (days[4], 2, date(2013, 1, 11), "future", None),
    ]
    assert len(Outputs(spark, tmp_path).documents("horizon_2_history").latest()) == 3


def test_empty_input_returns_empty_outlook_and_backtest(spark, empty_dir):
    assert outlook.demand_outlook(spark, empty_dir).isEmpty()
    assert forecasting.forecast_backtest(spark, empty_dir).isEmpty()


def test_tiers_are_scored_for_days_with_and_without_readings(
    spark, sample_dir, tmp_path
):
    outlook_df = outlook.tier_outlook(spark, sample_dir, tmp_path)
    scored = outlook_df.toPandas().sort_values("day")
    weather = (
        run_sql(WEATHER_DAILY_MEAN, sample_dir)
        .to_pandas()
        .dropna(subset=list(TIER_WEATHER_FEATURES))
    )
    days = weather.day[weather.day >= FORECAST_START]
    assert sorted(zip(scored.day, scored.acorn_grouped)) == sorted(
        (d, g) for d in days for g in ACORN_GROUPS
    )

    dataset = run_sql(TIER_DATASET, sample_dir).to_pandas().sort_values("day")
    timestamped = (
        table.assign(at=pd.to_datetime(table.day)) for table in (scored, dataset)
    )
    joined = pd.merge_asof(
        *timestamped, on="at", by="acorn_grouped", suffixes=("", "_known")
    )
    assert (joined.num_active_households == joined.num_active_households_known).all()
    metered = joined[joined.day == joined.day_known]
    assert joined.actual_tier.count() == len(metered) < len(joined)
    assert list(metered.actual_tier) == [
        TIERS[level] for level in metered.consumption_level
    ]
    assert (metered.season == metered.season_known).all()
    assert (metered.is_holiday == metered.is_holiday_known).all()
    assert list(scored.predicted_tier) == [
        TIERS[np.argmax(probs)] for probs in scored.probabilities
    ]
    assert (metered.actual_tier == metered.predicted_tier).mean() > 0.45

    model_dir = tmp_path / "outlook_classifier"
    assert_same_rows(
        outlook.tiers_from_saved_model(spark, sample_dir, model_dir), outlook_df
    )
    export_df = spark.read.csv(str(tmp_path / "tier_outlook.csv"), header=True)
    assert (export_df.count(), export_df.columns) == (
        len(scored),
        outlook_df.drop("probabilities").columns,
    )


def test_reloaded_regressors_reproduce_original_predictions(
    spark, sample_dir, tmp_path
):
    regressors = {
        **build_default_regressors(),
        "Kernel": KernelRidge(),
        "Broken": Broken(),
    }
    scored = outlook.saved_regressor_predictions(
        spark, sample_dir, tmp_path, regressors
    ).toPandas()
    np.testing.assert_allclose(
        scored.reloaded_kwh, scored.predicted_kwh, equal_nan=False
    )
    assert Outputs(spark, tmp_path).documents("failed_regressors").latest() == {
        "Broken": "no luck"
    }
    assert set(scored.model_type) == set(regressors) - {"Broken"}
    days = (
        run_sql(WEATHER_DAILY_MEAN, sample_dir)
        .to_pandas()
        .dropna(subset="temperature_high")
        .day
    )
    demand_by_day = (
        run_sql(DAILY_FEATURES, sample_dir)
        .to_pandas()
        .groupby("day")[DEMAND_COLUMN]
        .max()
    )
    for name, group in scored.groupby("model_type"):
        assert sorted(group.day) == sorted(days) and group.actual_kwh.isna().any()
        np.testing.assert_allclose(group.actual_kwh, group.day.map(demand_by_day))
        mse = ((group.actual_kwh - group.predicted_kwh) ** 2).mean()
        assert name == "Lasso" or 1 - mse / group.actual_kwh.var(ddof=0) > 0.2
    served_df = outlook.predict_with_saved_regressor(
        spark, sample_dir, tmp_path / "regressors/KNN"
    )
    expected = scored[scored.model_type == "KNN"].sort_values("day").predicted_kwh
    np.testing.assert_allclose(
        served_df.toPandas().sort_values("day").predicted_kwh, expected
    )


def test_saved_regressor_rejects_untrained_model():
    with pytest.raises(NotTrainedError):
        SavedRegressor(Ridge(), ["x"], {})


def test_serving_requires_valid_one_step_ahead_model(spark, rough_dir, tmp_path):
    forecasting.train_household_model(spark, rough_dir, tmp_path)
    files_before = sorted(tmp_path.rglob("*"))
    forecast_df = forecasting.forecast_from_saved_model(
        spark, rough_dir, tmp_path / "serving_model"
    )
    assert (
        np.mean(
            collect_sorted_rows(
                forecast_df, "abs(predicted_kwh / recent_mean - 1) <= 0.3"
            )
        )
        >= 0.8
    )
    with pytest.raises(FileNotFoundError):
        forecasting.forecast_from_saved_model(spark, rough_dir, tmp_path / "missing")
    assert sorted(tmp_path.rglob("*")) == files_before

    model = Outputs(spark, tmp_path).documents("serving_model").latest()
    overrides = [
        {"channels": [DEMAND_COLUMN]},
        {"lookback": {"length": 24, "horizon": 3}},
        {"ranges": 1},
    ]
    # These model files are intentionally invalid.
    payloads = [
        *(json.dumps(model | override) for override in overrides),
        json.dumps(model)[:-40],
        "{}",
    ]
    for index, payload in enumerate(payloads):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "00000001.json").write_text(payload)
        with pytest.raises(InvalidModelError):
            forecasting.forecast_from_saved_model(
                spark, rough_dir, tmp_path / str(index)
            )


def test_quarterly_backtest_beats_last_value_baseline(spark, sample_dir, tmp_path):
    backtest = forecasting.forecast_backtest(spark, sample_dir, tmp_path).toArrow()
    assert_same_rows(
        backtest.drop_columns("predicted_kwh"), run_sql(BACKTEST_SAMPLES, sample_dir)
    )
    model_rmse = rmse(backtest["actual_kwh"], backtest["predicted_kwh"])
    assert model_rmse < rmse(backtest["actual_kwh"], backtest["last_kwh"])
    metrics = pd.DataFrame(
        Outputs(spark, tmp_path).documents("backtest_scores").latest()
    )
    assert np.average(metrics.mse, weights=metrics.samples) == pytest.approx(
        model_rmse**2
    )


def test_backtest_does_not_leak_future_readings(spark, rough_dir, tmp_path):
    cutoff = date(2013, 8, 15)
    modified_readings = [
        (
            row | {"energy_sum": 2 * row["energy_sum"]}
            if row["energy_sum"] and (row["day"] or date.min) >= cutoff
            else row
        )
        for row in rough_tables()["daily_readings"]
    ]
    before_df, after_df = (
        forecasting.forecast_backtest(spark, input_dir).drop("actual_kwh")
        for input_dir in (
            rough_dir,
            write_tables(tmp_path, {"daily_readings": modified_readings}),
        )
    )
    cutoff_filter = f"target_day < '{cutoff + timedelta(1)}'"
    assert_same_rows(after_df.where(cutoff_filter), before_df.where(cutoff_filter))
