"""Forecasting jobs for overall demand and individual households.

Samples are split chronologically. The last 10% of the training samples is the validation set for
early stopping, so the test samples never influence a model's weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, HISTORY_END
from gridtally.errors import InvalidModelError
from gridtally.functions.expressions import all_not_null, create_literal_df, over
from gridtally.models.analogues import nearest_windows
from gridtally.models.forecaster import (
    MAX_EPOCHS,
    STOPPING,
    EpochResult,
    Forecaster,
    mean_absolute_errors,
    best_model,
    train_quarterly_forecasters,
    train_forecaster,
    linear_forecast_expr,
)
from gridtally.operators.demand import compute_overall_demand
from gridtally.operators.evaluation import compute_regression_metrics, with_residuals
from gridtally.operators.merges import union_with_tag
from gridtally.operators.series import (
    NEXT_DAY,
    THREE_DAYS_AHEAD,
    LookbackConfig,
    PackedSeries,
)
from gridtally.plans.features import build_daily_features
from gridtally.plans.preparation import STEP_CHANNELS, pack_household_series
from gridtally.sources.folders import Folder
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Documents, Outputs
from gridtally.sources.schemas import READINGS
from gridtally.sources.scratch import materialize

_FORECAST_COLUMNS = ("target AS actual_kwh", "predicted_kwh", "split")
_RECENT_MEAN = (
    "aggregate(inputs, 0D, (sum, kwh) -> sum + kwh) / size(inputs) AS recent_mean"
)
_LEARNING_CURVE_COLUMNS = ("train_mse", "validation_mse", "train_mae", "validation_mae")
_HISTORY_SCHEMA = {
    "round_no": "int",
    **dict.fromkeys(("n_train", "n_validation"), "bigint"),
    **dict.fromkeys(_LEARNING_CURVE_COLUMNS, "double"),
    "is_best": "boolean",
}


def compute_epoch_history(
    series: PackedSeries, epochs: Sequence[EpochResult]
) -> list[dict[str, float | None]]:
    """Return the training and validation MSE and MAE for each epoch."""
    errors = mean_absolute_errors(series, [epoch.model for epoch in epochs])
    best = best_model(epochs)
    (n_train, train_mae), (n_validation, validation_mae) = (
        errors.get(split, (0, next(iter(errors.values()))[1]))
        for split in ("train", "validation")
    )
    rows = (
        (
            epoch_no,
            n_train,
            n_validation,
            e.train_mse,
            e.validation_mse,
            *maes,
            e.model is best,
        )
        for epoch_no, (e, *maes) in enumerate(zip(epochs, train_mae, validation_mae), 1)
    )
    return [dict(zip(_HISTORY_SCHEMA, row)) for row in rows]


def train_and_save(
    series: PackedSeries,
    lookback: LookbackConfig,
    outputs: Outputs,
    name: str,
    max_epochs: int = MAX_EPOCHS,
) -> Forecaster:
    """Train, then save the best model as ``<name>_model`` and epoch metrics as ``<name>_history``."""
    early_stopping = replace(STOPPING, max_epochs=max_epochs)
    epochs = train_forecaster(series, lookback.with_validation(), early_stopping)
    best_model(epochs).save(outputs.documents(f"{name}_model"))
    outputs.documents(f"{name}_history").add(compute_epoch_history(series, epochs))
    return best_model(epochs)


def train_and_forecast(
    series: PackedSeries,
    lookback: LookbackConfig,
    outputs: Outputs,
    name: str,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Run :func:`train_and_save` and return all samples with their ``predicted_kwh``.

    The test metrics are saved as ``<name>_scores``.
    """
    series = series.materialized()
    model = train_and_save(series, lookback, outputs, name, max_epochs)
    samples = series.samples(lookback)
    outputs.report(f"{name}_scores", model.evaluate(samples))
    return model.predict(samples)


def filter_complete_steps(features: DataFrame) -> DataFrame:
    """Return the daily feature rows with no nulls in the ``STEP_CHANNELS`` columns."""
    return features.filter(all_not_null(STEP_CHANNELS))


def forecast_from_features(
    features: DataFrame,
    outputs: Outputs,
    config: LookbackConfig = NEXT_DAY,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Build and save the model and table of :func:`forecast_next_day` from daily features."""
    series = PackedSeries.pack(filter_complete_steps(features), [DEMAND_COLUMN])
    forecasts = train_and_forecast(series, config, outputs, "next_day", epochs)
    table = outputs.table("forecast_next_day")
    return table.replace(
        forecasts.selectExpr("sample_no", "target_day AS day", *_FORECAST_COLUMNS)
    )


def forecast_next_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookback: int = NEXT_DAY.length,
    horizon: int = NEXT_DAY.horizon,
    train_share: float = NEXT_DAY.train_share,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Forecast daily demand from the previous 24 days and save the model, metrics and forecasts.

    Each window of ``lookback`` days predicts the day ``horizon`` steps ahead. The model is trained
    on the earliest ``train_share`` of the samples for at most ``epochs`` epochs.
    """
    features = build_daily_features(Inputs(spark, input_dir, strict=True))
    config = LookbackConfig(lookback, horizon, train_share=train_share)
    return forecast_from_features(features, Outputs(spark, output_dir), config, epochs)


def forecast_multivariate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookback: int = NEXT_DAY.length,
    horizon: int = NEXT_DAY.horizon,
    train_share: float = NEXT_DAY.train_share,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Forecast next-day demand from 24 days of demand, calendar, weather and household counts."""
    series = PackedSeries.pack(
        build_daily_features(Inputs(spark, input_dir, strict=True)), STEP_CHANNELS
    )
    config = LookbackConfig(lookback, horizon, train_share=train_share)
    outputs = Outputs(spark, output_dir)
    forecasts = train_and_forecast(series, config, outputs, "multivariate", epochs)
    return forecasts.selectExpr("sample_no", "target_day", *_FORECAST_COLUMNS)


def forecast_three_days(
    demand: DataFrame,
    outputs: Outputs,
    config: LookbackConfig = THREE_DAYS_AHEAD,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Build and save the model and CSV of :func:`forecast_three_days_export` from overall demand."""
    forecasts = train_and_forecast(
        PackedSeries.pack(demand, [DEMAND_COLUMN]),
        config,
        outputs,
        "three_days",
        epochs,
    )
    table = outputs.csv("forecast_three_days_export")
    return table.replace(forecasts.selectExpr("target_day AS day", *_FORECAST_COLUMNS))


def forecast_three_days_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
    lookback: int = THREE_DAYS_AHEAD.length,
    horizon: int = THREE_DAYS_AHEAD.horizon,
    train_share: float = THREE_DAYS_AHEAD.train_share,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Forecast demand three days ahead with a 48-day lookback and export a CSV for grid planning."""
    demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    config = replace(
        THREE_DAYS_AHEAD, length=lookback, horizon=horizon, train_share=train_share
    )
    return forecast_three_days(demand, Outputs(spark, output_dir), config, epochs)


def forecast_residuals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Train the three-day forecaster and return daily residuals to reveal drift or missed peaks."""
    return with_residuals(
        forecast_three_days_export(spark, input_dir, output_dir, cutoff)
    )


def forecast_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both next-day forecasters and a last-value baseline on the same test days.

    Shows whether the models beat the baseline, and whether weather and calendar features help.
    """
    outputs = Outputs(spark, output_dir)
    features = materialize(
        filter_complete_steps(
            build_daily_features(Inputs(spark, input_dir, strict=True))
        )
    )
    training_tasks = {
        name: partial(
            train_and_forecast,
            PackedSeries.pack(features, channels),
            NEXT_DAY,
            outputs,
            name,
        )
        for name, channels in (
            ("next_day", [DEMAND_COLUMN]),
            ("multivariate", STEP_CHANNELS),
        )
    }
    forecasts = run_concurrently_or_raise(spark, training_tasks)
    baseline = forecasts["next_day"].withColumn(
        "predicted_kwh", F.element_at("inputs", -1)
    )
    test_forecasts = union_with_tag(
        {**forecasts, "last_value": baseline}, "forecaster"
    ).filter("split = 'test'")
    metrics = compute_regression_metrics(
        test_forecasts, "target", "predicted_kwh", by=["forecaster"]
    )
    return metrics.withColumnRenamed("samples", "n_test")


def household_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
    lookback: int = NEXT_DAY.length,
    horizon: int = NEXT_DAY.horizon,
    train_share: float = NEXT_DAY.train_share,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Forecast every household's daily kWh from its 24 previous values, with one shared model."""
    series = pack_household_series(Inputs(spark, input_dir), cutoff)
    config = LookbackConfig(lookback, horizon, train_share=train_share)
    outputs = Outputs(spark, output_dir)
    return train_and_forecast(series, config, outputs, "household", epochs).selectExpr(
        "lclid",
        "target_day",
        "target AS actual_kwh",
        "element_at(inputs, -1) AS last_kwh",
        "predicted_kwh",
        "split",
    )


def forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Run a walk-forward backtest of the household forecaster with quarterly retraining.

    To avoid leakage, each quarter's model is trained only on the ``n_history`` earlier samples, so
    the first quarter has no rows. Per-quarter metrics are reported as ``backtest_scores``.
    """
    series = pack_household_series(Inputs(spark, input_dir), cutoff).materialized()
    schema = {"quarter_start": "date", "n_history": "bigint"}
    schema |= {"weights": "array<double>", "intercept": "double"}
    model_rows = [
        (quarter, n_history, model.weights, model.intercept)
        for quarter, (n_history, model) in train_quarterly_forecasters(
            series, NEXT_DAY
        ).items()
    ]
    samples = series.samples(NEXT_DAY).withColumn(
        "quarter_start", F.trunc("target_day", "quarter")
    )
    # Broadcast the model table, which has only one row per calendar quarter.
    joined = samples.join(
        F.broadcast(create_literal_df(spark, schema, model_rows)), "quarter_start"
    )
    forecasts = joined.selectExpr(
        "lclid",
        "target_day",
        "quarter_start",
        "n_history",
        "target AS actual_kwh",
        "element_at(inputs, -1) AS last_kwh",
        f"{linear_forecast_expr(NEXT_DAY.length)} AS predicted_kwh",
    )
    metrics = compute_regression_metrics(
        forecasts, "actual_kwh", "predicted_kwh", by=["quarter_start"]
    )
    metric_rows = [row.asDict() for row in sorted(metrics.collect())]
    Outputs(spark, output_dir).report("backtest_scores", metric_rows)
    return forecasts


def saved_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Forecast each household's next value with both a trained model and its reloaded copy.

    The model is trained on the full history and saved with its scaling as ``serving_model``.
    ``reloaded_kwh`` uses only the saved model, as a separate scoring job would.
    """
    outputs = Outputs(spark, output_dir)
    series = pack_household_series(Inputs(spark, input_dir), cutoff).materialized()
    full_history_config = replace(NEXT_DAY, train_share=1.0).with_validation()
    model = best_model(train_forecaster(series, full_history_config))
    model.save(outputs.documents("serving_model"))
    reloaded = Forecaster.load(outputs.documents("serving_model"))
    forecasts = reloaded.predict(
        model.predict(series.latest(NEXT_DAY.length)), "reloaded_kwh"
    )
    return forecasts.selectExpr(
        "lclid", "last_day", _RECENT_MEAN, "predicted_kwh", "reloaded_kwh"
    )


def train_household_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    history_end: date = HISTORY_END,
    lookback: int = NEXT_DAY.length,
    epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Train a one-step forecaster on days before ``history_end`` and save it as ``serving_model``.

    Returns the training history. Use :func:`forecast_from_saved_model` to score with the model.
    """
    outputs = Outputs(spark, output_dir)
    config = LookbackConfig(lookback, train_share=1.0)
    series = pack_household_series(Inputs(spark, input_dir), history_end - timedelta(1))
    train_and_save(series.materialized(), config, outputs, "serving", epochs)
    history = outputs.documents("serving_history").latest()
    return create_literal_df(
        spark, _HISTORY_SCHEMA, [epoch.values() for epoch in history]
    )


def forecast_from_saved_model(
    spark: SparkSession, input_dir: str, model_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Forecast each household's next value with a saved model, without retraining.

    ``model_dir`` is the model directory, such as ``<output_dir>/serving_model``, and is never
    modified. Raises if the model is missing, incomplete, or has different channels or horizon.
    """
    model = Forecaster.load(Documents(Folder(spark, str(model_dir))))
    series = pack_household_series(Inputs(spark, input_dir), cutoff)
    if (tuple(model.channels), model.lookback.horizon) != (series.channels, 1):
        model_target = f"{model.channels[-1]} {model.lookback.horizon} steps ahead"
        raise InvalidModelError(
            f"{model_dir} forecasts {model_target}, not a household's next value"
        )
    forecasts = model.predict(series.latest(model.lookback.length))
    return forecasts.selectExpr("lclid", "last_day", _RECENT_MEAN, "predicted_kwh")


def forecast_training_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Train the household forecaster and return per-epoch training and validation errors in kWh.

    Training stops after 50 epochs, or 10 without an improvement in validation MSE. Each new best
    model is saved as ``household_model``. Every epoch is checkpointed to ``household_epochs``, so
    a rerun with the same output directory resumes training. If the readings or the cutoff have
    changed, training starts from scratch.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    checkpoints = outputs.documents("household_epochs")
    model_store = outputs.documents("household_model")
    fingerprint = f"{inputs.fingerprint(READINGS)} through {cutoff}"

    def save_checkpoint(epochs: Sequence[EpochResult]) -> None:
        checkpoints.add({"made_from": fingerprint, "epoch": asdict(epochs[-1])})
        save_best_model(epochs)

    def save_best_model(epochs: Sequence[EpochResult]) -> None:
        if (
            not model_store.exists()
            or model_store.latest()["weights"] != best_model(epochs).weights
        ):
            best_model(epochs).save(model_store)

    matching_entries = takewhile(
        lambda entry: entry.get("made_from") == fingerprint, reversed(checkpoints.all())
    )
    completed_epochs = [
        EpochResult.from_document(entry["epoch"]) for entry in matching_entries
    ][::-1]
    series = pack_household_series(inputs, cutoff).materialized()
    lookback = NEXT_DAY.with_validation()
    epochs = train_forecaster(
        series, lookback, finished=completed_epochs, after_epoch=save_checkpoint
    )
    save_best_model(epochs)
    return create_literal_df(
        spark,
        _HISTORY_SCHEMA,
        [row.values() for row in compute_epoch_history(series, epochs)],
    )


def similar_window_forecast(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Forecast each household's next value as the mean target of its five nearest windows.

    An approximate nearest-neighbour search matches its last 24 values against the history of all
    households. The matches are also returned, so each forecast can be explained by example.
    """
    series = pack_household_series(Inputs(spark, input_dir), cutoff).materialized()
    prediction_expr = f"avg(match_kwh) {over(['lclid'])} AS predicted_kwh"
    return nearest_windows(series).selectExpr("*", prediction_expr)
