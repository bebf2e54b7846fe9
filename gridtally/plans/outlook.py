"""Jobs that predict demand and peak-risk tiers beyond the last reading using saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.domain import (
    CUTOFF_DAY,
    DEMAND_COLUMN,
    FORECAST_START,
    TIER_WEATHER_FEATURES,
    TIERS,
)
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import (
    is_in,
    literal,
    create_literal_df,
    aliased_exprs,
    over,
)
from gridtally.functions.labels import index_to_label
from gridtally.models.forecaster import MAX_EPOCHS, Forecaster, linear_forecast_expr
from gridtally.models.network import NetworkModel
from gridtally.models.samples import Regressor
from gridtally.models.saved import SavedRegressor
from gridtally.operators.demand import compute_overall_demand
from gridtally.operators.encoding import build_code_table, decode, encode
from gridtally.operators.enrich import aggregate_daily_weather, with_holiday_flag
from gridtally.operators.evaluation import compute_regression_metrics
from gridtally.operators.merges import union_with_tag
from gridtally.operators.series import LookbackConfig, PackedSeries
from gridtally.plans.classification import train_tier_classifier
from gridtally.plans.features import build_daily_features, build_tier_dataset
from gridtally.plans.forecasting import train_and_save
from gridtally.plans.regression import (
    build_default_regressors,
    run_model_steps_concurrently,
    label_codes,
    split_days,
)
from gridtally.sources.folders import Folder
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Documents, Outputs
from gridtally.sources.scratch import materialize

WEEK_AHEAD_HORIZONS = (1, 2, 3, 4, 5, 6, 7)

_OUTLOOK_SCHEMA = {
    "origin_day": "date",
    "horizon": "int",
    "target_day": "date",
    "split": "string",
    "actual_kwh": "double",
    "predicted_kwh": "double",
}
_TIER_CODE_COLUMNS = {"acorn_grouped": "group_code", "season": "season_code"}


def demand_outlook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookback: int = 48,
    horizons: Sequence[int] = WEEK_AHEAD_HORIZONS,
    train_share: float = 0.7,
    epochs: int = MAX_EPOCHS,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Forecast demand beyond the end of the series, and for historical days for evaluation.

    One forecaster is trained per horizon and saved as ``horizon_<n>_model`` with its history;
    horizons without training samples are skipped. All forecasts use the reloaded models. Rows
    beyond the end of the series have the split ``future``. Test metrics are reported as
    ``outlook_scores``, and the forecasts are written to ``demand_outlook.csv``.
    """
    outputs = Outputs(spark, output_dir)
    series = _build_demand_series(spark, input_dir, cutoff)
    (n_steps,) = series.packed.selectExpr("size(days)").first()
    configs = {
        f"horizon_{n}": LookbackConfig(lookback, n, train_share=train_share)
        for n in horizons
    }
    training_tasks = {
        name: partial(train_and_save, series, config, outputs, name, epochs)
        for name, config in configs.items()
        if (n_steps - config.reach) * train_share >= 1
    }
    run_concurrently_or_raise(spark, training_tasks)
    outputs.documents("outlook_models").add(
        [f"{name}_model" for name in training_tasks]
    )

    forecasts = _forecast(series, _load_outlook_models(outputs), with_past=True)
    sorted_forecasts = forecasts.repartition(1).sortWithinPartitions(
        "origin_day", "horizon"
    )
    outlook = outputs.csv("demand_outlook").replace(sorted_forecasts)
    test_forecasts = outlook.filter("split = 'test'")
    metrics = compute_regression_metrics(
        test_forecasts, "actual_kwh", "predicted_kwh", by=["horizon"]
    )
    outputs.report(
        "outlook_scores", [row.asDict() for row in sorted(metrics.collect())]
    )
    return outlook


def demand_from_saved_models(
    spark: SparkSession, input_dir: str, model_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return the ``future`` rows of :func:`demand_outlook` for current readings, without retraining.

    ``model_dir`` is the output directory of an earlier :func:`demand_outlook` run.
    """
    models = _load_outlook_models(Outputs(spark, model_dir))
    return _forecast(
        _build_demand_series(spark, input_dir, cutoff), models, with_past=False
    )


def _build_demand_series(
    spark: SparkSession, input_dir: str, cutoff: date
) -> PackedSeries:
    demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    return PackedSeries.pack(demand, [DEMAND_COLUMN]).materialized()


def _load_outlook_models(outputs: Outputs) -> list[Forecaster]:
    names = outputs.documents("outlook_models").latest()
    return [Forecaster.load(outputs.documents(name)) for name in names]


def _forecast(
    series: PackedSeries, models: Sequence[Forecaster], with_past: bool
) -> DataFrame:
    """Score each horizon's samples with its model. All models must share one lookback length."""
    spark = series.packed.sparkSession
    if not models:
        return create_literal_df(spark, _OUTLOOK_SCHEMA)

    def build_samples(config: LookbackConfig) -> DataFrame:
        samples = series.open_samples(config).select(
            "*", *aliased_exprs(split="'future'", target="double(NULL)")
        )
        if with_past:
            historical = series.samples(
                replace(config, fit_share=1.0), with_origin=True
            )
            samples = samples.unionByName(historical.drop("sample_no"))
        return samples.withColumn("horizon", F.lit(config.horizon))

    unscaled = {model.lookback.horizon: model.unscaled() for model in models}
    coefficients = create_literal_df(
        spark,
        {"horizon": "int", "weights": "array<double>", "intercept": "double"},
        [
            (horizon, weights.tolist(), intercept)
            for horizon, (weights, intercept) in unscaled.items()
        ],
    )
    joined = reduce(DataFrame.union, (build_samples(m.lookback) for m in models)).join(
        coefficients, "horizon"
    )
    kwh_columns = aliased_exprs(
        actual_kwh="target",
        predicted_kwh=linear_forecast_expr(models[0].lookback.length),
    )
    return joined.select("*", *kwh_columns).select(*_OUTLOOK_SCHEMA)


def tier_outlook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Predict each group's peak-risk tier from ``start`` with a classifier trained on earlier days.

    The classifier is saved with its scaling and code tables as ``outlook_classifier``, for use by
    :func:`tiers_from_saved_model`. All columns except the probabilities are written to
    ``tier_outlook.csv``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    dataset = materialize(build_tier_dataset(inputs))
    historical = dataset.filter(f"day < {literal(start)}")
    codes = materialize(build_code_table(historical, list(_TIER_CODE_COLUMNS)))
    _, model, _ = train_tier_classifier(_encode_tier_features(historical, codes))
    model_store = outputs.documents("outlook_classifier")
    model_store.add({"model": model.to_document(), "codes": codes.collect()})
    scored = materialize(_score_tiers(inputs, dataset, model_store, start))
    outputs.csv("tier_outlook").replace(scored.drop("probabilities"))
    return scored


def tiers_from_saved_model(
    spark: SparkSession, input_dir: str, model_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Score each group on every day from ``start`` with complete weather data, without retraining.

    ``model_dir`` is ``<output_dir>/outlook_classifier`` from an earlier :func:`tier_outlook` run.
    Groups and seasons unseen in training are excluded. On days without readings, the group's
    household count is forward-filled and ``actual_tier`` is null.
    """
    inputs = Inputs(spark, input_dir)
    model_store = Documents(Folder(spark, str(model_dir)))
    return _score_tiers(inputs, build_tier_dataset(inputs), model_store, start)


def _encode_tier_features(df: DataFrame, codes: DataFrame) -> DataFrame:
    return encode(df, codes, _TIER_CODE_COLUMNS).selectExpr(
        "*", "int(is_holiday) AS holiday"
    )


def _score_tiers(
    inputs: Inputs, dataset: DataFrame, model_store: Documents, start: date
) -> DataFrame:
    document = model_store.latest()
    schema = {"column_name": "string", "label": "string", "code": "int"}
    codes = create_literal_df(dataset.sparkSession, schema, document["codes"])
    groups = [
        label for column, label, _ in document["codes"] if column == "acorn_grouped"
    ]

    holidays = inputs.holidays.selectExpr(
        "bank_holiday AS day", "true AS is_holiday"
    ).distinct()
    weather = (
        aggregate_daily_weather(inputs.weather, TIER_WEATHER_FEATURES)
        .dropna()
        .join(holidays, "day", "left")
    )
    group_days = weather.fillna(False, "is_holiday").select(
        "*",
        *calendar_columns("month", "day_of_week", "season"),
        *aliased_exprs(acorn_grouped=f"explode({literal(groups)})"),
    )
    join_keys = ["day", "acorn_grouped"]
    actuals = dataset.select(
        *join_keys, "num_active_households", "consumption_level"
    ).distinct()
    filled_count = F.expr(
        f"last(num_active_households, true) {over(['acorn_grouped'], 'day')}"
    )
    features = group_days.join(actuals, join_keys, "left").withColumn(
        "num_active_households", filled_count
    )
    features = _encode_tier_features(
        features.filter(f"day >= {literal(start)}"), codes
    ).filter("season_code IS NOT NULL")

    scored = NetworkModel.from_document(document["model"]).transform(
        features.drop(*_TIER_CODE_COLUMNS)
    )
    return decode(scored, codes, _TIER_CODE_COLUMNS).select(
        *join_keys,
        "season",
        "is_holiday",
        "num_active_households",
        "probabilities",
        index_to_label("prediction", TIERS).alias("predicted_tier"),
        index_to_label("consumption_level", TIERS).alias("actual_tier"),
    )


def saved_regressor_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    regressors: Mapping[str, Regressor] | None = None,
) -> DataFrame:
    """Predict demand for every day with weather data, using each regressor and its reloaded copy.

    Each model is fitted on the model comparison's training split and saved as
    ``regressors/<name>``. ``reloaded_kwh`` uses only the saved model. Seasons without samples are
    excluded. Failed models produce no rows and are reported in ``failed_regressors``.
    """
    inputs = Inputs(spark, input_dir, strict=True)
    outputs = Outputs(spark, output_dir)
    features = materialize(build_daily_features(inputs))
    samples = split_days(features)
    codes = label_codes(samples)
    actuals = features.selectExpr("day", f"{DEMAND_COLUMN} AS actual_kwh").distinct()
    weather_features = _build_weather_features(inputs).filter(
        is_in("season", codes["season"])
    )
    scoring_input = materialize(weather_features.join(actuals, "day", "left"))

    def fit_save_and_score(name: str, regressor: Regressor) -> DataFrame:
        trained = SavedRegressor(samples.fit(regressor), samples.features, codes)
        trained.save(outputs.folder / "regressors" / name)
        reloaded = SavedRegressor.load(outputs.folder / "regressors" / name)
        scored = trained.score(scoring_input).withColumnRenamed(
            "prediction", "predicted_kwh"
        )
        return reloaded.score(scored).withColumnRenamed("prediction", "reloaded_kwh")

    estimators = regressors or build_default_regressors()
    steps = {
        name: partial(fit_save_and_score, name, regressor)
        for name, regressor in estimators.items()
    }
    predictions, failures = run_model_steps_concurrently(spark, steps)
    outputs.report("failed_regressors", failures)
    if not predictions:
        raise RuntimeError(f"Every regressor failed: {failures}")
    return union_with_tag(predictions, "model_type")


def predict_with_saved_regressor(
    spark: SparkSession, input_dir: str, model_dir: str
) -> DataFrame:
    """Predict demand for every day with weather data, using a saved regressor.

    ``model_dir`` is ``<output_dir>/regressors/<name>`` from :func:`saved_regressor_predictions`.
    No readings are required.
    """
    model = SavedRegressor.load(Folder(spark, str(model_dir)))
    scored = model.score(_build_weather_features(Inputs(spark, input_dir)))
    return scored.withColumnRenamed("prediction", "predicted_kwh")


def _build_weather_features(inputs: Inputs) -> DataFrame:
    temperatures = aggregate_daily_weather(
        inputs.weather, ["temperature_high"]
    ).dropna()
    flagged = with_holiday_flag(temperatures, inputs.holidays)
    return flagged.select(
        "day", "is_holiday", "temperature_high", *calendar_columns("season")
    )
