"""Regression jobs for per-reading kWh and daily demand, with results written to the metrics log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.concurrency import Result, run_concurrently
from gridtally.domain import DEMAND_COLUMN, ACORN_GROUPS, SEASONS, TARIFFS
from gridtally.errors import NoTrainingDataError
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import create_literal_df, aliased_exprs
from gridtally.functions.labels import label_to_index
from gridtally.models.kernel import KernelRidge
from gridtally.models.linear import Lasso, LeastSquares, Ridge
from gridtally.models.metrics_log import DATA_SCHEMA_VERSION, MetricsLog
from gridtally.models.moments import Moments, cell_moments
from gridtally.models.neighbours import NearestNeighbours
from gridtally.models.network import NetworkRegressor
from gridtally.models.samples import Regressor, Samples
from gridtally.models.trees import GradientBoosting, RandomForest
from gridtally.operators.demand import filter_valid_readings
from gridtally.operators.enrich import aggregate_daily_weather, with_holiday_flag
from gridtally.operators.evaluation import (
    compute_test_metrics,
    compute_regression_metrics,
)
from gridtally.operators.joins import join_lookup
from gridtally.operators.merges import union_with_tag
from gridtally.operators.splits import bernoulli_split, ranked_split
from gridtally.plans.features import build_daily_features
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.schemas import METRIC_COLUMNS
from gridtally.sources.scratch import materialize

log = logging.getLogger(__name__)

READING_FEATURES = (
    "group_code",
    "tariff_code",
    "is_holiday",
    "temperature_high",
    "season_code",
)

# Candidate features for the regressor comparison. The daily table has no group or tariff column.
REQUESTED_FEATURES = (
    "acorn_grouped",
    "stdortou",
    "is_holiday",
    "temperature_high",
    "season",
)

_VOCABULARIES = {"acorn_grouped": ACORN_GROUPS, "stdortou": TARIFFS, "season": SEASONS}


def build_reading_samples(readings: DataFrame, inputs: Inputs) -> DataFrame:
    """Return readings with a kWh value and all five features, with labels encoded alphabetically.

    ``readings`` may be a stream; households, weather and holidays come from ``inputs``.
    """
    households = inputs.households.select(
        "lclid",
        label_to_index("acorn_grouped", sorted(ACORN_GROUPS)).alias("group_code"),
        label_to_index("stdortou", sorted(TARIFFS)).alias("tariff_code"),
    )
    daily_df = with_holiday_flag(
        aggregate_daily_weather(inputs.weather, ["temperature_high"]), inputs.holidays
    )
    daily_df = daily_df.selectExpr(
        "day", "int(is_holiday) AS is_holiday", "temperature_high"
    )
    daily_df = daily_df.dropna().select("*", *calendar_columns("season_code"))
    # The lookup has one row per date, so batch jobs broadcast it. Streams aren't salted and rely
    # on the shuffle by day to redistribute a skewed household ID.
    return (
        join_lookup(filter_valid_readings(readings), households.dropna(), ["lclid"])
        .join(daily_df if readings.isStreaming else F.broadcast(daily_df), "day")
        .selectExpr("lclid", "day", *READING_FEATURES, "energy_sum")
    )


def compute_reading_moments(readings: DataFrame, inputs: Inputs) -> Moments | None:
    """Compute sufficient statistics for the linear models in a single pass over the readings."""
    grouped = build_reading_samples(readings, inputs).groupBy(*READING_FEATURES)
    means = grouped.agg(*aliased_exprs(weight="count(*)", target="avg(energy_sum)"))
    return cell_moments(means, READING_FEATURES)


def _fit_coefficients(
    spark: SparkSession, input_dir: str, regressors: Sequence[Ridge | Lasso]
) -> DataFrame:
    inputs = Inputs(spark, input_dir)
    moments = compute_reading_moments(inputs.readings, inputs)
    rows = [
        (regressor.alpha, term, coefficient, int(moments.count))
        for regressor in (regressors if moments else ())
        for term, coefficient in regressor.solve(moments, READING_FEATURES).terms()
    ]
    schema = {
        "alpha": "double",
        "term": "string",
        "coefficient": "double",
        "samples": "bigint",
    }
    return create_literal_df(spark, schema, rows)


def linear_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an OLS regression of per-reading kWh on group, tariff, holiday, temperature and season.

    Features are standardised, so coefficients are in kWh per standard deviation and the intercept
    is the mean. The result is empty if no reading has all five features.
    """
    return _fit_coefficients(spark, input_dir, [LeastSquares()]).drop("alpha")


def ridge_fit(
    spark: SparkSession, input_dir: str, alphas: Sequence[float] = (1.0, 100.0, 10000.0)
) -> DataFrame:
    """Fit the :func:`linear_fit` model with L2 regularisation, which shrinks all coefficients."""
    return _fit_coefficients(spark, input_dir, [Ridge(alpha) for alpha in alphas]).drop(
        "samples"
    )


def lasso_fit(
    spark: SparkSession, input_dir: str, alphas: Sequence[float] = (1.0, 0.1, 0.01)
) -> DataFrame:
    """Fit the :func:`linear_fit` model with L1 regularisation, which drops weak features."""
    return _fit_coefficients(spark, input_dir, [Lasso(alpha) for alpha in alphas]).drop(
        "samples"
    )


def split_readings(df: DataFrame) -> Samples:
    """Materialize a random 80/20 train/test split of :func:`build_reading_samples` for reuse."""
    return Samples.of(materialize(bernoulli_split(df)), READING_FEATURES, "energy_sum")


def score_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    model_name: str,
    regressor: Regressor,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit on the training set, log test metrics under ``model_name``, and score all readings.

    ``extra_columns`` lists additional model output columns to return after ``predicted_kwh``.
    """
    inputs = Inputs(spark, input_dir)
    samples = split_readings(build_reading_samples(inputs.readings, inputs))
    if samples.n_train or samples.n_test:
        scored = samples.score(samples.fit(regressor))
        metrics = compute_test_metrics(scored, "energy_sum", "prediction")
        MetricsLog(Outputs(spark, output_dir)).record({model_name: metrics})
    else:
        null_columns = dict.fromkeys(["prediction", *extra_columns], "double(NULL)")
        scored = samples.rows.select("*", *aliased_exprs(**null_columns))
    return scored.selectExpr(
        *samples.rows.columns, "prediction AS predicted_kwh", *extra_columns
    )


def forest_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each reading's kWh with a random forest (100 trees, max depth 20)."""
    return score_readings(
        spark, input_dir, output_dir, "forest_regression", RandomForest()
    )


def boosted_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each reading's kWh with 100 boosted trees (max depth 3, learning rate 0.1)."""
    return score_readings(
        spark, input_dir, output_dir, "boosted_regression", GradientBoosting()
    )


def kernel_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each reading's kWh with an RBF kernel regression that is robust to outliers."""
    return score_readings(
        spark, input_dir, output_dir, "kernel_regression", KernelRidge()
    )


def network_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each reading's kWh with a neural network (hidden layers of 100 and 50 ReLU units)."""
    return score_readings(
        spark, input_dir, output_dir, "network_regression", NetworkRegressor()
    )


def knn_regression(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test reading's kWh as the mean of its five exact nearest training neighbours.

    ``farthest`` is the distance to the fifth neighbour. Training readings would match themselves,
    so their prediction and distance are null.
    """
    regressor = NearestNeighbours(axis="temperature_high")
    scored = score_readings(
        spark, input_dir, output_dir, "knn_regression", regressor, ["farthest"]
    )
    output_columns = ("predicted_kwh", "farthest")
    return scored.selectExpr(
        f"* EXCEPT ({', '.join(output_columns)})",
        *(
            f"IF(split = 'test', {column}, NULL) AS {column}"
            for column in output_columns
        ),
    )


def build_default_regressors() -> dict[str, Regressor]:
    """Return the eight regressors to compare, keyed by their name in the metrics log."""
    return {
        "LinearRegression": LeastSquares(),
        "Ridge": Ridge(),
        "Lasso": Lasso(),
        "RandomForest": RandomForest(),
        "GradientBoosting": GradientBoosting(),
        "FineBoosting": GradientBoosting(bins=256),
        "KNN": NearestNeighbours(axis="temperature_high"),
        "NeuralNetwork": NetworkRegressor(),
    }


def build_comparison_samples(daily_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the daily samples without nulls and the names of the available requested features.

    Features are encoded numerically: flags as 0 or 1, and labels as their alphabetical index.
    """
    encoded = {
        feature: (
            label_to_index(feature, sorted(_VOCABULARIES[feature]))
            if feature in _VOCABULARIES
            else daily_df[feature].cast("double")
        )
        for feature in REQUESTED_FEATURES
        if feature in daily_df.columns
    }
    return daily_df.withColumns(encoded).selectExpr(
        "day", *encoded, DEMAND_COLUMN
    ).dropna(), list(encoded)


def split_days(daily_df: DataFrame, standardize: bool = True) -> Samples:
    """Create an exact 80/20 train/test split of the :func:`build_comparison_samples` rows."""
    valid_df, features = build_comparison_samples(daily_df)
    split_df = materialize(ranked_split(valid_df, ["day", *features]))
    samples = Samples.of(split_df, features, DEMAND_COLUMN, standardize)
    if not samples.n_train:
        raise NoTrainingDataError("There are too few days to train regressors on.")
    return samples


def label_codes(samples: Samples) -> dict[str, dict[str, int]]:
    """Map observed labels to their codes for each categorical feature from :func:`split_days`."""
    encoded = [feature for feature in samples.features if feature in _VOCABULARIES]
    codes = samples.cells.agg(
        *aliased_exprs(**{x: f"collect_set({x})" for x in encoded})
    ).first()
    return {
        x: {sorted(_VOCABULARIES[x])[code]: code for code in sorted(codes[x])}
        for x in encoded
    }


def run_model_steps_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> tuple[dict[str, Result], dict[str, str]]:
    """Run one step per model concurrently and return results and error messages by model name."""
    results, failures = {}, {}
    for name, future in run_concurrently(spark, steps).items():
        if error := future.exception():
            log.error(
                "%s failed; the other models go on without it", name, exc_info=error
            )
            failures[name] = str(error)
        else:
            results[name] = future.result()
    return results, failures


def compare_regressors(
    daily_df: DataFrame,
    outputs: Outputs,
    metrics_log: MetricsLog,
    regressors: Mapping[str, Regressor] | None = None,
    standardize: bool = True,
) -> DataFrame:
    """Compute the :func:`regressor_comparison` result from the daily features."""
    spark, regressors = daily_df.sparkSession, regressors or build_default_regressors()
    samples = split_days(daily_df, standardize)
    features = list(samples.features)
    test_df = samples.cells.filter("test_rows > 0").select(*features)

    def predict(regressor: Regressor) -> DataFrame:
        return materialize(
            samples.fit(regressor).transform(test_df).select(*features, "prediction")
        )

    steps = {
        name: partial(predict, regressor) for name, regressor in regressors.items()
    }
    predictions, failures = run_model_steps_concurrently(spark, steps)
    metrics = {}
    if predictions:
        scored = union_with_tag(predictions, "model").join(
            samples.rows.filter("split = 'test'"), features
        )
        metric_rows = compute_regression_metrics(
            scored, DEMAND_COLUMN, "prediction", by=["model"]
        ).collect()
        metrics = {row.model: row.asDict() for row in metric_rows}
    skipped = [feature for feature in REQUESTED_FEATURES if feature not in features]
    outputs.report(
        "comparison_notes", {"skipped_features": skipped, "failed_models": failures}
    )
    metrics_log.record(metrics)

    metadata_schema = {
        "data_schema_version": "string",
        "n_train": "bigint",
        "n_test": "bigint",
    }
    rows = [
        (name, DATA_SCHEMA_VERSION, samples.n_train, samples.n_test)
        + tuple(metrics.get(name, {}).get(metric) for metric in METRIC_COLUMNS)
        for name in steps
    ]
    schema = {
        "model_type": "string",
        **metadata_schema,
        **dict.fromkeys(METRIC_COLUMNS, "double"),
    }
    return create_literal_df(spark, schema, rows)


def regressor_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    regressors: Mapping[str, Regressor] | None = None,
    standardize: bool = True,
) -> DataFrame:
    """Evaluate eight daily demand regressors on a shared train/test split and log their metrics.

    The models train concurrently on holiday, temperature and season. A failed model gets null
    metrics and no metrics log entry. Failed models and missing features are reported in
    ``comparison_notes``.
    """
    inputs = Inputs(spark, input_dir, strict=True)
    outputs = Outputs(spark, output_dir)
    daily_df = build_daily_features(inputs)
    metrics_log = MetricsLog(outputs, start_from=inputs)
    return compare_regressors(daily_df, outputs, metrics_log, regressors, standardize)
