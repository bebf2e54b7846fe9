"""Naive persistence (last-value) baselines that a trained model should outperform."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, TIERS
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import over
from gridtally.operators.demand import build_household_series, compute_overall_demand
from gridtally.operators.evaluation import (
    classification_report,
    confusion_matrix,
    compute_regression_metrics,
    with_residuals,
)
from gridtally.operators.ranks import with_tiers
from gridtally.operators.series import NEXT_DAY, THREE_DAYS_AHEAD, PackedSeries
from gridtally.plans.preparation import pack_household_series
from gridtally.sources.inputs import Inputs

_LAST_INPUT = "element_at(inputs, -1)"


def forecast_baseline_residuals(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return the daily residuals of a three-day-ahead persistence forecast of demand."""
    demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    forecasts = (
        PackedSeries.pack(demand, [DEMAND_COLUMN])
        .samples(THREE_DAYS_AHEAD)
        .selectExpr(
            "target_day AS day",
            "split",
            "target AS actual_kwh",
            f"{_LAST_INPUT} AS predicted_kwh",
        )
    )
    return with_residuals(forecasts)


def household_baseline_metrics(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return persistence test metrics per household, to show which are hard to predict."""
    samples = pack_household_series(Inputs(spark, input_dir), cutoff).samples(NEXT_DAY)
    test_df = samples.filter("split = 'test'").selectExpr(
        "*", f"{_LAST_INPUT} AS forecast"
    )
    metrics = compute_regression_metrics(test_df, "target", "forecast", by=["lclid"])
    return metrics.withColumnRenamed("samples", "n_test")


def compute_household_tiers(readings: DataFrame) -> DataFrame:
    """Assign each household-day a tier ``level``, ranked within its household and season."""
    series_df = build_household_series(readings).select(
        "*", *calendar_columns("season_no")
    )
    return with_tiers(series_df, "kwh", ["lclid", "season_no"]).selectExpr(
        "lclid", "day", "level"
    )


def _predict_previous_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    lag_expr = (
        f"lag(level, 1, {TIERS.index('Normal')}) {over(['lclid'], 'day')} AS expected"
    )
    return compute_household_tiers(Inputs(spark, input_dir).readings).selectExpr(
        "level", lag_expr
    )


def tier_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count household-days by actual tier and previous day's tier (Normal for the first day)."""
    matrix = confusion_matrix(
        _predict_previous_tier(spark, input_dir), "level", "expected"
    )
    return matrix.withColumnRenamed("count", "household_days")


def tier_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy for the household previous-tier baseline."""
    return classification_report(
        _predict_previous_tier(spark, input_dir), "level", "expected"
    )
