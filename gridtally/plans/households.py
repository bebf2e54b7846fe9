"""Per-household analysis jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY, WEATHER_MEASURES
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import aliased_exprs, over
from gridtally.functions.statistics import QUARTILES
from gridtally.operators.activity import describe_households
from gridtally.operators.demand import (
    filter_valid_days,
    build_household_series,
    filter_valid_readings,
)
from gridtally.operators.describe import compute_correlations
from gridtally.operators.enrich import (
    aggregate_daily_weather,
    with_holiday_flag,
    with_weather,
)
from gridtally.operators.group_fits import fit_least_squares_per_group
from gridtally.operators.ranks import compute_quartiles_per_key
from gridtally.operators.trends import rolling_mean, with_day_numbers
from gridtally.sources.inputs import Inputs
from gridtally.sources.scratch import materialize


def household_rolling_mean(
    spark: SparkSession, input_dir: str, span: int = 30
) -> DataFrame:
    """Return each household's daily kWh and its rolling mean over ``span`` observed days.

    A day is observed if any household has a value for it. Feed-wide outages are therefore skipped,
    while a gap in one household's series makes its mean null until the gap leaves the window.
    """
    readings = Inputs(spark, input_dir).readings
    series = with_day_numbers(
        build_household_series(readings), filter_valid_readings(readings)
    )
    smoothed = rolling_mean(series, "kwh", ["lclid"], span)
    return smoothed.selectExpr("lclid", "day", "kwh", "rolling_mean")


def household_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each household's reporting period and exact summary statistics of its readings."""
    readings = Inputs(spark, input_dir).readings.filter("lclid IS NOT NULL")
    summary = materialize(describe_households(readings))
    quartiles = compute_quartiles_per_key(
        readings, "energy_sum", summary.select("lclid", "readings")
    )
    columns = [*summary.drop("maximum").columns, *QUARTILES, "maximum"]
    return summary.join(quartiles, "lclid", "left").selectExpr(*columns)


def household_monthly_profile(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return each household's mean daily kWh for all twelve calendar months, across years."""
    return (
        build_household_series(Inputs(spark, input_dir).readings, cutoff)
        .groupBy("lclid", *calendar_columns("month"))
        .agg(*aliased_exprs(use="struct(count(*) AS days, avg(kwh) AS mean_kwh)"))
        .groupBy("lclid")
        .agg(
            *aliased_exprs(months="map_from_entries(collect_list(struct(month, use)))")
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr(
            "lclid",
            "month",
            "coalesce(months[month].days, 0) AS days",
            "months[month].mean_kwh AS mean_kwh",
        )
    )


def household_weather_correlation(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Compute the correlation of each household's daily kWh with every weather measure."""
    inputs = Inputs(spark, input_dir)
    enriched = with_weather(
        build_household_series(inputs.readings, cutoff), inputs.weather
    )
    return compute_correlations(enriched, "kwh", WEATHER_MEASURES, by=["lclid"])


def household_linear_fits(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, min_days: int = 30
) -> DataFrame:
    """Fit a linear regression of daily kWh on holiday, temperature and season per household.

    Households with fewer than ``min_days`` days of temperature data are excluded.
    """
    inputs = Inputs(spark, input_dir)
    temperatures = aggregate_daily_weather(
        inputs.weather, ["temperature_high"]
    ).dropna()
    features = (
        with_holiday_flag(temperatures, inputs.holidays)
        .select("*", *calendar_columns("season_code"))
        .selectExpr(
            "day",
            "double(is_holiday) AS holiday",
            "temperature_high AS temperature",
            "double(season_code) AS season",
        )
    )
    samples = build_household_series(inputs.readings, cutoff).join(features, "day")
    fits = fit_least_squares_per_group(
        samples, ["holiday", "temperature", "season"], "kwh", ["lclid"]
    )
    return fits.filter(f"samples >= {min_days}").withColumnRenamed("samples", "days")


def household_ramp_up(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active, new and last-seen households per month, with a running total of new ones."""
    readings = filter_valid_days(Inputs(spark, input_dir).readings).filter(
        "lclid IS NOT NULL"
    )
    active_months = readings.selectExpr(
        "lclid", "trunc(day, 'month') AS month_start"
    ).distinct()
    flagged = active_months.selectExpr(
        "month_start",
        f"month_start = min(month_start) {over(['lclid'])} AS is_first",
        f"month_start = max(month_start) {over(['lclid'])} AS is_last",
    )
    monthly_counts = flagged.groupBy("month_start").agg(
        *aliased_exprs(
            active="count(*)",
            joined="count_if(is_first)",
            last_seen="count_if(is_last)",
        )
    )
    return monthly_counts.selectExpr(
        "*", f"sum(joined) {over(order='month_start')} AS joined_so_far"
    )
