"""Jobs that analyse the relationship between demand and weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import (
    CUTOFF_DAY,
    DEMAND_COLUMN,
    ACORN_GROUPS,
    TEMPERATURE_BANDS,
    WEATHER_MEASURES,
)
from gridtally.functions.expressions import create_literal_df, aliased_exprs, over
from gridtally.functions.labels import temperature_band_no
from gridtally.functions.statistics import pearson
from gridtally.operators.checks import assert_unique_days, count_nulls
from gridtally.operators.demand import compute_demand_by_group, compute_overall_demand
from gridtally.operators.describe import compute_correlations, fill_missing_cells
from gridtally.operators.enrich import aggregate_daily_weather, with_weather
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs


def weather_daily_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average weather observations into one row per day to avoid join fan-out."""
    return assert_unique_days(
        aggregate_daily_weather(Inputs(spark, input_dir).weather), "the daily weather"
    )


def demand_with_weather(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Join daily demand to mean weather, leaving nulls for days without observations.

    The left join preserves every day, so only duplicates could change the row count. The job
    fails if any day is duplicated.
    """
    inputs = Inputs(spark, input_dir)
    daily_df = with_weather(
        compute_overall_demand(inputs.readings, cutoff), inputs.weather
    )
    return assert_unique_days(daily_df, "demand with weather")


def weather_missing_shares(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, top: int = 12
) -> DataFrame:
    """Return the ``top`` columns of :func:`demand_with_weather`, ranked by null count."""
    ranked = count_nulls(demand_with_weather(spark, input_dir, cutoff)).selectExpr(
        "column_name",
        f"row_number() {over(order='null_count DESC, column_name')} AS place",
        "null_count AS null_days",
        "null_share",
    )
    return ranked.filter(f"place <= {top}")


def correlate_weather(daily_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute the :func:`weather_correlation` result from overall daily demand."""
    measures = [DEMAND_COLUMN, *WEATHER_MEASURES]
    measures_df = create_literal_df(
        daily_df.sparkSession, {"measure": "string"}, [[name] for name in measures]
    )
    correlations = compute_correlations(
        with_weather(daily_df, weather_df), DEMAND_COLUMN, measures
    )
    filled_df = fill_missing_cells(correlations, measures_df, counts=["days"])
    order = "correlation DESC NULLS LAST, measure"
    return filled_df.selectExpr("*", f"row_number() {over(order=order)} AS place")


def weather_correlation(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Rank the weather measures, and demand itself, by their signed correlation with demand."""
    inputs = Inputs(spark, input_dir)
    return correlate_weather(
        compute_overall_demand(inputs.readings, cutoff), inputs.weather
    )


def bin_temperatures(group_demand: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute the :func:`temperature_by_group` result from demand by day and group."""
    bin_stats = (
        with_weather(group_demand, weather_df, ["temperature_high"])
        .groupBy(
            "acorn_grouped", temperature_band_no("temperature_high").alias("bin_no")
        )
        .agg(*aliased_exprs(days="count(*)", mean_demand=f"avg({DEMAND_COLUMN})"))
    )
    schema = {"acorn_grouped": "string", "temp_bin": "string", "bin_no": "int"}
    bands = [(name, bin_no) for bin_no, (name, _, _) in enumerate(TEMPERATURE_BANDS, 1)]
    grid = create_literal_df(
        bin_stats.sparkSession,
        schema,
        [(group, *band) for group in ACORN_GROUPS for band in bands],
    )
    return fill_missing_cells(bin_stats, grid, counts=["days"]).selectExpr(
        *schema, "days", "mean_demand"
    )


def temperature_by_group(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Compute mean demand per group in six bins of daily high temperature, including empty bins."""
    inputs = Inputs(spark, input_dir)
    group_demand = compute_demand_by_group(inputs.readings, inputs.households, cutoff)
    return bin_temperatures(group_demand, inputs.weather)


def group_temperature_slopes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Estimate each group's temperature sensitivity (kWh per degree) with a least-squares fit.

    The underlying data points are written to ``group_temperature_points`` for a scatter plot.
    """
    inputs = Inputs(spark, input_dir)
    group_demand = compute_demand_by_group(inputs.readings, inputs.households, cutoff)
    points = with_weather(
        group_demand, inputs.weather, ["temperature_high"]
    ).selectExpr(
        "acorn_grouped",
        "day",
        "temperature_high AS temperature",
        f"{DEMAND_COLUMN} AS demand",
    )
    table = Outputs(spark, output_dir).table("group_temperature_points")
    stored_points = table.replace(points.filter("temperature IS NOT NULL"))
    regression_template = (
        "IF(min(temperature) < max(temperature), {}(demand, temperature), NULL)"
    )
    return stored_points.groupBy("acorn_grouped").agg(
        *aliased_exprs(
            days="count(*)",
            slope=regression_template.format("regr_slope"),
            intercept=regression_template.format("regr_intercept"),
            correlation=pearson("temperature", "demand"),
        )
    )
