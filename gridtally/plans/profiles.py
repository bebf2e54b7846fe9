"""Daily demand distributions, overall and by calendar period, group, tariff and holiday.

Means of daily demand are unweighted: each day counts equally, regardless of how many households
reported. Jobs in the full analysis also have a helper that takes precomputed demand, so that
they can share a single scan of the readings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, ACORN_GROUPS
from gridtally.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, calendar_columns
from gridtally.functions.expressions import (
    inline_rows,
    is_in,
    create_literal_df,
    aliased_exprs,
)
from gridtally.operators.demand import (
    DEMAND_COLUMNS,
    filter_valid_days,
    compute_demand_by_group,
    compute_overall_demand,
    segment_demand,
)
from gridtally.operators.describe import (
    box_stats,
    describe,
    compute_histogram,
    fill_missing_cells,
)
from gridtally.operators.enrich import with_holiday_entries
from gridtally.sources.inputs import Inputs


def summarize_days(daily_demand: DataFrame) -> DataFrame:
    """Compute :func:`demand_summary` from precomputed overall demand."""
    return describe(daily_demand, DEMAND_COLUMNS).withColumnRenamed("count", "days")


def demand_summary(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of daily kWh, households and demand."""
    return summarize_days(
        compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    )


def demand_histogram(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, bins: int = 50
) -> DataFrame:
    """Count the days in each of ``bins`` equal-width bins between minimum and maximum demand."""
    daily_demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    return compute_histogram(daily_demand, DEMAND_COLUMN, bins).withColumnRenamed(
        "count", "days"
    )


def demand_box_stats(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return one row of box plot statistics for daily demand, including the outlier dates."""
    daily_demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    stats = box_stats(daily_demand, DEMAND_COLUMN, outlier_label="day").drop("mean")
    return stats.withColumnsRenamed({"count": "days", "outlier_labels": "outlier_days"})


def profile_calendar(daily_demand: DataFrame) -> DataFrame:
    """Compute :func:`seasonality_profiles` from precomputed overall demand."""
    periods = inline_rows(
        [
            {"profile": "'month'", "period_no": "month", "label": "month_name"},
            {
                "profile": "'weekday'",
                "period_no": "day_of_week",
                "label": "day_of_week_name",
            },
            {"profile": "'year'", "period_no": "year", "label": "string(year)"},
        ]
    )
    date_parts = calendar_columns(
        "year", "month", "month_name", "day_of_week", "day_of_week_name"
    )
    observed = daily_demand.filter(f"{DEMAND_COLUMN} IS NOT NULL").select(
        DEMAND_COLUMN, *date_parts
    )
    all_periods = create_literal_df(
        daily_demand.sparkSession,
        {
            "profile": "string",
            "period_no": "int",
            "label": "string",
            DEMAND_COLUMN: "double",
        },
        [("month", number, name, None) for number, name in enumerate(MONTH_NAMES, 1)]
        + [
            ("weekday", number, name, None) for number, name in enumerate(WEEKDAY_NAMES)
        ],
    )
    return (
        observed.select(periods, DEMAND_COLUMN)
        .unionByName(all_periods)
        .groupBy("profile", "period_no", "label")
        .agg(
            *aliased_exprs(
                days=f"count({DEMAND_COLUMN})", mean_demand=f"avg({DEMAND_COLUMN})"
            )
        )
    )


def seasonality_profiles(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Average demand by month, weekday and year, including months and weekdays with no data."""
    return profile_calendar(
        compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    )


def household_group_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count registered households per raw group label, flagging the three analysed groups."""
    households = Inputs(spark, input_dir).households.filter("acorn_grouped IS NOT NULL")
    counts = households.groupBy("acorn_grouped").agg(
        *aliased_exprs(household_count="count(*)")
    )
    share = counts.household_count / households.selectExpr("count(*)").scalar()
    is_analysed = is_in("acorn_grouped", ACORN_GROUPS)
    return counts.select(
        "*", share.alias("share"), *aliased_exprs(is_analysed=is_analysed)
    )


def _compute_segment_box_stats(
    daily_demand: DataFrame, segment_column: str, count: str = "days"
) -> DataFrame:
    stats = box_stats(daily_demand, DEMAND_COLUMN, [segment_column])
    return stats.withColumnsRenamed({"count": count, "mean": "mean_demand"})


def profile_groups(group_demand: DataFrame) -> DataFrame:
    """Compute :func:`group_profile` from precomputed demand per day and group."""
    groups = create_literal_df(
        group_demand.sparkSession,
        {"acorn_grouped": "string", "wealth_order": "int"},
        [(group, order) for order, group in enumerate(ACORN_GROUPS, 1)],
    )
    stats = _compute_segment_box_stats(group_demand, "acorn_grouped")
    return fill_missing_cells(stats, groups, counts=["days", "outliers"])


def group_profile(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return mean daily demand, box plot statistics and wealth rank for the three ACORN groups."""
    inputs = Inputs(spark, input_dir)
    return profile_groups(
        compute_demand_by_group(inputs.readings, inputs.households, cutoff)
    )


def profile_tariffs(tariff_demand: DataFrame) -> DataFrame:
    """Compute :func:`tariff_profile` from precomputed demand per day and tariff."""
    return _compute_segment_box_stats(
        filter_valid_days(tariff_demand).filter("stdortou IS NOT NULL"), "stdortou"
    )


def tariff_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean daily demand and box plot statistics per tariff, over all days and groups."""
    inputs = Inputs(spark, input_dir)
    return profile_tariffs(
        segment_demand(inputs.readings, inputs.households, ["stdortou"])
    )


def profile_holidays(daily_demand: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute :func:`holiday_profile` from precomputed overall demand."""
    return _compute_segment_box_stats(
        with_holiday_entries(daily_demand, holidays), "is_holiday", count="entries"
    )


def holiday_profile(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Compute mean demand and box plot statistics for named holidays and for other days.

    A day is counted once per matching holiday entry, or once if it has no match.
    """
    inputs = Inputs(spark, input_dir)
    return profile_holidays(
        compute_overall_demand(inputs.readings, cutoff), inputs.holidays
    )
