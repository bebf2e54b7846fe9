"""Feature tables for exploratory analysis and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import (
    DEMAND_COLUMN,
    TIER_WEATHER_FEATURES,
    TIERS,
    WEATHER_MEASURES,
)
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import all_not_null, aliased_exprs
from gridtally.operators.demand import (
    DEMAND_COLUMNS,
    compute_demand_by_group,
    drop_latest_day,
    compute_overall_demand,
)
from gridtally.operators.enrich import (
    enrich_readings,
    get_weather_observations,
    with_holiday_entries,
)
from gridtally.operators.ranks import with_tiers
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs

_CALENDAR_COLUMNS = ("month", "day_of_week", "season")


def build_daily_features(inputs: Inputs) -> DataFrame:
    """Build the :func:`daily_features` table without writing it."""
    demand = drop_latest_day(compute_overall_demand(inputs.readings))
    joined_df = demand.join(get_weather_observations(inputs.weather), "day", "left")
    return (
        with_holiday_entries(joined_df, inputs.holidays)
        .select("*", *calendar_columns(*_CALENDAR_COLUMNS))
        .selectExpr(
            "day",
            "total_kwh_per_day",
            "num_active_households",
            *_CALENDAR_COLUMNS,
            DEMAND_COLUMN,
            *WEATHER_MEASURES,
            "holiday_name",
            "is_holiday",
        )
    )


def daily_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily demand with calendar, weather and holiday features for the daily models.

    The latest day is dropped because its readings are incomplete. Weather and holidays are joined
    without deduplication, so a day with two observations or holiday entries gets a row for each.
    """
    features = build_daily_features(Inputs(spark, input_dir, strict=True))
    return Outputs(spark, output_dir).table("daily_features").replace(features)


def enriched_readings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete readings enriched with season, group and tariff, for exploratory analysis.

    Households marked as unclassified are dropped. Those missing from the households table are
    kept, with null attributes.
    """
    inputs = Inputs(spark, input_dir)
    enriched = enrich_readings(inputs.readings, inputs.households)
    return Outputs(spark, output_dir).table("enriched_readings").replace(enriched)


def label_group_days(
    group_demand: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add the features and tier labels of :func:`tier_dataset` to daily demand per group."""
    joined_df = group_demand.join(
        get_weather_observations(weather, TIER_WEATHER_FEATURES).dropna(), "day"
    )
    features = (
        with_holiday_entries(joined_df, holidays)
        .select("*", *calendar_columns(*_CALENDAR_COLUMNS))
        .selectExpr(
            "day",
            "acorn_grouped",
            *DEMAND_COLUMNS,
            *_CALENDAR_COLUMNS,
            *TIER_WEATHER_FEATURES,
            "is_listed AS is_holiday",
        )
    )
    return with_tiers(
        features, DEMAND_COLUMN, ["acorn_grouped", "season"]
    ).withColumnsRenamed(
        {"percentile": "seasonal_consumption_percentile", "level": "consumption_level"}
    )


def build_tier_dataset(inputs: Inputs) -> DataFrame:
    """Build the :func:`tier_dataset` table without writing it."""
    group_demand = compute_demand_by_group(inputs.readings, inputs.households)
    return label_group_days(group_demand, inputs.weather, inputs.holidays)


def tier_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write classifier training data: each group's days, labelled Low (0), Normal (1) or High (2).

    Demand is ranked within group and season, so High means high for that group at that time of
    year rather than simply winter. Only days with complete weather data are kept and ranked. The
    row count per tier and the count of rows with remaining nulls are reported as ``tier_counts``.
    """
    outputs = Outputs(spark, output_dir)
    dataset = outputs.table("tier_dataset").replace(
        build_tier_dataset(Inputs(spark, input_dir))
    )
    counts = {
        tier: f"count_if(consumption_level = {level})"
        for level, tier in enumerate(TIERS)
    }
    counts["rows_with_nulls"] = f"count_if(NOT ({all_not_null(dataset.columns)}))"
    outputs.report(
        "tier_counts", dataset.agg(*aliased_exprs(**counts)).first().asDict()
    )
    return dataset
