"""Enrichment joins for household, weather and holiday data.

The household table grows with the readings, so it uses the skew-safe lookup join. Weather and
holidays are calendar-sized; Spark broadcasts them automatically based on their file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtally.domain import ENERGY_MEASURES, UNCLASSIFIED_GROUPS, WEATHER_MEASURES
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import all_not_null, is_in, aliased_exprs
from gridtally.operators.joins import join_lookup

IS_COMPLETE = all_not_null(["lclid", "day", *ENERGY_MEASURES])


def drop_unclassified(df: DataFrame) -> DataFrame:
    """Drop rows in the unclassified groups. Rows with a null group are kept."""
    is_unclassified = is_in("acorn_grouped", UNCLASSIFIED_GROUPS)
    return df.filter(f"acorn_grouped IS NULL OR NOT {is_unclassified}")


def enrich_readings(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Return complete readings with season, group and tariff, excluding unclassified groups."""
    complete_df = readings.filter(IS_COMPLETE).selectExpr(
        "lclid", "day", *ENERGY_MEASURES
    )
    with_season_df = complete_df.select("*", *calendar_columns("season"))
    return drop_unclassified(join_lookup(with_season_df, households, ["lclid"], "left"))


def get_weather_observations(
    weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Return observations with ``day`` derived from ``temperature_max_time``. Days can repeat."""
    valid_df = weather.filter("temperature_max_time IS NOT NULL")
    return valid_df.selectExpr("CAST(temperature_max_time AS DATE) AS day", *measures)


def aggregate_daily_weather(
    weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Return one row per day with its number of ``observations`` and the mean of each measure."""
    mean_exprs = {measure: f"avg({measure})" for measure in measures}
    observations = get_weather_observations(weather, measures)
    return observations.groupBy("day").agg(
        *aliased_exprs(observations="count(*)", **mean_exprs)
    )


def with_weather(
    df: DataFrame, weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Left-join the daily mean weather, preserving the row count."""
    return df.join(
        aggregate_daily_weather(weather, measures).drop("observations"), "day", "left"
    )


def with_holiday_entries(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left-join every holiday entry on ``day``. A date listed twice duplicates its rows.

    Adds ``holiday_name``, ``is_holiday`` (the entry has a name) and ``is_listed`` (an entry exists).
    """
    entries = holidays.selectExpr(
        "bank_holiday AS day", "holiday_type AS holiday_name", "true AS entry"
    )
    flags = ("holiday_name IS NOT NULL AS is_holiday", "entry IS NOT NULL AS is_listed")
    return df.join(entries, "day", "left").selectExpr("*", *flags).drop("entry")


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, true for days with a named holiday, preserving the row count."""
    holiday_days = (
        holidays.filter("holiday_type IS NOT NULL")
        .selectExpr("bank_holiday AS day", "true AS entry")
        .distinct()
    )
    joined_df = df.join(holiday_days, "day", "left")
    return joined_df.selectExpr("*", "entry IS NOT NULL AS is_holiday").drop("entry")
