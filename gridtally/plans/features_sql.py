"""DuckDB reference queries for :mod:`gridtally.plans.features`."""

from gridtally.plans.common_sql import (
    SEASON,
    WEATHER_COLUMNS,
    WITH_COMMON,
    average_percentile_expr,
    format_columns,
    tier_level_expr,
)

_CALENDAR_COLUMNS = f"month(day)::INT AS month, (isodow(day) - 1)::INT AS day_of_week, {SEASON} AS season"
_TIER_WEATHER = (
    "temperature_high, temperature_low, humidity, wind_speed, cloud_cover, pressure"
)

DAILY_FEATURES = f"""{WITH_COMMON}
SELECT day, total_kwh_per_day, num_active_households, {_CALENDAR_COLUMNS}, avg_kwh_per_household_per_day,
       {WEATHER_COLUMNS}, holiday_type AS holiday_name, holiday_type IS NOT NULL AS is_holiday
FROM all_days LEFT JOIN observations USING (day) LEFT JOIN holidays ON bank_holiday = day
WHERE day < (SELECT max(day) FROM all_days)"""

ENRICHED_READINGS = f"{WITH_COMMON} FROM enriched"

TIER_DATASET = f"""{WITH_COMMON},
kept AS (
    SELECT all_group_days.*, {_CALENDAR_COLUMNS}, {_TIER_WEATHER}, bank_holiday IS NOT NULL AS is_holiday
    FROM all_group_days JOIN observations USING (day) LEFT JOIN holidays ON bank_holiday = day
    WHERE {format_columns(_TIER_WEATHER, "{} IS NOT NULL", " AND ")}),
ranked AS (
    SELECT *, {average_percentile_expr("avg_kwh_per_household_per_day", "acorn_grouped, season")}
           AS seasonal_consumption_percentile
    FROM kept)
SELECT *, {tier_level_expr("seasonal_consumption_percentile")} AS consumption_level FROM ranked"""
