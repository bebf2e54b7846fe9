"""DuckDB SQL equivalents of the jobs in :mod:`gridtally.plans.weather`."""

from gridtally.plans.common_sql import (
    WEATHER_COLUMNS,
    WITH_COMMON,
    correlation,
    format_columns,
)

_WITH_JOINED = f"""{WITH_COMMON},
joined AS (SELECT days.*, {WEATHER_COLUMNS} FROM days LEFT JOIN mean_weather USING (day))"""
_DEMAND_AND_WEATHER = f"avg_kwh_per_household_per_day, {WEATHER_COLUMNS}"

WEATHER_DAILY_MEAN = f"{WITH_COMMON} FROM mean_weather"

DEMAND_WITH_WEATHER = f"{_WITH_JOINED} FROM joined"

_NULL_COUNTS = format_columns(
    f"day, total_kwh_per_day, num_active_households, {_DEMAND_AND_WEATHER}",
    "SELECT '{0}' AS column_name, count(*) - count({0}) AS null_days, count(*) AS n FROM joined",
    " UNION ALL ",
)

WEATHER_MISSING_SHARES = f"""{_WITH_JOINED}
SELECT column_name, (row_number() OVER (ORDER BY null_days DESC, column_name))::INT AS place,
       null_days, null_days / nullif(n, 0) AS null_share
FROM ({_NULL_COUNTS}) QUALIFY place <= 12"""

_CORRELATIONS = format_columns(
    _DEMAND_AND_WEATHER,
    f"""SELECT '{{0}}' AS measure, count(x + y) AS days, {correlation("x", "y")} AS correlation
        FROM (SELECT {{0}} AS x, avg_kwh_per_household_per_day AS y FROM joined)""",
    " UNION ALL ",
)

WEATHER_CORRELATION = f"""{_WITH_JOINED}
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, measure))::INT AS place
FROM ({_CORRELATIONS})"""

TEMPERATURE_BY_GROUP = f"""{WITH_COMMON},
grid AS (
    SELECT acorn_grouped, unnest(['Very Cold', 'Cold', 'Cool', 'Mild', 'Warm', 'Hot']) AS temp_bin,
           unnest([1, 2, 3, 4, 5, 6]) AS bin_no, unnest([-20, 5, 10, 15, 20, 25]) AS low,
           unnest([5, 10, 15, 20, 25, 40]) AS high
    FROM wealth),
points AS (FROM group_demands JOIN mean_weather USING (day))
SELECT grid.acorn_grouped, temp_bin, bin_no, count(demand) AS days, avg(demand) AS mean_demand
FROM grid LEFT JOIN points
  ON points.acorn_grouped = grid.acorn_grouped AND temperature_high > low
 AND temperature_high <= high
GROUP BY ALL"""

GROUP_TEMPERATURE_SLOPES = f"""{WITH_COMMON},
points AS (
    SELECT acorn_grouped, demand AS y, temperature_high AS x
    FROM group_demands JOIN mean_weather USING (day) WHERE temperature_high IS NOT NULL)
SELECT acorn_grouped, count(*) AS days,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       {correlation("x", "y")} AS correlation
FROM points GROUP BY acorn_grouped"""
