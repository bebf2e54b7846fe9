"""SQL fragments shared by the DuckDB reference queries.

The queries define each job's expected output, favouring simplicity over scalability, and reuse none
of the library's formulas. They expect each input table to be registered as a view of the same name.
"""

ENERGY_COLUMNS = (
    "energy_sum, energy_min, energy_max, energy_mean, energy_median, energy_std"
)
WEATHER_COLUMNS = (
    "temperature_high, temperature_low, temperature_max, temperature_min, "
    "apparent_temperature_high, apparent_temperature_low, humidity, wind_speed, cloud_cover, "
    "pressure, visibility"
)
CUTOFF = "DATE '2014-02-27'"
IS_ANALYSED_GROUP = "acorn_grouped IN ('Adversity', 'Comfortable', 'Affluent')"
SEASON = """CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) <= 5 THEN 'Spring'
                 WHEN month(day) <= 8 THEN 'Summer' ELSE 'Fall' END"""
SEASON_CODE = f"list_position(['Fall', 'Spring', 'Summer', 'Winter'], {SEASON}) - 1"
IS_NAMED_HOLIDAY = (
    "EXISTS (FROM holidays WHERE bank_holiday = day AND holiday_type IS NOT NULL)"
)
TOTALS = """coalesce(sum(energy_sum), 0) AS total_kwh_per_day,
    count(DISTINCT lclid) AS num_active_households,
    coalesce(sum(energy_sum), 0) / nullif(count(DISTINCT lclid), 0)
        AS avg_kwh_per_household_per_day"""


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Apply ``template`` to each comma-separated column and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns.split(", "))


def average_percentile_expr(value_col: str, partition_by: str) -> str:
    """Return SQL for a value's rank in its partition (ties averaged) divided by partition size."""
    return f"""(rank() OVER (PARTITION BY {partition_by} ORDER BY {value_col})
        + (count(*) OVER (PARTITION BY {partition_by}, {value_col}) - 1) / 2)
        / count(*) OVER (PARTITION BY {partition_by})"""


def tier_level_expr(percentile: str) -> str:
    return f"CASE WHEN {percentile} <= 1 / 3 THEN 0 WHEN {percentile} <= 2 / 3 THEN 1 ELSE 2 END"


def correlation(x: str, y: str) -> str:
    not_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {not_null} > 1 AND count(DISTINCT {y}) {not_null} > 1
                    THEN corr({x}, {y}) END"""


def box_stats_cte(keys: str) -> str:
    """Return SQL for the ``boxes`` CTE: box plot statistics of ``points.x`` grouped by ``keys``."""
    within_iqr_bounds = "x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""quartiles AS (
    SELECT {keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY ALL),
boxes AS (
    SELECT {keys}, count(*) AS n, avg(x) AS mean_demand, q1, median, q3,
           min(x) FILTER (WHERE {within_iqr_bounds}) AS whisker_low,
           max(x) FILTER (WHERE {within_iqr_bounds}) AS whisker_high,
           count(*) FILTER (WHERE NOT {within_iqr_bounds}) AS outliers
    FROM points JOIN quartiles USING ({keys}) GROUP BY ALL)"""


NAN_AS_NULL = "if(isnan({0}), NULL, {0}) AS {0}"

WITH_COMMON = f"""
WITH readings AS (SELECT * REPLACE ({format_columns(ENERGY_COLUMNS, NAN_AS_NULL)}) FROM daily_readings),
weather AS (SELECT * REPLACE ({format_columns(WEATHER_COLUMNS, NAN_AS_NULL)}) FROM weather_daily),
observations AS (
    SELECT temperature_max_time::DATE AS day, {WEATHER_COLUMNS} FROM weather
    WHERE temperature_max_time IS NOT NULL),
mean_weather AS (
    SELECT day, count(*) AS observations, {format_columns(WEATHER_COLUMNS, "avg({0}) AS {0}")}
    FROM observations GROUP BY day),
all_days AS (SELECT day, {TOTALS} FROM readings WHERE day IS NOT NULL GROUP BY day),
days AS (FROM all_days WHERE day <= {CUTOFF}),
demands AS (
    SELECT day, avg_kwh_per_household_per_day AS demand FROM days WHERE num_active_households > 0),
all_group_days AS (
    SELECT day, acorn_grouped, {TOTALS} FROM readings JOIN households USING (lclid)
    WHERE day IS NOT NULL AND {IS_ANALYSED_GROUP} GROUP BY day, acorn_grouped),
group_demands AS (
    SELECT day, acorn_grouped, avg_kwh_per_household_per_day AS demand
    FROM all_group_days WHERE day <= {CUTOFF}),
tariff_days AS (
    SELECT day, stdortou, {TOTALS} FROM readings JOIN households USING (lclid)
    WHERE day IS NOT NULL AND stdortou IS NOT NULL GROUP BY day, stdortou),
wealth(acorn_grouped, wealth_order) AS (
    VALUES ('Adversity', 1), ('Comfortable', 2), ('Affluent', 3)),
enriched AS (
    SELECT lclid, day, {ENERGY_COLUMNS}, {SEASON} AS season, acorn_grouped, stdortou
    FROM readings LEFT JOIN households USING (lclid)
    WHERE {format_columns("lclid, day, " + ENERGY_COLUMNS, "{} IS NOT NULL", " AND ")}
      AND coalesce(acorn_grouped, '') NOT IN ('ACORN-U', 'ACORN-')),
all_series AS (
    SELECT lclid, day, avg(energy_sum) AS kwh FROM readings
    WHERE lclid IS NOT NULL AND day IS NOT NULL AND energy_sum IS NOT NULL GROUP BY ALL),
series AS (FROM all_series WHERE day <= {CUTOFF})"""
