"""DuckDB reference queries for the exact results of :mod:`gridtally.plans.preparation`."""

from gridtally.plans.common_sql import (
    ENERGY_COLUMNS,
    SEASON,
    WITH_COMMON,
    format_columns,
)
from gridtally.plans.features_sql import DAILY_FEATURES

READING_LABEL_ENCODING = f"""{WITH_COMMON},
labelled AS (
    SELECT lclid, day, energy_sum, acorn_grouped, stdortou, {SEASON} AS season
    FROM readings JOIN households USING (lclid)
    WHERE day IS NOT NULL AND acorn_grouped IS NOT NULL AND stdortou IS NOT NULL)
SELECT *, (dense_rank() OVER (ORDER BY acorn_grouped) - 1)::INT AS group_code,
       (dense_rank() OVER (ORDER BY stdortou) - 1)::INT AS tariff_code,
       (dense_rank() OVER (ORDER BY season) - 1)::INT AS season_code
FROM labelled"""

_Z_SCORE_TEMPLATE = """(energy_{0} - (SELECT avg(energy_{0}) FROM train))
    / (SELECT if(min(energy_{0}) = max(energy_{0}), 1, stddev_pop(energy_{0})) FROM train)
    AS z_{0}"""

READING_STANDARD_SCALING = f"""{WITH_COMMON},
complete AS (FROM readings WHERE {format_columns("lclid, day, " + ENERGY_COLUMNS, "{} IS NOT NULL", " AND ")}),
divided AS (
    SELECT *, if(dense_rank() OVER (ORDER BY day) * 5
                 <= (SELECT count(DISTINCT day) FROM complete) * 4, 'train', 'test') AS split
    FROM complete),
train AS (FROM divided WHERE split = 'train')
SELECT lclid, day, split, {format_columns("sum, min, max, mean, median, std", _Z_SCORE_TEMPLATE)}
FROM divided"""

HOUSEHOLD_MINMAX_SCALING = f"""{WITH_COMMON},
ranges AS (SELECT lclid, min(kwh) AS min_kwh, max(kwh) AS max_kwh FROM all_series GROUP BY lclid)
SELECT *, if(min_kwh = max_kwh, 0, (kwh - min_kwh) / (max_kwh - min_kwh)) AS scaled
FROM all_series JOIN ranges USING (lclid)"""

HOUSEHOLD_LOOKBACK_WINDOWS = f"""{WITH_COMMON},
samples AS (
    SELECT lclid, day AS target_day,
           list(kwh) OVER (PARTITION BY lclid ORDER BY day
                           ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS inputs,
           kwh AS target_kwh
    FROM series QUALIFY len(inputs) = 24),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lclid ORDER BY target_day) AS n,
           count(*) OVER (PARTITION BY lclid) * 4 // 5 AS k
    FROM samples)
SELECT * EXCLUDE (n, k),
       CASE WHEN n <= k * 9 // 10 THEN 'train' WHEN n <= k THEN 'validation'
            ELSE 'test' END AS split
FROM numbered"""

_MINMAX_SCALE_TEMPLATE = """coalesce(({0} - min({0}) OVER whole)
    / nullif(max({0}) OVER whole - min({0}) OVER whole, 0), 0)"""

GROUP_HORIZON_WINDOWS = f"""{WITH_COMMON},
scaled AS (
    SELECT acorn_grouped, day, {_MINMAX_SCALE_TEMPLATE.format("demand")} AS target
    FROM group_demands WINDOW whole AS (PARTITION BY acorn_grouped)),
samples AS (
    SELECT acorn_grouped, row_number() OVER by_day - 51 AS sample_no, day AS target_day,
           list(target) OVER (by_day ROWS BETWEEN 50 PRECEDING AND 3 PRECEDING) AS inputs, target
    FROM scaled WINDOW by_day AS (PARTITION BY acorn_grouped ORDER BY day)
    QUALIFY sample_no >= 0 AND lead(day) OVER by_day IS NOT NULL)
SELECT *, if(sample_no < floor(count(*) OVER (PARTITION BY acorn_grouped) * 0.7::DOUBLE),
             'train', 'test') AS split
FROM samples"""

_STEP_CHANNELS = (
    "month, day_of_week, temperature_high, temperature_low, humidity, wind_speed, "
    "is_holiday::INT, num_active_households, avg_kwh_per_household_per_day"
)

MULTIVARIATE_WINDOWS = f"""
WITH steps AS (
    SELECT day, [{format_columns(_STEP_CHANNELS, _MINMAX_SCALE_TEMPLATE)}] AS step FROM ({DAILY_FEATURES})
    WHERE {format_columns(_STEP_CHANNELS, "{} IS NOT NULL", " AND ")} WINDOW whole AS ()),
numbered AS (SELECT *, row_number() OVER (ORDER BY day, step) - 25 AS sample_no FROM steps),
samples AS (
    SELECT sample_no, day AS target_day,
           list(step) OVER (ORDER BY sample_no ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS inputs,
           step[9] AS target
    FROM numbered QUALIFY sample_no >= 0)
SELECT *, if(sample_no < count(*) OVER () * 4 // 5, 'train', 'test') AS split FROM samples"""
