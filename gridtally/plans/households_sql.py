"""DuckDB SQL equivalents of the jobs in :mod:`gridtally.plans.households`."""

from gridtally.plans.common_sql import WEATHER_COLUMNS, WITH_COMMON, correlation

HOUSEHOLD_ROLLING_MEAN = f"""{WITH_COMMON},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY day) AS n FROM all_series)
SELECT lclid, day, kwh,
       CASE WHEN n - lag(n, 29) OVER (PARTITION BY lclid ORDER BY day) = 29
            THEN avg(kwh) OVER (PARTITION BY lclid ORDER BY day ROWS 29 PRECEDING)
       END AS rolling_mean
FROM numbered"""

HOUSEHOLD_SUMMARY = f"""{WITH_COMMON}
SELECT lclid, count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day,
       count(energy_sum) AS readings, avg(energy_sum) AS mean, stddev_samp(energy_sum) AS stddev,
       min(energy_sum) AS minimum, quantile_cont(energy_sum, 0.25) AS q1,
       quantile_cont(energy_sum, 0.5) AS median, quantile_cont(energy_sum, 0.75) AS q3,
       max(energy_sum) AS maximum
FROM readings WHERE lclid IS NOT NULL GROUP BY lclid"""

HOUSEHOLD_MONTHLY_PROFILE = f"""{WITH_COMMON},
grid AS (
    SELECT lclid, unnest(range(1, 13))::INT AS month FROM (SELECT DISTINCT lclid FROM series))
SELECT lclid, month, count(kwh) AS days, avg(kwh) AS mean_kwh
FROM grid LEFT JOIN (SELECT *, month(day) AS month FROM series) USING (lclid, month)
GROUP BY ALL"""

HOUSEHOLD_WEATHER_CORRELATION = f"""{WITH_COMMON},
joined AS (SELECT lclid, kwh, {WEATHER_COLUMNS} FROM series LEFT JOIN mean_weather USING (day))
SELECT lclid, measure, count(x) AS days, {correlation("x", "kwh")} AS correlation
FROM joined UNPIVOT INCLUDE NULLS (x FOR measure IN ({WEATHER_COLUMNS})) GROUP BY lclid, measure"""

HOUSEHOLD_RAMP_UP = f"""{WITH_COMMON},
visits AS (
    SELECT lclid, date_trunc('month', day)::DATE AS month_start,
           day = min(day) OVER (PARTITION BY lclid) AS is_first,
           day = max(day) OVER (PARTITION BY lclid) AS is_last
    FROM readings WHERE lclid IS NOT NULL AND day IS NOT NULL),
months AS (
    SELECT month_start, count(DISTINCT lclid) AS active,
           count(DISTINCT lclid) FILTER (WHERE is_first) AS joined,
           count(DISTINCT lclid) FILTER (WHERE is_last) AS last_seen
    FROM visits GROUP BY month_start)
SELECT *, (sum(joined) OVER (ORDER BY month_start))::BIGINT AS joined_so_far FROM months"""
