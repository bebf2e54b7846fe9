"""DuckDB reference queries for :mod:`gridtally.plans.profiles`."""

from gridtally.plans.common_sql import (
    IS_ANALYSED_GROUP,
    WITH_COMMON,
    box_stats_cte,
    format_columns,
)

DEMAND_SUMMARY = WITH_COMMON + format_columns(
    "total_kwh_per_day, num_active_households, avg_kwh_per_household_per_day",
    """
SELECT '{0}' AS measure, count(x) AS days, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT {0}::DOUBLE AS x FROM days)""",
    " UNION ALL ",
)

DEMAND_HISTOGRAM = f"""{WITH_COMMON},
extent AS (
    SELECT if(min(demand) = max(demand), 0.5, 0) AS margin,
           min(demand) - margin AS low, max(demand) + margin AS high
    FROM demands HAVING count(*) > 0),
bins AS (
    SELECT n::INT AS bin_no, low + (n - 1) * ((high - low) / 50) AS lower_edge,
           if(n = 50, high, low + n * ((high - low) / 50)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 51)) AS n FROM extent))
SELECT bin_no, lower_edge, upper_edge, count(demand) AS days
FROM bins LEFT JOIN demands ON demand >= lower_edge AND (demand < upper_edge OR bin_no = 50)
GROUP BY ALL"""

DEMAND_BOX_STATS = f"""{WITH_COMMON},
points AS (SELECT 1 AS whole, day, demand AS x FROM demands), {box_stats_cte("whole")}
SELECT n AS days, q1, median, q3, whisker_low, whisker_high, outliers,
       (SELECT coalesce(list(day ORDER BY day), []) FROM points
        WHERE x NOT BETWEEN whisker_low AND whisker_high) AS outlier_days
FROM boxes"""

SEASONALITY_PROFILES = f"""{WITH_COMMON},
padded AS (
    FROM demands UNION ALL SELECT DATE '2001-01-01' + n::INT, NULL FROM range(365) AS a_year(n)),
periods AS (
    SELECT 'month' AS profile, month(day) AS n, monthname(day) AS label, demand FROM padded
    UNION ALL SELECT 'weekday', isodow(day) - 1, dayname(day), demand FROM padded
    UNION ALL SELECT 'year', year(day), year(day)::TEXT, demand FROM demands)
SELECT profile, n::INT AS period_no, label, count(demand) AS days, avg(demand) AS mean_demand
FROM periods GROUP BY ALL"""

HOUSEHOLD_GROUP_COUNTS = f"""
SELECT acorn_grouped, count(*) AS household_count, count(*) / sum(count(*)) OVER () AS share,
       {IS_ANALYSED_GROUP} AS is_analysed
FROM households WHERE acorn_grouped IS NOT NULL GROUP BY acorn_grouped"""

GROUP_PROFILE = f"""{WITH_COMMON},
points AS (SELECT acorn_grouped, demand AS x FROM group_demands), {box_stats_cte("acorn_grouped")}
SELECT acorn_grouped, wealth_order, coalesce(n, 0) AS days, mean_demand, q1, median, q3,
       whisker_low, whisker_high, coalesce(outliers, 0) AS outliers
FROM wealth LEFT JOIN boxes USING (acorn_grouped)"""

TARIFF_PROFILE = f"""{WITH_COMMON},
points AS (SELECT stdortou, avg_kwh_per_household_per_day AS x FROM tariff_days),
{box_stats_cte("stdortou")}
SELECT * RENAME (n AS days) FROM boxes"""

HOLIDAY_PROFILE = f"""{WITH_COMMON},
points AS (
    SELECT holiday_type IS NOT NULL AS is_holiday, demand AS x
    FROM demands LEFT JOIN holidays ON bank_holiday = day),
{box_stats_cte("is_holiday")}
SELECT * RENAME (n AS entries) FROM boxes"""
