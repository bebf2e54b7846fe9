"""DuckDB reference queries for :mod:`gridtally.plans.demand`."""

from gridtally.plans.common_sql import CUTOFF, WITH_COMMON

DAILY_DEMAND = f"""{WITH_COMMON}
SELECT day, (row_number() OVER (ORDER BY day) - 1)::INT AS day_no, * EXCLUDE (day),
       year(day)::INT AS year, month(day)::INT AS month, monthname(day) AS month_name,
       (isodow(day) - 1)::INT AS day_of_week, dayname(day) AS day_of_week_name
FROM days"""

RAMP_UP_ENDS = f"""{WITH_COMMON},
ends AS (
    (SELECT 'first' AS series_end, * FROM days ORDER BY day LIMIT 5)
    UNION ALL (SELECT 'last', * FROM days ORDER BY day DESC LIMIT 5))
SELECT series_end, (row_number() OVER (PARTITION BY series_end ORDER BY day))::INT AS place,
       day, num_active_households
FROM ends"""

GROUP_DEMAND = f"""{WITH_COMMON}
SELECT day, acorn_grouped, wealth_order, total_kwh_per_day, num_active_households,
       avg_kwh_per_household_per_day
FROM all_group_days JOIN wealth USING (acorn_grouped) WHERE day <= {CUTOFF}"""

TARIFF_DEMAND = f"{WITH_COMMON} FROM tariff_days"

_FILTERED_DEMAND_TEMPLATE = (
    "sum(energy_sum) FILTER (WHERE {0}) / count(DISTINCT lclid) FILTER (WHERE {0})"
)

SEGMENT_DEMAND_WIDE = f"""{WITH_COMMON}
SELECT day,
       {_FILTERED_DEMAND_TEMPLATE.format("acorn_grouped = 'Adversity'")} AS adversity,
       {_FILTERED_DEMAND_TEMPLATE.format("acorn_grouped = 'Comfortable'")} AS comfortable,
       {_FILTERED_DEMAND_TEMPLATE.format("acorn_grouped = 'Affluent'")} AS affluent,
       {_FILTERED_DEMAND_TEMPLATE.format("stdortou = 'Std'")} AS tariff_std,
       {_FILTERED_DEMAND_TEMPLATE.format("stdortou = 'ToU'")} AS tariff_tou
FROM enriched GROUP BY day"""

SEGMENT_TRENDS = f"""{WITH_COMMON},
tagged AS (
    SELECT 'group' AS dimension, acorn_grouped AS segment, * FROM enriched
    UNION ALL SELECT 'tariff', stdortou, * FROM enriched),
cells AS (
    SELECT dimension, segment, day, sum(energy_sum) / count(DISTINCT lclid) AS demand
    FROM tagged WHERE segment IS NOT NULL GROUP BY ALL)
SELECT dimension, segment, day, demand,
       CASE WHEN count(demand) OVER span = 30 THEN avg(demand) OVER span END AS rolling_mean
FROM (SELECT DISTINCT dimension, segment FROM cells)
JOIN (SELECT DISTINCT dimension, day FROM cells) USING (dimension)
LEFT JOIN cells USING (dimension, segment, day)
WINDOW span AS (PARTITION BY dimension, segment ORDER BY day ROWS 29 PRECEDING)"""
