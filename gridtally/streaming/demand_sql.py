"""DuckDB reference queries for the final results of :mod:`gridtally.streaming.demand`."""

from gridtally.plans.common_sql import SEASON, TOTALS, WITH_COMMON
from gridtally.plans.loading_sql import WITH_DELIVERIES

STREAM_DAILY_DEMAND = f"{WITH_COMMON} FROM all_days"

STREAM_READING_FILES = f"""{WITH_DELIVERIES}
SELECT day, count(*) AS readings, {TOTALS} FROM accepted GROUP BY day"""

STREAM_HIGH_TIER_ALERTS = f"""{WITH_COMMON},
seasonal AS (SELECT day, acorn_grouped, {SEASON} AS season, demand FROM group_demands),
thresholds AS (
    SELECT acorn_grouped, season, list(demand ORDER BY demand)[(2 * count(*) + 2) // 3] AS threshold
    FROM seasonal WHERE day < DATE '2013-03-01' GROUP BY ALL)
FROM seasonal JOIN thresholds USING (acorn_grouped, season)
WHERE day >= DATE '2013-03-01' AND demand > threshold"""
