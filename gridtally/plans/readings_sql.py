"""DuckDB reference queries for the exact results of :mod:`gridtally.plans.readings`."""

from gridtally.plans.common_sql import (
    ENERGY_COLUMNS,
    SEASON,
    IS_ANALYSED_GROUP,
    WITH_COMMON,
    average_percentile_expr,
    box_stats_cte,
    tier_level_expr,
)

READING_BOX_STATS = f"""{WITH_COMMON},
tagged AS (
    SELECT 'season' AS dimension, season AS segment, {ENERGY_COLUMNS} FROM enriched
    UNION ALL SELECT 'group', acorn_grouped, {ENERGY_COLUMNS} FROM enriched WHERE {IS_ANALYSED_GROUP}
    UNION ALL SELECT 'tariff', stdortou, {ENERGY_COLUMNS} FROM enriched WHERE stdortou IN ('Std', 'ToU')),
points AS (FROM tagged UNPIVOT (x FOR measure IN ({ENERGY_COLUMNS}))),
{box_stats_cte("dimension, segment, measure")}
SELECT * EXCLUDE (mean_demand) RENAME (n AS readings) FROM boxes"""

READING_OUTLIERS = f"""{WITH_COMMON},
fences AS (
    SELECT acorn_grouped, quantile_cont(energy_sum, 0.25) AS q1,
           quantile_cont(energy_sum, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM enriched WHERE {IS_ANALYSED_GROUP} GROUP BY acorn_grouped)
SELECT lclid, day, acorn_grouped, energy_sum, if(energy_sum > high, 'high', 'low') AS side,
       if(energy_sum > high, high, low) AS fence
FROM enriched JOIN fences USING (acorn_grouped) WHERE energy_sum < low OR energy_sum > high"""

READING_TIERS = f"""{WITH_COMMON},
grouped AS (
    SELECT lclid, day, acorn_grouped, {SEASON} AS season, energy_sum
    FROM readings JOIN households USING (lclid)
    WHERE day IS NOT NULL AND energy_sum IS NOT NULL AND {IS_ANALYSED_GROUP}),
ranked AS (
    SELECT *, {average_percentile_expr("energy_sum", "acorn_grouped, season")} AS percentile
    FROM grouped)
SELECT *, ['Low', 'Normal', 'High'][1 + {tier_level_expr("percentile")}] AS tier FROM ranked"""
