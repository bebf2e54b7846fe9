"""DuckDB reference queries for :mod:`gridtally.plans.baselines`."""

from gridtally.plans.common_sql import (
    SEASON,
    WITH_COMMON,
    average_percentile_expr,
    format_columns,
    tier_level_expr,
)
from gridtally.plans.preparation_sql import HOUSEHOLD_LOOKBACK_WINDOWS

FORECAST_BASELINE_RESIDUALS = f"""{WITH_COMMON},
targets AS (
    SELECT day, demand AS actual_kwh, lag(demand, 3) OVER (ORDER BY day) AS predicted_kwh
    FROM demands QUALIFY row_number() OVER (ORDER BY day) BETWEEN 51 AND count(*) OVER () - 1),
divided AS (
    SELECT day, if(row_number() OVER (ORDER BY day) <= floor(count(*) OVER () * 0.7::DOUBLE),
                   'train', 'test') AS split, actual_kwh, predicted_kwh
    FROM targets)
SELECT *, actual_kwh - predicted_kwh AS residual,
       least(min(actual_kwh) OVER part, min(predicted_kwh) OVER part) AS range_low,
       greatest(max(actual_kwh) OVER part, max(predicted_kwh) OVER part) AS range_high
FROM divided WINDOW part AS (PARTITION BY split)"""

HOUSEHOLD_BASELINE_METRICS = f"""
SELECT lclid, count(*) AS n_test, avg(pow(target_kwh - inputs[24], 2)) AS mse, sqrt(mse) AS rmse,
       avg(abs(target_kwh - inputs[24])) AS mae,
       CASE WHEN n_test = 1 THEN NULL WHEN count(DISTINCT target_kwh) = 1 THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(target_kwh) END AS r2
FROM ({HOUSEHOLD_LOOKBACK_WINDOWS}) WHERE split = 'test' GROUP BY lclid"""

HOUSEHOLD_TIERS = f"""{WITH_COMMON},
ranked AS (
    SELECT *, {average_percentile_expr("kwh", "lclid, season")} AS percentile
    FROM (SELECT *, {SEASON} AS season FROM all_series))
SELECT lclid, day, {tier_level_expr("percentile")} AS level FROM ranked"""

_WITH_PREDICTIONS = f"""
WITH tiers(level, label) AS (VALUES (0, 'Low'), (1, 'Normal'), (2, 'High')),
guesses AS (
    SELECT label AS actual_tier, day,
           lag(label, 1, 'Normal') OVER (PARTITION BY lclid ORDER BY day) AS predicted_tier
    FROM ({HOUSEHOLD_TIERS}) JOIN tiers USING (level))"""

TIER_CONFUSION_MATRIX = f"""{_WITH_PREDICTIONS}
SELECT actual_tier, predicted_tier, count(day) AS household_days
FROM (SELECT label AS actual_tier, unnest(['Low', 'Normal', 'High']) AS predicted_tier FROM tiers)
LEFT JOIN guesses USING (actual_tier, predicted_tier) GROUP BY ALL"""

_METRIC_COLUMNS = '"precision", recall, f1'

TIER_CLASSIFICATION_REPORT = f"""{_WITH_PREDICTIONS},
shares AS (
    SELECT label,
           (SELECT coalesce(avg((actual_tier = label)::INT), 0) FROM guesses
            WHERE predicted_tier = label) AS p,
           (SELECT coalesce(avg((predicted_tier = label)::INT), 0) FROM guesses
            WHERE actual_tier = label) AS r,
           (SELECT count(*) FROM guesses WHERE actual_tier = label) AS support
    FROM tiers),
per_tier AS (
    SELECT label, p AS "precision", r AS recall, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
           support
    FROM shares),
report AS (
    FROM per_tier
    UNION ALL SELECT 'macro avg', {format_columns(_METRIC_COLUMNS, "avg({})")}, sum(support)::BIGINT FROM per_tier
    UNION ALL SELECT 'weighted avg',
                     {format_columns(_METRIC_COLUMNS, "sum({} * support) / greatest(sum(support), 1)")},
                     sum(support)::BIGINT FROM per_tier)
SELECT *, (SELECT coalesce(avg((actual_tier = predicted_tier)::INT), 0) FROM guesses) AS accuracy
FROM report"""
