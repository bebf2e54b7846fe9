"""DuckDB SQL equivalents of the model-independent parts of the forecasting jobs."""

from gridtally.plans.preparation_sql import HOUSEHOLD_LOOKBACK_WINDOWS

BACKTEST_SAMPLES = f"""
SELECT lclid, target_day, date_trunc('quarter', target_day)::DATE AS quarter_start,
       rank() OVER (ORDER BY date_trunc('quarter', target_day)) - 1 AS n_history,
       target_kwh AS actual_kwh, inputs[-1] AS last_kwh
FROM ({HOUSEHOLD_LOOKBACK_WINDOWS}) QUALIFY n_history > 0"""
