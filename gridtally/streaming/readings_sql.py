"""DuckDB reference queries for the final results of :mod:`gridtally.streaming.readings`."""

from gridtally.plans.common_sql import IS_NAMED_HOLIDAY, WITH_COMMON

STREAM_ENRICHED_READINGS = f"""{WITH_COMMON}
SELECT lclid, day, energy_sum, acorn_grouped, stdortou, season, temperature_high,
       {IS_NAMED_HOLIDAY} AS is_holiday
FROM enriched LEFT JOIN mean_weather USING (day)"""

STREAM_QUALITY_MONITOR = f"""{WITH_COMMON}
SELECT received_at::DATE AS arrival_day, count(*) AS readings,
       count(*) - count(r.lclid) AS null_ids, count(*) - count(day) AS null_days,
       count(*) - count(energy_sum) AS null_energy, count(r.lclid) - count(h.lclid) AS unregistered,
       count(*) FILTER (WHERE received_at::DATE - day > 1) AS late,
       max(received_at::DATE - day)::INT AS max_delay_days
FROM readings AS r LEFT JOIN households AS h ON r.lclid = h.lclid GROUP BY arrival_day"""

STREAM_HOUSEHOLD_LOOKBACK = f"""{WITH_COMMON}
SELECT lclid, min(day) AS first_day, max(day) AS last_day, list(kwh ORDER BY day) AS recent_kwh,
       count(*) = 24 AS is_ready
FROM (FROM all_series QUALIFY row_number() OVER (PARTITION BY lclid ORDER BY day DESC) <= 24)
GROUP BY lclid"""
