"""DuckDB SQL equivalent of the samples built in :mod:`gridtally.plans.regression`."""

from gridtally.plans.common_sql import (
    IS_NAMED_HOLIDAY,
    SEASON_CODE,
    IS_ANALYSED_GROUP,
    WITH_COMMON,
)

READING_SAMPLES = f"""{WITH_COMMON}
SELECT lclid, day,
       list_position(['Adversity', 'Affluent', 'Comfortable'], acorn_grouped) - 1 AS group_code,
       (stdortou = 'ToU')::INT AS tariff_code, ({IS_NAMED_HOLIDAY})::INT AS is_holiday,
       temperature_high, {SEASON_CODE} AS season_code, energy_sum
FROM readings JOIN households USING (lclid) JOIN mean_weather USING (day)
WHERE energy_sum IS NOT NULL AND temperature_high IS NOT NULL AND {IS_ANALYSED_GROUP}
  AND stdortou IN ('Std', 'ToU')"""
