"""DuckDB reference queries for :mod:`gridtally.plans.quality`."""

from gridtally.plans.common_sql import (
    ENERGY_COLUMNS,
    WEATHER_COLUMNS,
    WITH_COMMON,
    format_columns,
)

INPUT_CHECKS = f"""{WITH_COMMON},
raw_join AS (SELECT day FROM days LEFT JOIN observations USING (day)),
mean_join AS (SELECT day FROM days LEFT JOIN mean_weather USING (day)),
outcomes(check_name, observed, expected) AS (
    SELECT 'days_parsed', count(*), 0 FROM readings WHERE day IS NULL
    UNION ALL SELECT 'household_count', count(DISTINCT lclid), (SELECT count(*) FROM households)
              FROM readings
    UNION ALL SELECT 'raw_join_rows', count(*), (SELECT count(*) FROM days) FROM raw_join
    UNION ALL SELECT 'mean_join_rows', count(*), (SELECT count(*) FROM days) FROM mean_join
    UNION ALL SELECT 'raw_join_unique', count(*), 0
              FROM (SELECT day FROM raw_join GROUP BY day HAVING count(*) > 1)
    UNION ALL SELECT 'mean_join_unique', count(*), 0
              FROM (SELECT day FROM mean_join GROUP BY day HAVING count(*) > 1))
SELECT *, observed = expected AS passed FROM outcomes"""


def _build_profile_query(table_name: str, source: str, columns: str) -> str:
    return format_columns(
        columns,
        f"""
SELECT '{table_name}' AS table_name, '{{0}}' AS column_name, count(*) AS row_count,
       count(*) - count({{0}}) AS null_count, null_count / nullif(row_count, 0) AS null_share,
       count(DISTINCT {{0}}) AS distinct_values
FROM {source}""",
        " UNION ALL ",
    )


INPUT_PROFILE = WITH_COMMON + " UNION ALL ".join(
    [
        _build_profile_query(
            "daily_readings", "readings", f"lclid, day, {ENERGY_COLUMNS}, received_at"
        ),
        _build_profile_query(
            "households", "households", "lclid, acorn_grouped, stdortou"
        ),
        _build_profile_query(
            "weather_daily",
            "weather",
            f"temperature_max_time, temperature_min_time, {WEATHER_COLUMNS}, summary",
        ),
        _build_profile_query("holidays", "holidays", "bank_holiday, holiday_type"),
    ]
)


def _build_duplicate_keys_query(table_name: str, keys: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS keyed_rows,
       count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       keyed_rows - distinct_keys AS extra_rows, coalesce(max(n), 0) AS most_rows
FROM (SELECT count(*) AS n FROM {table_name} WHERE {format_columns(keys, "{} IS NOT NULL", " AND ")}
      GROUP BY {keys})"""


DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    [
        _build_duplicate_keys_query("daily_readings", "lclid, day"),
        _build_duplicate_keys_query("households", "lclid"),
        _build_duplicate_keys_query("weather_daily", "temperature_max_time::DATE"),
        _build_duplicate_keys_query("holidays", "bank_holiday"),
    ]
)

HOUSEHOLD_COVERAGE = """
SELECT lclid, 'unregistered' AS status, count(*) AS readings, min(day) AS first_day,
       max(day) AS last_day
FROM daily_readings ANTI JOIN households USING (lclid) WHERE lclid IS NOT NULL GROUP BY lclid
UNION ALL
SELECT lclid, 'silent', 0, NULL, NULL FROM households ANTI JOIN daily_readings USING (lclid)"""
