"""DuckDB SQL equivalents of the jobs in :mod:`gridtally.plans.loading`."""

from gridtally.plans.common_sql import (
    ENERGY_COLUMNS,
    NAN_AS_NULL,
    TOTALS,
    WITH_COMMON,
    format_columns,
)

_SPLIT_FIELDS_TEMPLATE = """list_transform(
    regexp_extract_all({} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f))"""
_TEXT_FIELD_TEMPLATE = "fields[list_position(header, '{0}')] AS {0}"
_PARSE_NUMBER_TEMPLATE = r"""if(regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL) AS {0}"""
_PARSE_DAY_EXPR = r"""if(regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND day >= '0001', try_cast(day[:10] AS DATE), NULL) AS day"""

WITH_DELIVERIES = rf"""{WITH_COMMON},
split_files AS (
    SELECT file_id, received_at,
           list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
    FROM reading_files),
files AS (SELECT *, coalesce({_SPLIT_FIELDS_TEMPLATE.format("lines[1]")}, []) AS header FROM split_files),
split_lines AS (
    SELECT *, {_SPLIT_FIELDS_TEMPLATE.format("line")} AS fields
    FROM (SELECT file_id, received_at, header, unnest(lines[2:]) AS line FROM files)),
texts AS (
    SELECT file_id, received_at, len(fields) > len(header) AS is_wide,
           {format_columns("LCLid, day, " + ENERGY_COLUMNS, _TEXT_FIELD_TEMPLATE)}
    FROM split_lines),
parsed AS (
    SELECT file_id, received_at, is_wide, nullif(lclid, '') AS lclid, {_PARSE_DAY_EXPR},
           {format_columns(ENERGY_COLUMNS, _PARSE_NUMBER_TEMPLATE)}
    FROM texts),
accepted AS (FROM parsed WHERE NOT is_wide AND day IS NOT NULL)"""

INGEST_READING_FILES = (
    f"{WITH_DELIVERIES} SELECT file_id, lclid, day, {ENERGY_COLUMNS} FROM accepted"
)

READING_FILE_AUDIT = f"""{WITH_DELIVERIES}
SELECT file_id, count(is_wide) AS data_lines, count(*) FILTER (WHERE is_wide) AS too_wide,
       count(*) FILTER (WHERE NOT is_wide AND day IS NULL) AS bad_day,
       count(day) FILTER (WHERE NOT is_wide) AS accepted,
       count(day) FILTER (WHERE NOT is_wide AND ({format_columns("lclid, " + ENERGY_COLUMNS, "{} IS NULL", " OR ")}))
           AS incomplete,
       list_filter([{format_columns("LCLid, day, " + ENERGY_COLUMNS, "'{}'")}],
                   lambda name: NOT list_contains(header, name)) AS missing_columns
FROM files LEFT JOIN parsed USING (file_id) GROUP BY file_id, header"""

MERGE_READING_FILES = f"""{WITH_DELIVERIES}
SELECT lclid, day, {ENERGY_COLUMNS}, file_id FROM accepted WHERE lclid IS NOT NULL
QUALIFY rank() OVER (PARTITION BY lclid, day ORDER BY received_at DESC, file_id DESC) = 1
UNION ALL
SELECT lclid, day, {ENERGY_COLUMNS}, NULL FROM readings ANTI JOIN accepted USING (lclid, day)"""

DAILY_DEMAND_INCREMENTAL = f"""{WITH_COMMON}
SELECT day, {TOTALS}, count(DISTINCT date_trunc('quarter', received_at))::INT AS loads,
       max(date_trunc('quarter', received_at))::DATE AS last_load
FROM readings WHERE day IS NOT NULL GROUP BY day"""

_METRIC_COLUMNS = "mse, rmse, mae, r2"

METRICS_LOG_UPSERT = f"""
SELECT model_type, data_schema_version,
       {format_columns(_METRIC_COLUMNS, "round_even(if(isnan({0}), NULL, {0}), 4) AS {0}")}
FROM model_runs
QUALIFY row_number() OVER (PARTITION BY model_type, data_schema_version
                           ORDER BY logged_at DESC, run_id DESC) = 1
UNION ALL
SELECT model_type, data_schema_version, {format_columns(_METRIC_COLUMNS, NAN_AS_NULL)}
FROM prior_metrics ANTI JOIN model_runs USING (model_type, data_schema_version)"""
