"""Input table schemas and their header mappings for the CSV export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from gridtally.domain import ENERGY_MEASURES, WEATHER_MEASURES

Schema = Mapping[str, str]
"""An ordered mapping of column names to SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )


@dataclass(frozen=True)
class TableSpec:
    """The specification of an input table.

    Attributes:
        name: Base file name, looked up as ``<name>.parquet`` and ``<name>.csv``.
        schema: The columns that the jobs use. Other columns are ignored.
        export_name: Alternative file name used by the metering export.
        headers: CSV headers that differ from the column names.
        optional: Columns that may be missing from a CSV file.
        free_text: Whether quoted CSV fields may contain line breaks.
    """

    name: str
    schema: Schema
    export_name: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    free_text: bool = False


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


METRIC_COLUMNS = ("mse", "rmse", "mae", "r2")

_WEATHER_SCHEMA = {
    "temperature_max_time": "timestamp_ntz",
    "temperature_min_time": "timestamp_ntz",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
    "summary": "string",
}

# The four tables of the metering export, with its file names and headers.
READINGS = TableSpec(
    "daily_readings",
    {
        "lclid": "string",
        "day": "date",
        **dict.fromkeys(ENERGY_MEASURES, "double"),
        "received_at": "timestamp_ntz",
    },
    export_name="daily_dataset.csv",
    headers={"lclid": "LCLid"},
    optional=("received_at",),
)
HOUSEHOLDS = TableSpec(
    "households",
    {"lclid": "string", "acorn_grouped": "string", "stdortou": "string"},
    export_name="informations_households.csv",
    headers={
        "lclid": "LCLid",
        "acorn_grouped": "Acorn_grouped",
        "stdortou": "stdorToU",
    },
)
WEATHER = TableSpec(
    "weather_daily",
    _WEATHER_SCHEMA,
    export_name="weather_daily_darksky.csv",
    headers={name: _to_camel_case(name) for name in _WEATHER_SCHEMA},
    optional=("summary",),
    free_text=True,
)
HOLIDAYS = TableSpec(
    "holidays",
    {"bank_holiday": "date", "holiday_type": "string"},
    export_name="uk_bank_holidays.csv",
    headers={"bank_holiday": "Bank holidays", "holiday_type": "Type"},
    free_text=True,
)
EXPORT_TABLES = (READINGS, HOUSEHOLDS, WEATHER, HOLIDAYS)

DELIVERIES = TableSpec(
    "reading_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    free_text=True,
)
PRIOR_METRICS = TableSpec(
    "prior_metrics",
    {
        "model_type": "string",
        "data_schema_version": "string",
        **dict.fromkeys(METRIC_COLUMNS, "double"),
    },
    free_text=True,
)
MODEL_RUNS = TableSpec(
    "model_runs",
    {"run_id": "bigint", "logged_at": "timestamp_ntz", **PRIOR_METRICS.schema},
)
