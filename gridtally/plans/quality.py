"""Data quality checks and profiling to run on the inputs before any analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY
from gridtally.functions.expressions import literal, aliased_exprs
from gridtally.operators.checks import (
    profile_columns,
    summarize_duplicate_keys,
    assert_checks_passed,
    run_checks,
)
from gridtally.operators.enrich import aggregate_daily_weather, get_weather_observations
from gridtally.operators.merges import union_with_tag
from gridtally.sources.inputs import Inputs
from gridtally.sources.schemas import EXPORT_TABLES
from gridtally.sources.scratch import materialize

_EXPECTED_UNIQUE_KEYS = {
    "daily_readings": ["lclid", "day"],
    "households": ["lclid"],
    "weather_daily": ["CAST(temperature_max_time AS DATE)"],
    "holidays": ["bank_holiday"],
}


def check_inputs(inputs: Inputs, cutoff: date) -> DataFrame:
    """Compute the :func:`input_checks` results for the given inputs."""
    daily_counts = inputs.readings.groupBy("day").agg(
        *aliased_exprs(readings="count(*)")
    )
    within_cutoff = f"day <= {literal(cutoff)}"
    day_checks = {"days_parsed": ("sum(IF(day IS NULL, readings, 0))", "0")}
    weather_lookups = {
        "raw": get_weather_observations(inputs.weather),
        "mean": aggregate_daily_weather(inputs.weather),
    }
    for name, lookup in weather_lookups.items():
        daily_counts = daily_counts.join(
            lookup.groupBy("day").agg(*aliased_exprs(**{name: "count(*)"})),
            "day",
            "left",
        )
        joined_row_count = f"sum(IF({within_cutoff}, coalesce({name}, 1), 0))"
        day_checks[f"{name}_join_rows"] = (
            joined_row_count,
            f"count_if({within_cutoff})",
        )
        day_checks[f"{name}_join_unique"] = (
            f"count_if({within_cutoff} AND {name} > 1)",
            "0",
        )

    reporting_ids = inputs.readings.selectExpr("lclid", "true AS reports")
    registered_ids = inputs.households.selectExpr("lclid", "false AS reports")
    ids = reporting_ids.union(registered_ids).dropna().distinct()
    coverage = run_checks(
        ids, household_count=("count_if(reports)", "count_if(NOT reports)")
    )
    return run_checks(daily_counts, **day_checks).union(coverage)


def input_checks(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, strict: bool = False
) -> DataFrame:
    """Run six checks covering date parsing, household coverage and weather join fan-out.

    The join checks run on the raw observations and on their daily means, which shows why the
    means are needed. With ``strict``, a failed check raises :class:`CheckFailedError`.
    """
    checks = check_inputs(Inputs(spark, input_dir), cutoff)
    if strict:
        checks = materialize(checks)
        assert_checks_passed(checks)
    return checks


def input_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every input column."""
    inputs = Inputs(spark, input_dir)
    profiles = {
        spec.name: profile_columns(inputs.table(spec)) for spec in EXPORT_TABLES
    }
    return union_with_tag(profiles, "table_name")


def duplicate_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate keys per input table. Duplicates inflate totals and cause join fan-out."""
    inputs = Inputs(spark, input_dir)
    reports = {
        spec.name: summarize_duplicate_keys(
            inputs.table(spec), _EXPECTED_UNIQUE_KEYS[spec.name]
        )
        for spec in EXPORT_TABLES
    }
    return union_with_tag(reports, "table_name")


def household_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return IDs found only in readings (``unregistered``) or only in households (``silent``)."""
    inputs = Inputs(spark, input_dir)
    reading_stats = (
        inputs.readings.filter("lclid IS NOT NULL")
        .groupBy("lclid")
        .agg(
            *aliased_exprs(
                readings="count(*)", first_day="min(day)", last_day="max(day)"
            )
        )
    )
    registered_ids = inputs.households.selectExpr("lclid", "true AS registered")
    return (
        reading_stats.join(registered_ids, "lclid", "full")
        .filter("readings IS NULL OR registered IS NULL")
        .selectExpr(
            "lclid",
            "IF(registered, 'silent', 'unregistered') AS status",
            "coalesce(readings, 0) AS readings",
            "first_day",
            "last_day",
        )
    )
