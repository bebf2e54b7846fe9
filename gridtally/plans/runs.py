"""Resumable pipeline entry points that run multiple jobs into one output directory.

Rerunning with the same output directory reuses completed results and recomputes the rest. A result
is reused only if its input files are unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.domain import CUTOFF_DAY
from gridtally.functions.expressions import create_literal_df
from gridtally.models.metrics_log import MetricsLog
from gridtally.models.samples import Regressor
from gridtally.operators.checks import assert_checks_passed
from gridtally.operators.demand import (
    filter_analysed_groups,
    filter_valid_days,
    roll_up_demand,
    segment_demand,
)
from gridtally.operators.describe import fill_missing_cells
from gridtally.operators.merges import union_with_tag
from gridtally.plans import demand, profiles, weather
from gridtally.plans.classification import classify_group_days
from gridtally.plans.features import build_daily_features, label_group_days
from gridtally.plans.forecasting import (
    filter_complete_steps,
    forecast_from_features,
    forecast_three_days,
)
from gridtally.plans.quality import check_inputs
from gridtally.plans.regression import (
    compare_regressors,
    build_comparison_samples,
    build_default_regressors,
)
from gridtally.sources import schemas
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Documents, Outputs
from gridtally.sources.tables import StoredTable

log = logging.getLogger(__name__)

_STAGE_SCHEMA = {
    "stage": "string",
    "status": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
}


def _ensure_consistent_settings(
    outputs: Outputs, run_name: str, **settings: str
) -> None:
    """Save the run's settings, or raise if the output directory already has different ones."""
    settings_store = outputs.documents(f"{run_name}_settings")
    if not settings_store.exists():
        settings_store.add(settings)
    elif (previous := settings_store.latest()) != settings:
        raise ValueError(
            f"{outputs.folder.path} holds a run with {previous}; take a new folder."
        )


def _run_stage(
    outputs: Outputs,
    name: str,
    made_from: str,
    source: Callable[[], DataFrame],
    work: Callable[[], DataFrame],
) -> dict:
    """Run a stage and record its status and its input and output row counts.

    The stage is skipped if its latest run succeeded with the same ``made_from`` fingerprint.
    """
    status_store = outputs.documents(f"stages/{name}")
    result = {"stage": name, "status": "ok", "made_from": made_from}
    if (
        status_store.exists()
        and (previous := status_store.latest()).items() >= result.items()
    ):
        return previous
    status_store.add({**result, "status": "begun"})
    try:
        result["rows_in"] = source().count()
        result["rows_out"] = work().count()
    except Exception as error:
        log.exception("Stage %s failed", name)
        result |= {"status": "failed", "error": str(error)}
    status_store.add(result)
    return result


def model_suite_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    regressors: Mapping[str, Regressor] | None = None,
) -> DataFrame:
    """Write the daily features once, then run the regressor comparison and forecast concurrently.

    Returns each stage's status with its input and output row counts. A failed stage is recorded
    with its error under ``stages`` and doesn't stop the other branch. Changing ``regressors``
    reruns the comparison.
    """
    inputs = Inputs(spark, input_dir, strict=True)
    outputs = Outputs(spark, output_dir)
    features_table, regressors = (
        outputs.table("daily_features"),
        regressors or build_default_regressors(),
    )
    fingerprint = inputs.fingerprint(
        schemas.READINGS, schemas.WEATHER, schemas.HOLIDAYS
    )

    def read_features() -> DataFrame:
        if features_result["status"] != "ok":
            raise FileNotFoundError("There are no daily features of the current inputs")
        return features_table.read()

    def run_regression() -> DataFrame:
        metrics_log = MetricsLog(outputs)
        metric_rows = compare_regressors(
            read_features(), outputs, metrics_log, regressors
        ).collect()
        if failed := [row.model_type for row in metric_rows if row.mse is None]:
            raise RuntimeError(f"These regressors failed: {', '.join(failed)}")
        return metrics_log.read()

    features_result = _run_stage(
        outputs,
        "features",
        fingerprint,
        source=lambda: inputs.readings,
        work=lambda: features_table.replace(build_daily_features(inputs)),
    )
    branches = {
        "regression": (
            f"{fingerprint} {regressors}",
            lambda: build_comparison_samples(read_features())[0],
            run_regression,
        ),
        "forecast": (
            fingerprint,
            lambda: filter_complete_steps(read_features()),
            lambda: forecast_from_features(read_features(), outputs),
        ),
    }
    branch_results = run_concurrently_or_raise(
        spark,
        {
            name: partial(_run_stage, outputs, name, *args)
            for name, args in branches.items()
        },
    )
    rows = [
        [stage.get(column) for column in _STAGE_SCHEMA]
        for stage in (features_result, *branch_results.values())
    ]
    return create_literal_df(spark, _STAGE_SCHEMA, rows)


def _write_if_inputs_changed(
    table: StoredTable, made_from: str, write: Callable[[], object]
) -> None:
    """Call ``write`` unless the table exists and was last written from the same input files."""
    fingerprint_store = Documents(table.folder / "_made_from")
    if fingerprint_store.exists():
        if fingerprint_store.latest() == made_from and table.exists():
            return
        fingerprint_store.add(None)
    write()
    fingerprint_store.add(made_from)


def full_analysis_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DAY,
    strict: bool = False,
) -> DataFrame:
    """Validate, profile, classify and forecast; write each result and return the row counts.

    Data quality checks run first, and with ``strict`` any failure aborts the run. All other results
    derive from one persisted table of demand by day, group and tariff, so they share a single scan
    of the readings, which isn't repeated on restart.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    _ensure_consistent_settings(outputs, "analysis", cutoff=cutoff.isoformat())
    fingerprint = inputs.fingerprint(*schemas.EXPORT_TABLES)

    def get_or_build_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = outputs.table(name)
        _write_if_inputs_changed(table, fingerprint, lambda: table.replace(build()))
        return table.read()

    def get_or_build_export(name: str, export: Callable[[], DataFrame]) -> DataFrame:
        _write_if_inputs_changed(outputs.csv(name), fingerprint, export)
        return outputs.csv(name).read()

    checks = get_or_build_table("input_checks", lambda: check_inputs(inputs, cutoff))
    if strict:
        assert_checks_passed(checks)
    attributes = ["acorn_grouped", "stdortou"]
    segments = get_or_build_table(
        "segment_demand",
        lambda: segment_demand(
            filter_valid_days(inputs.readings), inputs.households, attributes
        ),
    )
    daily_df = roll_up_demand(filter_valid_days(segments, cutoff))
    all_group_demand = roll_up_demand(
        filter_analysed_groups(segments), ["acorn_grouped"]
    )
    group_demand = filter_valid_days(all_group_demand, cutoff)
    weather_df = inputs.weather
    holidays = inputs.holidays
    tables = {
        "daily_demand": lambda: demand.with_calendar(daily_df),
        "demand_summary": lambda: profiles.summarize_days(daily_df),
        "seasonality_profiles": lambda: profiles.profile_calendar(daily_df),
        "weather_correlation": lambda: weather.correlate_weather(daily_df, weather_df),
        "group_profile": lambda: profiles.profile_groups(group_demand),
        "tariff_profile": lambda: profiles.profile_tariffs(
            roll_up_demand(segments, ["stdortou"])
        ),
        "temperature_by_group": lambda: weather.bin_temperatures(
            group_demand, weather_df
        ),
        "holiday_profile": lambda: profiles.profile_holidays(daily_df, holidays),
    }
    exports = {
        "tier_classifier_export": lambda: classify_group_days(
            label_group_days(all_group_demand, weather_df, holidays), outputs
        ),
        "forecast_three_days_export": lambda: forecast_three_days(daily_df, outputs),
    }
    steps = {
        name: partial(get_or_build_table, name, build) for name, build in tables.items()
    }
    steps |= {
        name: partial(get_or_build_export, name, export)
        for name, export in exports.items()
    }
    results = {"input_checks": checks, **run_concurrently_or_raise(spark, steps)}
    tagged_df = union_with_tag(
        {name: df.select() for name, df in results.items()}, "result_name"
    )
    counts = tagged_df.groupBy("result_name").count()
    names = create_literal_df(
        spark, {"result_name": "string"}, [[name] for name in results]
    )
    return fill_missing_cells(counts, names, ["count"]).withColumnRenamed(
        "count", "row_count"
    )
