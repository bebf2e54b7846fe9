"""Tests for the multi-job pipelines and the CLI."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from gridtally import cli
from gridtally.catalog import JOBS
from gridtally.errors import CheckFailedError
from gridtally.models.linear import LeastSquares, Ridge
from gridtally.plans.features_sql import DAILY_FEATURES
from gridtally.plans.preparation_sql import MULTIVARIATE_WINDOWS
from gridtally.plans.runs import full_analysis_run, model_suite_run
from gridtally.sources.outputs import Outputs
from tests.support import (
    REFERENCE_QUERIES,
    Broken,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    stop_once,
)
from tests.tables import make_reading, rough_tables, write_tables


def count_versions(table_dir: Path) -> int:
    return len(list(table_dir.glob("*/_SUCCESS")))


def test_model_suite_isolates_failure_and_reruns_only_failed_stage(
    spark, rough_dir, tmp_path
):
    first_run_df = model_suite_run(
        spark, rough_dir, tmp_path, {"Line": LeastSquares(), "Other": Broken()}
    )
    assert collect_sorted_rows(first_run_df, "stage", "status", "rows_out IS NULL") == [
        ("features", "ok", False),
        ("forecast", "ok", False),
        ("regression", "failed", True),
    ]
    valid_regressors = {"Line": LeastSquares(), "Other": Ridge()}
    second_run_df = model_suite_run(spark, rough_dir, tmp_path, valid_regressors)
    daily_features = run_sql(DAILY_FEATURES, rough_dir)
    non_null_rows = daily_features.select(
        ["avg_kwh_per_household_per_day", "temperature_high"]
    ).drop_null()
    n_samples = len(run_sql(MULTIVARIATE_WINDOWS, rough_dir))
    assert collect_sorted_rows(second_run_df) == [
        ("features", "ok", len(rough_tables()["daily_readings"]), len(daily_features)),
        ("forecast", "ok", n_samples + 24, n_samples),
        ("regression", "ok", len(non_null_rows), 2),
    ]
    assert collect_sorted_rows(
        model_suite_run(spark, rough_dir, tmp_path, valid_regressors)
    ) == collect_sorted_rows(second_run_df)
    assert (
        count_versions(tmp_path / "daily_features")
        == count_versions(tmp_path / "forecast_next_day")
        == 1
    )


def test_model_suite_recomputes_on_new_readings_and_logs_eight_models(spark, tmp_path):
    readings = rough_tables()["daily_readings"]
    regressors = {"Ridge": Ridge()}
    input_dir = write_tables(
        tmp_path / "in", {**rough_tables(), "daily_readings": readings[:900]}
    )
    assert (
        collect_sorted_rows(model_suite_run(spark, input_dir, tmp_path, regressors))[0][
            2
        ]
        == 900
    )
    write_tables(tmp_path / "in", {"daily_readings": readings[900:]}, part=1)
    features, forecast, regression = collect_sorted_rows(
        model_suite_run(spark, input_dir, tmp_path)
    )
    assert (features[2], forecast[1], regression[3]) == (len(readings), "ok", 8)
    assert count_versions(tmp_path / "forecast_next_day") == 2


def test_full_analysis_recomputes_on_new_readings(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", rough_tables())
    counts_before = dict(
        collect_sorted_rows(full_analysis_run(spark, input_dir, tmp_path))
    )
    write_tables(
        tmp_path / "in",
        {"daily_readings": [make_reading("rich", date(2012, 9, 1), 1.0)]},
        1,
    )
    counts_after = dict(
        collect_sorted_rows(full_analysis_run(spark, input_dir, tmp_path))
    )
    for name in ("daily_demand", "forecast_three_days_export"):
        assert counts_after[name] == counts_before[name] + 1
    for name in ("tier_classifier_export", "forecast_three_days_export"):
        assert (
            spark.read.csv(str(tmp_path / f"{name}.csv"), header=True).count()
            == counts_after[name]
        )


def test_full_analysis_resumes_and_matches_standalone_jobs(
    spark, rough_dir, tmp_path, monkeypatch
):
    with stop_once(monkeypatch, "group_profile"):
        full_analysis_run(spark, rough_dir, tmp_path)
    row_counts = dict(
        collect_sorted_rows(full_analysis_run(spark, rough_dir, tmp_path))
    )
    reference_by_export = {
        "tier_classifier_export": "tier_dataset",
        "forecast_three_days_export": "forecast_baseline_residuals",
    }
    assert len(row_counts) == 11
    for name, count in row_counts.items():
        expected = run_sql(
            REFERENCE_QUERIES[reference_by_export.get(name, name)], rough_dir
        )
        assert (count, count_versions(tmp_path / name)) == (len(expected), 1)
        if name in REFERENCE_QUERIES:
            assert_same_rows(Outputs(spark, tmp_path).table(name).read(), expected)
    with pytest.raises(ValueError, match="take a new folder"):
        full_analysis_run(spark, rough_dir, tmp_path, cutoff=date(2013, 1, 1))


def test_strict_analysis_aborts_unless_input_checks_pass(
    spark, rough_dir, empty_dir, tmp_path, monkeypatch
):
    with pytest.raises(CheckFailedError, match="days_parsed"):
        full_analysis_run(spark, rough_dir, tmp_path, strict=True)
    assert {path.name for path in tmp_path.iterdir()} == {
        "analysis_settings",
        "input_checks",
    }
    with stop_once(monkeypatch, "segment_demand"):
        full_analysis_run(spark, empty_dir, tmp_path, strict=True)


def test_cli_runs_job_with_options(spark, rough_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["daily_demand", rough_dir, "--cutoff", "2012-10-05", "--save", output_path]
        )
        == 0
    )
    assert "October" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(output_path), "day") == [
        (date(2012, 10, 1),),
        (date(2012, 10, 5),),
    ]
    assert cli.main(["input_checks", rough_dir, "--strict"]) == 1


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_every_job_has_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
