"""Tests that streaming results match batch results regardless of batching, order or restarts."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest

from gridtally.domain import HISTORY_END
from gridtally.plans.regression import READING_FEATURES
from gridtally.plans.regression_sql import READING_SAMPLES
from gridtally.sources.outputs import Outputs
from gridtally.streaming import demand, demand_sql, readings, readings_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, stop_once
from tests.tables import make_reading, rough_tables, write_tables


def write_input_batch(input_dir, table_name: str, part: int) -> str:
    """Write one third of a table's rows. Part 0 also writes the other input tables."""
    other_tables = rough_tables() if part == 0 else {}
    return write_tables(
        input_dir,
        {**other_tables, table_name: rough_tables()[table_name][part::3]},
        part,
    )


@pytest.mark.parametrize(
    ("job", "statements", "source", "last_table"),
    [
        (demand.stream_daily_demand, demand_sql, "daily_readings", "live_demand"),
        (demand.stream_reading_files, demand_sql, "reading_files", "delivered_demand"),
        (
            demand.stream_high_tier_alerts,
            demand_sql,
            "daily_readings",
            "high_tier_alerts",
        ),
        (
            readings.stream_quality_monitor,
            readings_sql,
            "daily_readings",
            "feed_quality",
        ),
        (
            readings.stream_household_lookback,
            readings_sql,
            "daily_readings",
            "household_lookback",
        ),
    ],
)
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, job, statements, source, last_table
):
    for part in range(3):
        input_dir = write_input_batch(tmp_path / "in", source, part)
    with stop_once(monkeypatch, last_table, after=1):
        job(spark, input_dir, tmp_path / "out", files_per_batch=1)
    result = job(spark, input_dir, tmp_path / "out", files_per_batch=1)
    assert_same_rows(
        result, run_sql(getattr(statements, job.__name__.upper()), input_dir)
    )


def test_subsequent_runs_append_only_new_rows(spark, tmp_path):
    for part in range(3):
        input_dir = write_input_batch(tmp_path / "in", "daily_readings", part)
        result = readings.stream_enriched_readings(spark, input_dir, tmp_path / "out")
    assert_same_rows(result, run_sql(readings_sql.STREAM_ENRICHED_READINGS, input_dir))
    incomplete_count = (
        run_sql("FROM daily_readings", input_dir).to_pandas().isna().any(axis=1).sum()
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "incomplete_readings")).count()
        == incomplete_count
    )


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = write_input_batch(tmp_path / "in", "daily_readings", 0)
    readings.stream_quality_monitor(spark, input_dir, tmp_path / "out")
    write_input_batch(tmp_path / "in", "daily_readings", 1)
    os.utime(tmp_path / "in" / "daily_readings.parquet" / "part-1.parquet", (1e9, 1e9))
    result = readings.stream_quality_monitor(spark, input_dir, tmp_path / "out")
    assert_same_rows(result, run_sql(readings_sql.STREAM_QUALITY_MONITOR, input_dir))


def test_alert_is_raised_updated_and_retracted(spark, tmp_path):
    history = [
        make_reading("poor", date(2012, 7, day), float(day)) for day in (1, 2, 3)
    ]
    write_tables(tmp_path / "in", {**rough_tables(), "daily_readings": history})
    day = date(2013, 7, 1)
    steps = [("poor", 2.5, [(2.5, 2)]), ("poor", 1.0, [(3.5, 2)]), ("hot", 0.5, [])]
    for part, (lclid, kwh, expected) in enumerate(steps, 1):
        batch = {"daily_readings": [make_reading(lclid, day, kwh)]}
        input_dir = write_tables(tmp_path / "in", batch, part)
        alerts_df = demand.stream_high_tier_alerts(spark, input_dir, tmp_path / "out")
        assert collect_sorted_rows(alerts_df, "demand", "threshold") == expected


def test_stream_is_scored_with_model_trained_on_history(spark, tmp_path):
    all_rows = rough_tables()["daily_readings"]
    history_mask = [bool(row["day"] and row["day"] < HISTORY_END) for row in all_rows]
    write_tables(tmp_path / "in", {**rough_tables(), "daily_readings": []})
    for part, select_history in ((1, True), (2, False)):
        rows = [
            row
            for row, is_history in zip(all_rows, history_mask)
            if is_history == select_history
        ]
        input_dir = write_tables(tmp_path / "in", {"daily_readings": rows}, part)
        scored = readings.stream_model_scoring(
            spark, input_dir, tmp_path / "out"
        ).toPandas()
    assert len(Outputs(spark, tmp_path / "out").documents("reading_model").all()) == 1

    sort_columns = ["lclid", "day", "energy_sum"]
    samples = (
        run_sql(READING_SAMPLES, input_dir)
        .to_pandas()
        .assign(one=1)
        .sort_values(sort_columns)
    )
    design_matrix = samples[["one", *READING_FEATURES]]
    train_mask = samples.day < HISTORY_END
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], samples.energy_sum[train_mask])[0]
    )
    scored = scored.sort_values(sort_columns)
    np.testing.assert_allclose(scored.predicted_kwh, expected)
    np.testing.assert_allclose(scored.residual, samples.energy_sum - expected)
