"""Tests for idempotent writes, failure recovery and the outputs that jobs persist."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from gridtally.models.metrics_log import MetricsLog
from gridtally.operators.encoding import decode
from gridtally.plans import demand, features, loading, loading_sql, preparation
from gridtally.session import get_shared_dir
from gridtally.sources import deliveries, tables
from gridtally.sources.outputs import Outputs
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, stop_once
from tests.tables import make_reading, rough_tables, write_tables


def test_failed_write_preserves_table_and_rerun_replaces_it(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.table("numbers").replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        outputs.table("numbers").replace(
            spark.range(99).where("assert_true(id < 90) IS NULL")
        )
    assert collect_sorted_rows(outputs.table("numbers").read()) == [(0,), (1,), (2,)]
    outputs.table("numbers").replace(outputs.table("numbers").read().where("id > 1"))
    assert collect_sorted_rows(outputs.table("numbers").read()) == [(2,)]


def test_upserts_are_idempotent_per_load_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_DELTAS", 3)
    outputs = Outputs(spark, tmp_path)
    for load_id in (0, 1, 2, 1, 3, 4):
        df = spark.range(load_id, load_id + 2, numPartitions=1).selectExpr(
            "id", f"{load_id} AS load"
        )
        outputs.keyed("keyed", ["id"]).upsert(df, str(load_id))
    table = outputs.keyed("keyed", ["id"])
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert len(table.current_paths()) == 2


def test_csv_table_round_trips_edge_case_strings(spark, tmp_path):
    texts = [None, "", " ", "1.10", ' "a", b ', "#x"]
    texts += ["two\nlines", "cr\r\nlf", "back\\slash", "\\N"]
    df = spark.createDataFrame([(text, 0.1) for text in texts], "text string, x double")
    assert_same_rows(Outputs(spark, tmp_path).csv("texts").replace(df), df)


def test_plain_csv_reader_sees_only_latest_version_at_stable_path(spark, tmp_path):
    for start in (0, 10):
        Outputs(spark, tmp_path).csv("numbers").replace(spark.range(start, start + 2))
    assert collect_sorted_rows(
        spark.read.csv(str(tmp_path / "numbers.csv"), header=True)
    ) == [("10",), ("11",)]


def test_cluster_requires_shared_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(Mock(sparkContext=context, conf={}))
    configured_session = Mock(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_metrics_log_reads_as_empty(spark, tmp_path):
    log_df = MetricsLog(Outputs(spark, tmp_path)).read()
    assert log_df.columns == [
        "model_type",
        "data_schema_version",
        "mse",
        "rmse",
        "mae",
        "r2",
    ]
    assert log_df.isEmpty()


def test_metrics_log_upsert_is_idempotent(spark, rough_dir, tmp_path):
    loading.metrics_log_upsert(spark, rough_dir, tmp_path)
    rerun_df = loading.metrics_log_upsert(spark, rough_dir, tmp_path)
    assert_same_rows(rerun_df, run_sql(loading_sql.METRICS_LOG_UPSERT, rough_dir))
    assert ("Ridge", "1.1", 0.0312, 0.0938, None, -0.1235) in collect_sorted_rows(
        rerun_df
    )
    (log_dir,) = Outputs(spark, tmp_path).csv("metrics_log").current_paths()
    headers = {file.read_text().splitlines()[0] for file in Path(log_dir).glob("*.csv")}
    assert headers == {"model_type,data_schema_version,mse,rmse,mae,r2"}


def test_files_are_ingested_exactly_once_after_failure(
    spark, rough_dir, tmp_path, monkeypatch
):
    subset_dir = write_tables(
        tmp_path / "some", {"reading_files": rough_tables()["reading_files"][:6]}
    )
    loading.ingest_reading_files(spark, subset_dir, tmp_path / "out")
    with stop_once(monkeypatch, "delivered_readings"):
        loading.ingest_reading_files(spark, rough_dir, tmp_path / "out")
    ingested_df = loading.ingest_reading_files(spark, rough_dir, tmp_path / "out")
    assert_same_rows(ingested_df, run_sql(loading_sql.INGEST_READING_FILES, rough_dir))
    rejected_df = Outputs(spark, tmp_path / "out").table("delivered_rejects").read()
    assert collect_sorted_rows(rejected_df.groupBy("reason").count()) == [
        ("bad_day", 5),
        ("too_wide", 2),
    ]


def test_each_delivered_file_is_parsed_once(spark, rough_dir, tmp_path, monkeypatch):
    original_parse = deliveries.parse_deliveries
    file_counts = []

    def parse_and_count(files_df):
        file_counts.append(files_df.count())
        return original_parse(files_df)

    monkeypatch.setattr(deliveries, "parse_deliveries", parse_and_count)
    for _ in range(2):
        loading.ingest_reading_files(spark, rough_dir, tmp_path)
    assert file_counts == [len(rough_tables()["reading_files"]), 0]


def test_delivery_merge_is_order_independent(spark, rough_dir, tmp_path):
    files = rough_tables()["reading_files"]
    for step, batch in enumerate([files[5:], files[:5], files[5:6] + files[8:]]):
        input_dir = write_tables(
            tmp_path / str(step), {**rough_tables(), "reading_files": batch}
        )
        merged_df = loading.merge_reading_files(spark, input_dir, tmp_path / "out")
    assert_same_rows(merged_df, run_sql(loading_sql.MERGE_READING_FILES, rough_dir))
    rewritten_partitions = (tmp_path / "out" / "merged_readings").glob(
        "*-delta-*/month=*"
    )
    assert {partition.name for partition in rewritten_partitions} == {
        "month=2014-02-01"
    }


def test_quarterly_loads_resume_and_update_only_affected_days(
    spark, rough_dir, tmp_path, monkeypatch
):
    with stop_once(monkeypatch, "loaded_demand", after=2):
        loading.daily_demand_incremental(spark, rough_dir, tmp_path)
    expected = run_sql(loading_sql.DAILY_DEMAND_INCREMENTAL, rough_dir)
    assert_same_rows(
        loading.daily_demand_incremental(spark, rough_dir, tmp_path), expected
    )
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        loading.daily_demand_incremental(spark, rough_dir, tmp_path), expected
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    table = Outputs(spark, tmp_path).keyed("loaded_demand", ["day"])
    affected_days_sql = """SELECT DISTINCT day FROM daily_readings
                 WHERE received_at >= '2014-04-01' AND day IS NOT NULL"""
    assert_same_rows(
        table.read_load("20140401").select("day"), run_sql(affected_days_sql, rough_dir)
    )


def test_incremental_run_loads_new_quarters_and_late_readings(spark, tmp_path):
    day = date(2013, 3, 1)
    output_dir = tmp_path / "out"
    late_rows = [
        make_reading("a", day, 2.0, delay=60),
        make_reading("b", day, 4.0, delay=2),
    ]
    for part, rows in enumerate([[make_reading("a", day, 1.0)], late_rows]):
        input_dir = write_tables(tmp_path / "in", {"daily_readings": rows}, part)
        totals_df = loading.daily_demand_incremental(spark, input_dir, output_dir)
    assert collect_sorted_rows(totals_df) == [(day, 7.0, 2, 3.5, 2, date(2013, 4, 1))]


def test_incremental_runs_split_mid_quarter_match_full_load(spark, rough_dir, tmp_path):
    for part, is_before_cutoff in enumerate([True, False]):
        rows = rough_tables()["daily_readings"]
        rows = [
            row
            for row in rows
            if (row["received_at"] < datetime(2014, 1, 15)) == is_before_cutoff
        ]
        input_dir = write_tables(tmp_path / "in", {"daily_readings": rows}, part)
        totals_df = loading.daily_demand_incremental(spark, input_dir, tmp_path / "out")
    assert_same_rows(
        totals_df, run_sql(loading_sql.DAILY_DEMAND_INCREMENTAL, rough_dir)
    )
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert len(list((tmp_path / "out" / "loaded_demand").glob("*-20131001*"))) == 1
    loading.daily_demand_incremental(spark, input_dir, tmp_path / "out")
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_stored_trends_have_one_column_per_label_variant(spark, rough_dir, tmp_path):
    trends_df = demand.segment_trends(spark, rough_dir, tmp_path)
    wide_df = Outputs(spark, tmp_path).table("tariff_trends").read()
    assert wide_df.columns == ["day", " Std", "Std", "TOU", "ToU_2"]
    expected = trends_df.where("segment = 'ToU'").selectExpr(
        "day", "rolling_mean AS ToU_2"
    )
    assert_same_rows(wide_df.select("day", "ToU_2"), expected)


def test_stored_codes_decode_to_original_labels(spark, rough_dir, tmp_path):
    encoded_df = preparation.reading_label_encoding(spark, rough_dir, tmp_path)
    codes_df = Outputs(spark, tmp_path).table("label_codes").read()
    decoded_df = decode(
        encoded_df.drop(*preparation.CODE_COLUMNS), codes_df, preparation.CODE_COLUMNS
    )
    assert_same_rows(decoded_df.select(*encoded_df.columns), encoded_df)


def test_reports_are_stored_with_job_outputs(spark, rough_dir, tmp_path):
    levels = (
        features.tier_dataset(spark, rough_dir, tmp_path).toPandas().consumption_level
    )
    demand.tariff_demand(spark, rough_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    tier_counts = dict(
        zip(["Low", "Normal", "High"], levels.value_counts().sort_index())
    )
    assert outputs.documents("tier_counts").latest() == {
        **tier_counts,
        "rows_with_nulls": 0,
    }
    null_share_sql = """SELECT avg((stdortou IS NULL)::INT)
               FROM daily_readings LEFT JOIN households USING (lclid)"""
    reported_share = outputs.documents("tariff_coverage").latest()[
        "share_without_tariff"
    ]
    assert reported_share == pytest.approx(
        run_sql(null_share_sql, rough_dir)[0][0].as_py()
    )
