"""Tests for task size and shuffle volume as the number of readings grows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pytest
from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.models import analogues, neighbours
from gridtally.models.kernel import KernelRidge
from gridtally.models.trees import RandomForest
from gridtally.operators import joins, splits, tasks
from gridtally.operators.demand import household_days, segment_demand
from gridtally.operators.merges import merge_latest_versions
from gridtally.operators.series import PackedSeries
from gridtally.plans import regression
from gridtally.sources.inputs import Inputs
from gridtally.sources.tables import StoredTable
from tests.support import REFERENCE_QUERIES, assert_same_rows, run_sql
from tests.tables import DAYS, make_reading, rough_tables, write_tables

HOUSEHOLDS, LAST_DAYS = 600, DAYS[-40:]
NUM_READINGS = HOUSEHOLDS * len(LAST_DAYS)


def get_plan_nodes(df: DataFrame, node_type: str) -> list[Any]:
    """Execute the DataFrame and return its physical plan nodes of the given type, top-down."""

    def walk(node: Any) -> Iterator[Any]:
        name = node.getClass().getSimpleName()
        children = node.children()
        child_nodes = [children.apply(i) for i in range(children.size())]
        child_nodes += [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else []
        child_nodes += [node.plan()] if name.endswith("QueryStageExec") else []
        yield from [node] if name == node_type else []
        for child in child_nodes:
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    return [
        node.metrics().apply(metric).value()
        for node in get_plan_nodes(df, "ShuffleExchangeExec")
    ]


@pytest.fixture
def wanted_tasks(spark, monkeypatch) -> int:
    """Lower TASK_ROWS to force far more tasks than cores, and return the minimum expected count."""
    min_tasks = 2 * max(spark.sparkContext.defaultParallelism, 12)
    monkeypatch.setattr(tasks, "TASK_ROWS", NUM_READINGS // (2 * min_tasks))
    return min_tasks


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory) -> str:
    """An input directory with synthetic readings for many households."""
    attributes = {"acorn_grouped": "Affluent", "stdortou": "Std"}
    synthetic_tables = {
        "households": [{"lclid": f"h{i}", **attributes} for i in range(HOUSEHOLDS)],
        "daily_readings": [
            make_reading(f"h{i}", day, (i + 7 * day.day) % 97 / 8)
            for i in range(HOUSEHOLDS)
            for day in LAST_DAYS
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("town"), rough_tables() | synthetic_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "tier_classification_report",
        "tier_confusion_matrix",
    ],
)
def test_ranking_parallelism_scales_with_household_days(
    spark, town_dir, wanted_tasks, name
):
    result = JOBS[name](spark, town_dir)
    window_node = get_plan_nodes(result, "WindowExec")[-1]
    assert window_node.outputPartitioning().numPartitions() >= wanted_tasks
    assert_same_rows(result, run_sql(REFERENCE_QUERIES[name], town_dir))


def test_aggregation_parallelism_scales_with_household_days(
    spark, town_dir, wanted_tasks
):
    agg_nodes = get_plan_nodes(
        household_days(Inputs(spark, town_dir).readings), "HashAggregateExec"
    )
    assert (
        min(node.outputPartitioning().numPartitions() for node in agg_nodes)
        >= wanted_tasks
    )


def test_skewed_household_day_uses_partial_aggregation(spark, wanted_tasks):
    readings = spark.range(0, NUM_READINGS, numPartitions=16).selectExpr(
        f"string(id div {NUM_READINGS}) AS lclid",
        f"DATE '2013-01-01' + int(id div {NUM_READINGS}) AS day",
        "0.5D AS energy_sum",
    )
    daily_df = household_days(readings)
    assert get_shuffle_metrics(daily_df, "shuffleRecordsWritten") == [16, NUM_READINGS]
    assert [(row.readings, row.total_kwh) for row in daily_df.collect()] == [
        (NUM_READINGS, NUM_READINGS / 2)
    ]


def test_edge_case_aggregates_are_independent_of_task_count(
    spark, rough_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, rough_dir)
    expected_days = household_days(inputs.readings)
    expected_segments = segment_demand(inputs.readings, inputs.households, ["stdortou"])
    monkeypatch.setattr(tasks, "TASK_ROWS", inputs.readings.count() // 10)
    assert_same_rows(household_days(inputs.readings), expected_days)
    assert_same_rows(
        segment_demand(inputs.readings, inputs.households, ["stdortou"]),
        expected_segments,
    )


def test_packing_overlapping_windows_reduces_shuffle_size(spark, monkeypatch):
    daily_df = spark.range(12_000).selectExpr(
        "string(id div 600) AS lclid",
        "DATE '2012-01-01' + int(id % 600) AS day",
        "pow(1.2D, id div 600) * (4 + sin(id / 60) + pmod(hash(id), 100) / 100) AS kwh",
    )
    series = PackedSeries.pack(daily_df, ["kwh"], ["lclid"])
    config = analogues.SearchConfig(bucket_size=64)
    matches_df = analogues.nearest_windows(series, config)
    assert (
        max(get_shuffle_metrics(matches_df, "dataSize"))
        < 12_000 * config.length * 8 / 2
    )
    monkeypatch.setattr(analogues, "_MAX_SHELF_WINDOWS", 1)
    assert_same_rows(matches_df, analogues.nearest_windows(series, config))


@pytest.mark.parametrize(
    "name",
    [
        "boosted_regression",
        "forest_regression",
        "kernel_regression",
        "knn_regression",
        "network_regression",
    ],
)
def test_split_parallelism_scales_with_sample_count(
    spark, town_dir, wanted_tasks, name
):
    assert len(JOBS[name](spark, town_dir).inputFiles()) >= wanted_tasks


def test_sort_merge_join_is_used_only_for_large_household_table(
    spark, rough_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, rough_dir)

    def sorts_by_household(df: DataFrame) -> bool:
        return any(
            "lclid" in node.sortOrder().toString()
            for node in get_plan_nodes(df, "SortExec")
        )

    hash_join_df = regression.build_reading_samples(inputs.readings, inputs)
    assert not sorts_by_household(hash_join_df)
    monkeypatch.setattr(joins, "_MAX_HASHED_BYTES", 1)
    sort_merge_df = regression.build_reading_samples(inputs.readings, inputs)
    assert sorts_by_household(sort_merge_df)
    assert_same_rows(hash_join_df, sort_merge_df)


@pytest.mark.parametrize("regressor", [RandomForest(), KernelRidge()])
def test_training_parallelism_scales_with_sample_count(
    spark, town_dir, wanted_tasks, regressor
):
    inputs = Inputs(spark, town_dir)
    tracker = spark.sparkContext.statusTracker()
    samples = regression.split_readings(
        regression.build_reading_samples(inputs.readings, inputs)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", repr(regressor))
    try:
        samples.fit(regressor)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(repr(regressor)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= wanted_tasks


@pytest.mark.parametrize("own", [None, "3"])
def test_bounded_scans_restores_session_config(spark, wanted_tasks, own):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    if own:
        session.conf.set(config_key, own)
    with pytest.raises(InterruptedError), tasks.bounded_scans(session, NUM_READINGS):
        assert int(session.conf.get(config_key)) >= wanted_tasks
        raise InterruptedError
    assert session.conf.get(config_key, None) == own


@pytest.mark.parametrize("chunk", [1, 300, 10_000])
def test_duplicate_numbering_is_independent_of_hot_key_threshold(spark, chunk):
    df = spark.range(3000).selectExpr(
        "IF(id < 1000, 0, nullif(id % 7, 1)) AS a",
        "IF(id < 1000, NULL, id % 5 / 2) AS b",
    )
    counts_df = df.groupBy("a", "b").count()
    expected = counts_df.selectExpr("a", "b", "explode(sequence(1L, count)) AS copy_no")
    assert_same_rows(splits._number_duplicates(df, chunk), expected)


def test_neighbour_selection_avoids_sorting_all_training_rows(spark):
    df = spark.range(20_000).selectExpr(
        "IF(id < 30, id % 6 + 10, id % 10) AS x", "double(id) AS y", "'train' AS split"
    )
    samples = regression.Samples.of(df, ["x"], "y")
    regressor = neighbours.NearestNeighbours("x")
    assert regressor._contenders(samples).count() < 400
    rank_expr = (
        f"row_number() OVER (PARTITION BY x ORDER BY {splits.draw(df.columns)}) AS pick"
    )
    expected = df.selectExpr("x", "y AS label", rank_expr).where("pick <= 5")
    assert_same_rows(
        regressor.fit(samples).neighbours.select(*expected.columns), expected
    )


def test_neighbour_selection_is_stable_under_stddev_rounding_error(spark):
    df = spark.createDataFrame(
        [(0.03, 1.0, "train"), (0.47, 2.0, "train")], ["x", "y", "split"]
    )
    model = neighbours.NearestNeighbours("x", k=1).fit(
        regression.Samples.of(df, ["x"], "y")
    )
    for stddev in (6.664036159956881, 6.664036159956882):
        model.scaler.deviations["x"] = stddev
        assert model.transform(spark.sql("SELECT 0.25D AS x")).first().prediction == 2.0


def test_merge_shuffles_stored_readings_once(spark, town_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_writer = StoredTable._writer
    shuffle_counts = []

    def instrumented_writer(self, df):
        writer = original_writer(self, df)
        shuffle_counts.extend(get_shuffle_metrics(writer._df, "shuffleRecordsWritten"))
        return writer

    monkeypatch.setattr(StoredTable, "_writer", instrumented_writer)
    merged_df = JOBS["merge_reading_files"](session, town_dir)
    assert NUM_READINGS <= sum(shuffle_counts) < 1.5 * NUM_READINGS
    assert_same_rows(
        merged_df, run_sql(REFERENCE_QUERIES["merge_reading_files"], town_dir)
    )


def test_merge_spreads_hot_keys_and_replaces_all_matching_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_df = session.range(0, 30_000, numPartitions=16).selectExpr(
        "nullif(id % 3, 2) AS key", "bigint(NULL) AS version"
    )
    updates_df = session.createDataFrame(
        [(0, 1), (0, 2), (0, 2), (None, 3)], target_df.schema.names
    )
    merged_df = merge_latest_versions(target_df, updates_df, ["key"], ["version"])
    expected = target_df.where("key IS DISTINCT FROM 0").union(
        updates_df.where("version = 2")
    )
    assert_same_rows(merged_df, expected)
    key_partitions = merged_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).toPandas()
    assert key_partitions.task[key_partitions.key == 1].nunique() >= min(
        spark.sparkContext.defaultParallelism, 2
    )
