"""Tests that query plans scale to large tables with a skewed household key."""

from __future__ import annotations

import re
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.domain import ENERGY_MEASURES
from gridtally.models import analogues, network, trees
from gridtally.operators.activity import compute_daily_totals, summarize_activity
from gridtally.operators.demand import build_household_series, segment_demand
from gridtally.operators.enrich import enrich_readings
from gridtally.operators.running_totals import ActivityStore
from gridtally.plans import (
    baselines,
    demand,
    households,
    preparation,
    profiles,
    regression,
)
from gridtally.sources import tables
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.streaming import readings as live_readings
from tests.support import (
    REFERENCE_QUERIES,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import DAYS, make_reading, rough_tables, write_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of rows written by any shuffle."""

    def max_records_written(node) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        child_nodes = [children.apply(i) for i in range(children.size())]
        child_nodes += [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else []
        child_nodes += [node.plan()] if name.endswith("QueryStageExec") else []
        metric = node.metrics().get("shuffleRecordsWritten")
        return max(
            [
                metric.get().value() if metric.isDefined() else 0,
                *map(max_records_written, child_nodes),
            ]
        )

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan())


def measure_largest_task_share(df: DataFrame) -> float:
    partition_ids = df.selectExpr("spark_partition_id() AS task").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def as_if_large(spark):
    """A session that simulates large tables: no auto-broadcast or coalescing, low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture
def hot_readings(as_if_large) -> DataFrame:
    """Skewed readings where a third of the rows belong to household 0."""
    return as_if_large.range(0, 120_000, numPartitions=16).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 1009)) AS lclid",
        "DATE '2013-01-01' + int(id % 101) AS day",
        *(f"sqrt(id) AS {measure}" for measure in ENERGY_MEASURES),
    )


def test_enrichment_spreads_hot_key_without_broadcast(as_if_large, hot_readings):
    columns = ("string(id) AS lclid", "string(id) AS acorn_grouped")
    households_df = as_if_large.range(1009).selectExpr(*columns)
    assert (
        measure_largest_task_share(enrich_readings(hot_readings, households_df)) < 0.1
    )


@pytest.mark.parametrize(
    "name",
    [
        "enriched_readings",
        "group_demand",
        "tariff_demand",
        "segment_demand_wide",
        "reading_box_stats",
        "reading_tiers",
        "reading_label_encoding",
        "merge_reading_files",
    ],
)
def test_salted_joins_match_reference_query(as_if_large, rough_dir, name):
    assert_same_rows(
        JOBS[name](as_if_large, rough_dir), run_sql(REFERENCE_QUERIES[name], rough_dir)
    )


def test_null_segments_match_with_and_without_broadcast(spark, as_if_large, rough_dir):
    session_inputs = (Inputs(session, rough_dir) for session in (spark, as_if_large))
    assert_same_rows(
        *(
            segment_demand(x.readings, x.households, ["stdortou"])
            for x in session_inputs
        )
    )


def test_salting_preserves_predicate_pushdown_and_column_pruning(
    as_if_large, rough_dir
):
    inputs = Inputs(as_if_large, rough_dir)
    pruned_schema = "ReadSchema: struct<lclid:string,day:date,energy_sum:double>"
    assert pruned_schema in get_executed_plan(
        regression.build_reading_samples(inputs.readings, inputs)
    )
    assert "LessThanOrEqual(day,2014-02-27)" in get_executed_plan(
        demand.group_demand(as_if_large, rough_dir)
    )


def test_worker_functions_unpickle_without_library_installed(tmp_path):
    funcs = [
        analogues._encode_windows,
        analogues._search_bucket,
        network._train_shard,
        trees._bootstrap_histograms,
    ]
    funcs += [analogues._pack_windows, analogues._unpack_buckets]
    pickled = cloudpickle.dumps(funcs)
    script = "import pickle, sys; sys.modules['gridtally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_hot_key_is_aggregated_before_partitioning_by_household(hot_readings):
    assert measure_largest_task_share(build_household_series(hot_readings)) < 0.1


def test_daily_demand_pushes_down_cutoff_and_prunes_columns(spark, rough_dir):
    plan = get_executed_plan(demand.daily_demand(spark, rough_dir))
    assert "LessThanOrEqual(day,2014-02-27)" in plan
    assert "ReadSchema: struct<lclid:string,day:date,energy_sum:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        demand.ramp_up_ends,
        demand.segment_demand_wide,
        profiles.demand_histogram,
        profiles.group_profile,
        profiles.seasonality_profiles,
        preparation.multivariate_windows,
        baselines.tier_classification_report,
    ],
)
def test_readings_are_scanned_once(spark, rough_dir, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[lclid#\d+,day",
                get_executed_plan(job(spark, rough_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        households.household_rolling_mean,
        households.household_monthly_profile,
        households.household_weather_correlation,
        households.household_linear_fits,
        preparation.household_lookback_windows,
        baselines.household_baseline_metrics,
        baselines.tier_confusion_matrix,
    ],
)
def test_per_household_jobs_reuse_partitioning(spark, rough_dir, job):
    assert (
        get_executed_plan(job(spark, rough_dir)).count(
            "Exchange hashpartitioning(lclid"
        )
        <= 2
    )


@pytest.mark.parametrize(
    ("name", "state"),
    [("stream_household_lookback", "lookback"), ("stream_daily_demand", "activity")],
)
def test_single_reading_batch_shuffles_only_affected_household_state(
    spark, tmp_path, monkeypatch, name, state
):
    backlog = [
        make_reading(f"h{i}", day, 1.0) for i in range(500) for day in DAYS[-30:]
    ]
    original_write = tables.StoredTable._write
    shuffle_counts = []

    def measure_and_write(self, df, *labels):
        if self.folder.path.endswith(state):
            shuffle_counts.append(measure_max_shuffle_rows(df))
        original_write(self, df, *labels)

    monkeypatch.setattr(tables.StoredTable, "_write", measure_and_write)
    for part, rows in enumerate([backlog, backlog[:1], backlog[-1:]]):
        JOBS[name](
            spark,
            write_tables(tmp_path / "in", {"daily_readings": rows}, part),
            tmp_path,
        )
    assert shuffle_counts[0] >= 500 and max(shuffle_counts[1:]) <= 25


def test_activity_store_compaction_preserves_all_days(
    spark, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DELTAS", 3)
    readings = Inputs(spark, rough_dir).readings.where("day > '2014-01-01'")
    store = ActivityStore(Outputs(spark, tmp_path), "activity")
    batches = [readings.where(f"pmod(hash(energy_sum), 4) = {i}") for i in range(4)]
    for i, batch_df in enumerate(batches):
        store.record(batch_df, f"load{i}")
    assert len({path.rpartition("/")[0] for path in store.table.current_paths()}) == 2
    assert_same_rows(
        compute_daily_totals(store.table.read()),
        compute_daily_totals(summarize_activity(readings)),
    )
    assert (
        collect_sorted_rows(store.record(readings, "again").where("lclid IS NOT NULL"))
        == []
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live_readings.stream_enriched_readings, "live_readings"),
        (live_readings.stream_model_scoring, "scored_readings"),
    ],
)
def test_streaming_jobs_spread_hot_key(as_if_large, hot_readings, tmp_path, job, table):
    attributes = {"acorn_grouped": "Affluent", "stdortou": "Std"}
    household_rows = [{"lclid": str(i), **attributes} for i in range(1009)]
    lookup_tables = {
        name: rough_tables()[name] for name in ("weather_daily", "holidays")
    }
    input_dir = write_tables(
        tmp_path / "in", {**lookup_tables, "households": household_rows}
    )
    input_df = hot_readings.selectExpr("*", "CAST(day AS timestamp_ntz) AS received_at")
    input_df.write.parquet(f"{input_dir}/daily_readings.parquet")
    job(as_if_large, input_dir, tmp_path)
    row_counts = [
        pq.read_metadata(file).num_rows for file in (tmp_path / table).glob("*.parquet")
    ]
    assert max(row_counts) < 0.2 * sum(row_counts)
