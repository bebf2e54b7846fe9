"""Streaming jobs that maintain daily demand and demand alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, HISTORY_END
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import literal, aliased_exprs, over
from gridtally.operators.activity import TOTALS_SCHEMA, compute_daily_totals
from gridtally.operators.demand import (
    filter_analysed_groups,
    filter_valid_days,
    compute_demand_by_group,
    with_demand,
)
from gridtally.operators.joins import join_lookup
from gridtally.operators.running_totals import ActivityStore, add_to_totals
from gridtally.sources import schemas
from gridtally.sources.deliveries import DeliveryStore
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.streaming.runner import for_each_batch

_GROUP_DAY_SCHEMA = {"day": "date", "acorn_grouped": "string"}
_ALERT_SCHEMA = {
    **_GROUP_DAY_SCHEMA,
    "season": "string",
    "demand": "double",
    "threshold": "double",
}


def _read_dated_stream(inputs: Inputs, files_per_batch: int | None) -> DataFrame:
    stream = inputs.stream(schemas.READINGS, files_per_batch)
    return filter_valid_days(stream).selectExpr("lclid", "day", "energy_sum")


def stream_daily_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily demand incrementally. Late readings update the day they were measured."""
    outputs = Outputs(spark, output_dir)
    activity_store = ActivityStore(outputs, "live_demand_activity")
    totals = outputs.keyed("live_demand", ["day"], {"day": "date", **TOTALS_SCHEMA})

    def process_batch(readings: DataFrame, load: str) -> None:
        add_to_totals(
            totals, compute_daily_totals(activity_store.record(readings, load)), load
        )

    stream = _read_dated_stream(Inputs(spark, input_dir), files_per_batch)
    for_each_batch(stream, outputs, "live_demand", process_batch)
    return with_demand(totals.read()).drop("readings")


def stream_reading_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV deliveries as they arrive and update daily demand from their readings.

    Valid lines are written to ``streamed_readings`` and rejected lines to ``streamed_rejects``.
    """
    outputs = Outputs(spark, output_dir)
    delivery_store = DeliveryStore(outputs, "streamed")
    activity_store = ActivityStore(outputs, "delivered_demand_activity")
    totals = outputs.keyed(
        "delivered_demand", ["day"], {"day": "date", **TOTALS_SCHEMA}
    )

    def process_batch(files: DataFrame, load: str) -> None:
        readings = delivery_store.load(files, load)
        add_to_totals(
            totals, compute_daily_totals(activity_store.record(readings, load)), load
        )

    stream = Inputs(spark, input_dir).stream(schemas.DELIVERIES, files_per_batch)
    for_each_batch(stream, outputs, "delivered_demand", process_batch)
    return with_demand(totals.read())


def high_tier_thresholds(group_demand: DataFrame) -> DataFrame:
    """Compute the discrete 2/3 quantile of daily demand for each group and season."""
    keys = ["acorn_grouped", "season"]
    reaches_quantile = f"3 * count(*) {over(keys, DEMAND_COLUMN)} >= 2 * count(*) {over(keys)} AS reaches"
    ranked_df = group_demand.select("*", *calendar_columns("season")).selectExpr(
        "*", reaches_quantile
    )
    return (
        ranked_df.filter("reaches")
        .groupBy(*keys)
        .agg(*aliased_exprs(threshold=f"min({DEMAND_COLUMN})"))
    )


def stream_high_tier_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    history_end: date = HISTORY_END,
    cutoff: date = CUTOFF_DAY,
) -> DataFrame:
    """Alert on days when a group's demand is in the top third of its seasonal history.

    Thresholds are computed once, on the first run, from the days before ``history_end``. Later
    readings can update an alert, or retract it by clearing ``is_active`` in ``high_tier_alerts``.
    Only active alerts are returned.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    thresholds = outputs.table("high_tier_thresholds")
    if not thresholds.exists():
        history = inputs.readings.filter(f"day < {literal(history_end)}")
        group_demand = compute_demand_by_group(history, inputs.households, cutoff)
        thresholds.replace(high_tier_thresholds(group_demand))
    keys = list(_GROUP_DAY_SCHEMA)
    activity_store = ActivityStore(
        outputs, "live_group_demand_activity", by=["acorn_grouped"]
    )
    totals = outputs.keyed(
        "live_group_demand", keys, {**_GROUP_DAY_SCHEMA, **TOTALS_SCHEMA}
    )
    alerts = outputs.keyed(
        "high_tier_alerts", keys, {**_ALERT_SCHEMA, "is_active": "boolean"}
    )

    def process_batch(readings: DataFrame, load: str) -> None:
        enriched_df = join_lookup(
            readings, filter_analysed_groups(inputs.households), ["lclid"]
        )
        add_to_totals(
            totals,
            compute_daily_totals(
                activity_store.record(enriched_df, load), ["acorn_grouped"]
            ),
            load,
        )
        candidate_alerts = (
            with_demand(totals.read_load(load))
            .withColumnRenamed(DEMAND_COLUMN, "demand")
            .select("*", *calendar_columns("season"))
            .join(thresholds.read(), ["acorn_grouped", "season"])
            .selectExpr(*_ALERT_SCHEMA, "demand > threshold AS is_active")
        )
        previous_alerts = alerts.read().selectExpr(*keys, "is_active AS was_active")
        updates = candidate_alerts.join(previous_alerts, keys, "left").filter(
            "is_active OR was_active"
        )
        alerts.upsert(updates.drop("was_active"), load)

    date_filter = f"day BETWEEN {literal(history_end)} AND {literal(cutoff)}"
    stream = _read_dated_stream(inputs, files_per_batch).filter(date_filter)
    for_each_batch(stream, outputs, "high_tier_alerts", process_batch)
    return alerts.read().filter("is_active").drop("is_active")
