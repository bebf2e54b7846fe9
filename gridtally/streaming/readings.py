"""Streaming jobs for reading enrichment, scoring, quality monitoring and lookback windows."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import HISTORY_END
from gridtally.functions.expressions import literal, aliased_exprs, over
from gridtally.models.linear import LeastSquares, LinearModel
from gridtally.operators.demand import household_days
from gridtally.operators.enrich import (
    IS_COMPLETE,
    enrich_readings,
    with_holiday_flag,
    with_weather,
)
from gridtally.operators.joins import join_lookup
from gridtally.operators.running_totals import add_to_totals
from gridtally.operators.series import NEXT_DAY
from gridtally.plans.regression import (
    READING_FEATURES,
    compute_reading_moments,
    build_reading_samples,
)
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.schemas import READINGS
from gridtally.sources.scratch import materialize
from gridtally.sources.tables import PartitionSpec
from gridtally.streaming.runner import append_to_tables, for_each_batch

_HOUSEHOLD_BUCKETS = PartitionSpec("bucket", "pmod(xxhash64(lclid), 16)")


def stream_enriched_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append complete readings enriched with household, season, temperature and holiday data.

    Readings missing an ID, a day or a measure are quarantined in ``incomplete_readings``.
    """
    inputs = Inputs(spark, input_dir)
    stream = inputs.stream(READINGS, files_per_batch)
    enriched_df = enrich_readings(stream, inputs.households)
    enriched_df = with_weather(enriched_df, inputs.weather, ["temperature_high"])
    enriched_df = with_holiday_flag(enriched_df, inputs.holidays).selectExpr(
        "lclid",
        "day",
        "energy_sum",
        "acorn_grouped",
        "stdortou",
        "season",
        "temperature_high",
        "is_holiday",
    )
    sinks = {
        "live_readings": enriched_df,
        "incomplete_readings": stream.filter(f"NOT ({IS_COMPLETE})"),
    }
    return append_to_tables(sinks, Outputs(spark, output_dir))["live_readings"]


def stream_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Score incoming readings with a saved linear model, adding predicted kWh and the residual.

    The first run fits the model on the days before ``history_end`` and saves it as
    ``reading_model``. Every run loads the saved model, so scores are stable across restarts.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    model_store = outputs.documents("reading_model")
    if not model_store.exists():
        moments = compute_reading_moments(
            inputs.readings.filter(f"day < {literal(history_end)}"), inputs
        )
        model_store.add(asdict(LeastSquares().solve(moments, READING_FEATURES)))
    model = LinearModel(**model_store.latest())
    samples = build_reading_samples(inputs.stream(READINGS, files_per_batch), inputs)
    scored_df = model.transform(samples).selectExpr(
        "lclid",
        "day",
        "energy_sum",
        "prediction AS predicted_kwh",
        "energy_sum - prediction AS residual",
    )
    return append_to_tables({"scored_readings": scored_df}, outputs)["scored_readings"]


def stream_quality_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count null values, unregistered IDs and late readings per arrival day.

    A reading is late if it arrives more than one day after its measurement date.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    delay_expr = "datediff(arrival_day, day)"
    count_exprs = {
        "readings": "count(*)",
        "null_ids": "count_if(lclid IS NULL)",
        "null_days": "count_if(day IS NULL)",
        "null_energy": "count_if(energy_sum IS NULL)",
        "unregistered": "count_if(lclid IS NOT NULL AND registered IS NULL)",
        "late": f"count_if({delay_expr} > 1)",
    }
    schema = {
        "arrival_day": "date",
        **dict.fromkeys(count_exprs, "bigint"),
        "max_delay_days": "int",
    }
    totals = outputs.keyed("feed_quality", ["arrival_day"], schema)
    registered_ids = inputs.households.selectExpr("lclid", "true AS registered")

    def process_batch(readings: DataFrame, load: str) -> None:
        per_day = join_lookup(readings, registered_ids, ["lclid"], "left").groupBy(
            "arrival_day"
        )
        increments = per_day.agg(
            *aliased_exprs(**count_exprs, max_delay_days=f"max({delay_expr})")
        )
        add_to_totals(totals, increments, load, merges={"max_delay_days": "max"})

    stream = inputs.stream(READINGS, files_per_batch).selectExpr(
        "CAST(received_at AS DATE) AS arrival_day", "lclid", "day", "energy_sum"
    )
    for_each_batch(stream, outputs, "feed_quality", process_batch)
    return totals.read()


def stream_household_lookback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a lookback window of each household's latest 24 daily values for forecasting.

    Days are ordered by event time, not arrival time. Each stores its total kWh and reading count,
    so a late reading updates that day's mean. An evicted day can never re-enter the window, so no
    older state is needed. Each micro-batch reads and upserts only the households it contains.
    """
    outputs = Outputs(spark, output_dir)
    lookback_days = NEXT_DAY.length
    entry_type = "struct<day:date,readings:bigint,total_kwh:double>"
    schema = {"lclid": "string", "recent": f"array<{entry_type}>"}
    lookbacks = outputs.keyed(
        "household_lookback", ["lclid"], schema, _HOUSEHOLD_BUCKETS
    )

    def process_batch(readings: DataFrame, load: str) -> None:
        daily_df = household_days(readings)
        if lookbacks.exists():
            daily_df = materialize(daily_df)
            stored_df = lookbacks.read_keys(daily_df).selectExpr(
                "lclid", "inline(recent)"
            )
            grouped = (
                daily_df.unionByName(stored_df)
                .repartition("lclid")
                .groupBy("lclid", "day")
            )
            daily_df = grouped.agg(
                *aliased_exprs(readings="sum(readings)", total_kwh="sum(total_kwh)")
            )
        updates = (
            daily_df.selectExpr(
                "*", f"row_number() {over(['lclid'], 'day DESC')} AS age"
            )
            .filter(f"age <= {lookback_days}")
            .groupBy("lclid")
            .agg(
                *aliased_exprs(
                    recent="sort_array(collect_list(struct(day, readings, total_kwh)))"
                )
            )
        )
        lookbacks.upsert(updates, load)

    stream = Inputs(spark, input_dir).stream(READINGS, files_per_batch)
    stream = stream.selectExpr("lclid", "day", "energy_sum")
    for_each_batch(stream, outputs, "household_lookback", process_batch)
    return lookbacks.read().selectExpr(
        "lclid",
        "array_min(recent.day) AS first_day",
        "array_max(recent.day) AS last_day",
        "transform(recent, entry -> entry.total_kwh / entry.readings) AS recent_kwh",
        f"size(recent) = {lookback_days} AS is_ready",
    )
