"""Daily demand per active household: overall, by group and by tariff."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, ACORN_GROUPS, TARIFFS
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import inline_rows, literal, aliased_exprs, over
from gridtally.functions.labels import label_to_index
from gridtally.operators.demand import (
    DEMAND_COLUMNS,
    filter_valid_days,
    compute_demand_by_group,
    compute_overall_demand,
    roll_up_demand,
    segment_demand,
)
from gridtally.operators.describe import get_head_and_tail
from gridtally.operators.enrich import IS_COMPLETE, drop_unclassified
from gridtally.operators.trends import fill_observed_days, pivot_by_day, rolling_mean
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.scratch import materialize

_DIMENSIONS = {"group": "acorn_grouped", "tariff": "stdortou"}

# An HLL sketch with 2^14 registers has a 0.8% standard error, a sixth of the documented 5% bound.
_SKETCH_BITS = 14


def with_calendar(demand: DataFrame) -> DataFrame:
    """Add the day index and calendar columns of :func:`daily_demand` to overall demand."""
    indexed_df = demand.selectExpr(
        "day", f"row_number() {over(order='day')} - 1 AS day_no", *DEMAND_COLUMNS
    )
    attributes = ("year", "month", "month_name", "day_of_week", "day_of_week_name")
    return indexed_df.select("*", *calendar_columns(*attributes))


def daily_demand(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return daily kWh per active household and the raw total, which grows as meters are added.

    A household is active on a day if it has any reading for that day, even one with a null value.
    """
    return with_calendar(
        compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    )


def daily_demand_approx(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return daily demand with exact kWh totals and active households estimated to within 5%.

    Tasks shuffle one small HyperLogLog sketch per day instead of every household ID.
    """
    sketches = (
        filter_valid_days(Inputs(spark, input_dir).readings, cutoff)
        .groupBy("day")
        .agg(
            *aliased_exprs(
                total_kwh_per_day="coalesce(sum(energy_sum), 0D)",
                # Hash the IDs first, because the sketch ignores empty strings.
                ids=f"hll_sketch_agg(nvl2(lclid, xxhash64(lclid), NULL), {_SKETCH_BITS})",
            )
        )
    )
    # The self-union makes the estimate depend only on the registers, not on row order.
    household_count = (
        "coalesce(hll_sketch_estimate(hll_union(ids, ids)), 0) AS approx_households"
    )
    return sketches.selectExpr("day", "total_kwh_per_day", household_count).selectExpr(
        "*", "try_divide(total_kwh_per_day, approx_households) AS approx_demand"
    )


def ramp_up_ends(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, size: int = 5
) -> DataFrame:
    """Return active household counts for the first and last ``size`` days, to show growth."""
    demand = compute_overall_demand(Inputs(spark, input_dir).readings, cutoff)
    return get_head_and_tail(demand.selectExpr("day", "num_active_households"), size)


def group_demand(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Return daily demand and the wealth rank for each of the three socio-demographic groups."""
    inputs = Inputs(spark, input_dir)
    return (
        compute_demand_by_group(inputs.readings, inputs.households, cutoff)
        .withColumn(
            "wealth_order", label_to_index("acorn_grouped", ACORN_GROUPS, start=1)
        )
        .selectExpr("day", "acorn_grouped", "wealth_order", *DEMAND_COLUMNS)
    )


def tariff_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily demand per tariff, treating each distinct spelling as a separate tariff.

    Readings without a tariff are excluded, and their share of all readings is reported as
    ``tariff_coverage``.
    """
    inputs = Inputs(spark, input_dir)
    demand = materialize(
        segment_demand(inputs.readings, inputs.households, ["stdortou"])
    )
    null_rate = "try_divide(sum(IF(stdortou IS NULL, readings, 0)), sum(readings))"
    coverage = demand.agg(
        *aliased_exprs(readings="sum(readings)", share_without_tariff=null_rate)
    )
    Outputs(spark, output_dir).report("tariff_coverage", coverage.first().asDict())
    return filter_valid_days(demand).filter("stdortou IS NOT NULL").drop("readings")


def _compute_complete_segment_demand(inputs: Inputs) -> DataFrame:
    """Compute demand per day, group and tariff from complete readings of classified households."""
    complete_readings = inputs.readings.filter(IS_COMPLETE)
    segment_cols = list(_DIMENSIONS.values())
    return drop_unclassified(
        segment_demand(complete_readings, inputs.households, segment_cols)
    )


def segment_demand_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily demand from complete readings, with one column per group and per tariff."""

    def demand_expr(column: str, label: str) -> str:
        agg_filter = f"FILTER (WHERE {column} = {literal(label)})"
        return f"sum(total_kwh_per_day) {agg_filter} / sum(num_active_households) {agg_filter}"

    groups = {
        group.lower(): demand_expr("acorn_grouped", group) for group in ACORN_GROUPS
    }
    tariffs = {
        f"tariff_{tariff.lower()}": demand_expr("stdortou", tariff)
        for tariff in TARIFFS
    }
    segment_df = _compute_complete_segment_demand(Inputs(spark, input_dir))
    return segment_df.groupBy("day").agg(*aliased_exprs(**groups, **tariffs))


def segment_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, span: int = 30
) -> DataFrame:
    """Compute rolling mean demand per group and tariff over ``span`` observed days, for charts.

    A segment's mean is null for any window in which it is missing a day. Returns the long table;
    ``group_trends`` and ``tariff_trends`` are written in wide format, with one column per segment.
    """
    segments = inline_rows(
        {"dimension": literal(name), "segment": column}
        for name, column in _DIMENSIONS.items()
    )
    segment_df = _compute_complete_segment_demand(Inputs(spark, input_dir)).select(
        "*", segments
    )
    demand = roll_up_demand(
        segment_df.filter("segment IS NOT NULL"), ["dimension", "segment"]
    )
    demand = materialize(
        demand.selectExpr("dimension", "segment", "day", f"{DEMAND_COLUMN} AS demand")
    )
    filled_df = fill_observed_days(
        demand, "demand", scope="dimension", series="segment"
    )
    smoothed_df = rolling_mean(
        filled_df, "demand", ["dimension", "segment"], span
    ).drop("day_no")

    outputs = Outputs(spark, output_dir)
    trends = outputs.table("segment_trends").replace(smoothed_df)

    def write_pivot(name: str) -> None:
        long_df = trends.filter(f"dimension = {literal(name)}")
        outputs.table(f"{name}_trends").replace(
            pivot_by_day(long_df, "segment", "rolling_mean")
        )

    run_concurrently_or_raise(
        spark, {name: partial(write_pivot, name) for name in _DIMENSIONS}
    )
    return trends
