"""Aggregate readings into demand, defined as kWh per active household per day.

Raw totals rise as meters are added. Dividing by the number of active households removes that bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridtally.domain import DEMAND_COLUMN, ACORN_GROUPS
from gridtally.functions.expressions import is_in, literal, aliased_exprs, over
from gridtally.operators.activity import (
    TOTALS_SCHEMA,
    compute_daily_totals,
    summarize_activity,
)
from gridtally.operators.joins import can_broadcast, has_hot_key, join_lookup
from gridtally.operators.tasks import fits_one_task, repartition_by_size

DEMAND_COLUMNS = ("total_kwh_per_day", "num_active_households", DEMAND_COLUMN)

_PERIOD_DAYS = 16


def filter_valid_days(df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Keep rows with a non-null day, up to and including ``cutoff`` if given."""
    return df.filter(
        "day IS NOT NULL" if cutoff is None else f"day <= {literal(cutoff)}"
    )


def with_demand(totals: DataFrame) -> DataFrame:
    """Add total kWh per active household; null when there are no active households."""
    demand_expr = (
        f"try_divide(total_kwh_per_day, num_active_households) AS {DEMAND_COLUMN}"
    )
    return totals.selectExpr("*", demand_expr)


def compute_overall_demand(
    readings: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Compute daily kWh, active households and demand. Readings with a null id count toward kWh."""
    totals = compute_daily_totals(
        summarize_activity(filter_valid_days(readings, cutoff))
    )
    return with_demand(totals).drop("readings")


def segment_demand(
    readings: DataFrame, households: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute reading counts, kWh, active households and demand by day and household attributes.

    Null days and null attributes form their own segments, so no reading is dropped. If the
    household table is too large to broadcast, the readings are pre-aggregated per household before
    the join, which also removes key skew.
    """
    usage_df = readings.select("lclid", "day", "energy_sum")
    lookup_df = households.select("lclid", *by)
    if can_broadcast(lookup_df):
        enriched_df = join_lookup(usage_df, lookup_df, ["lclid"], "left")
        return with_demand(
            compute_daily_totals(summarize_activity(enriched_df, by), by)
        )
    periods = _aggregate_by_period(usage_df, usage_df.count())
    grouped = _explode_periods(periods.join(lookup_df, "lclid", "left")).groupBy(
        "day", *by
    )
    agg_exprs = aliased_exprs(
        readings="sum(readings)",
        total_kwh_per_day="coalesce(sum(total_kwh), 0D)",
        num_active_households="count(lclid)",
    )
    return with_demand(grouped.agg(*agg_exprs))


def roll_up_demand(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up :func:`segment_demand` output to coarser segments without rescanning the readings.

    Each household belongs to exactly one segment, so the distinct counts are additive.
    """
    agg_exprs = aliased_exprs(**{column: f"sum({column})" for column in TOTALS_SCHEMA})
    return with_demand(demand.groupBy("day", *by).agg(*agg_exprs))


def filter_analysed_groups(df: DataFrame) -> DataFrame:
    """Keep rows whose group exactly matches one of the three socio-demographic groups."""
    return df.filter(is_in("acorn_grouped", ACORN_GROUPS))


def compute_demand_by_group(
    readings: DataFrame, households: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Compute daily demand for each of the three socio-demographic groups."""
    demand = segment_demand(
        filter_valid_days(readings, cutoff), households, ["acorn_grouped"]
    )
    return filter_analysed_groups(demand).drop("readings")


def drop_latest_day(daily_df: DataFrame) -> DataFrame:
    """Drop the latest day of a calendar-sized table, since its readings may be incomplete."""
    windowed_df = daily_df.selectExpr("*", f"max(day) {over()} AS latest_day")
    return windowed_df.filter("day < latest_day").drop("latest_day")


def filter_valid_readings(readings: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Keep readings with a non-null household id, day and kWh, through ``cutoff`` if given."""
    return filter_valid_days(readings, cutoff).filter(
        "lclid IS NOT NULL AND energy_sum IS NOT NULL"
    )


def household_days(readings: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return the ``readings`` count and ``total_kwh`` per household and day.

    Only rows that pass :func:`filter_valid_readings` are included. Hot keys are pre-aggregated
    before being shuffled to a single task. Each period's days are packed into one row, so the
    shuffle by household carries far fewer copies of the id. The result is partitioned by household,
    which is skew-safe with at most one row per day, so per-household windows and aggregates need no
    further shuffle. The readings are counted first to bound the number of days that each task
    aggregates or sorts.
    """
    daily_df = _explode_periods(
        _aggregate_by_period(filter_valid_readings(readings, cutoff), readings.count())
    )
    return daily_df.select("lclid", "day", "readings", "total_kwh")


def _aggregate_by_period(readings: DataFrame, row_count: int) -> DataFrame:
    """Return arrays of daily ``counts`` and kWh ``totals`` per id and period, partitioned by id.

    Files written in arrival order contain every household, so map-side aggregation would hold a
    wide row per household in each task. Unless all ``row_count`` readings fit in one task, they are
    first repartitioned by id and period. Hot ids are salted by input split, and their partial
    aggregates are then merged.
    """

    def build_array_expr(template: str) -> str:
        return f"array({', '.join(template.format(offset) for offset in range(_PERIOD_DAYS))})"

    day_offset = f"coalesce(pmod(unix_date(day), {_PERIOD_DAYS}), 0)"
    keyed_df = readings.selectExpr(
        "lclid",
        f"day - {day_offset} AS period_start",
        f"{day_offset} AS slot",
        "energy_sum",
    )
    group_keys = ["lclid", "period_start"]
    agg_exprs = aliased_exprs(
        counts=build_array_expr("count(*) FILTER (WHERE slot = {})"),
        totals=build_array_expr("sum(energy_sum) FILTER (WHERE slot = {})"),
    )
    if fits_one_task(row_count):
        return repartition_by_size(
            keyed_df.groupBy(*group_keys).agg(*agg_exprs), row_count, "lclid"
        )
    salt = f"IF({has_hot_key(readings, ['lclid'])}, spark_partition_id(), 0) AS salt"
    salted_df = repartition_by_size(
        keyed_df.selectExpr("*", salt), row_count, *group_keys, "salt"
    )
    partial_sums = repartition_by_size(
        salted_df.groupBy(*group_keys, "salt").agg(*agg_exprs), row_count, "lclid"
    )
    merge_exprs = aliased_exprs(
        counts=build_array_expr("sum(counts[{}])"),
        totals=build_array_expr("sum(totals[{}])"),
    )
    return partial_sums.groupBy(*group_keys).agg(*merge_exprs)


def _explode_periods(periods: DataFrame) -> DataFrame:
    exploded_df = periods.selectExpr(
        "*", "posexplode(counts) AS (slot, readings)"
    ).filter("readings > 0")
    return exploded_df.selectExpr(
        "*", "period_start + slot AS day", "totals[slot] AS total_kwh"
    )


def build_household_series(
    readings: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return the mean reading per household and day as ``kwh``, partitioned by household."""
    daily_df = household_days(readings, cutoff)
    return daily_df.selectExpr("lclid", "day", "total_kwh / readings AS kwh")
