"""Exact daily counts of active households, without shuffling a row per household and day.

Dates are bucketed into 64-day blocks, and each household's active days are stored as one bitmap per
block. Bitmaps merge with bitwise OR, including map-side, so duplicates and hot keys are collapsed
before the shuffle, and up to 64 days of a household are shuffled as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtally.functions.expressions import aliased_exprs, over

BLOCK_EXPR = "shiftright(unix_date(day), 6)"
_DAY_BITMAP_EXPR = "bit_or(shiftleft(1L, coalesce(unix_date(day) & 63, 0)))"

ACTIVITY_SCHEMA = {
    "block": "int",
    "lclid": "string",
    "day_bits": "bigint",
    "readings": "bigint",
    "kwh": "double",
}
TOTALS_SCHEMA = {
    "readings": "bigint",
    "total_kwh_per_day": "double",
    "num_active_households": "bigint",
}


def summarize_activity(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate readings in one pass into two row types, each with ``block`` and ``day_bits``.

    Rows with an ``lclid`` hold the bitmap of days on which that household reported. Rows with a null
    ``lclid`` represent a single day and hold its ``readings`` count and total ``kwh``.
    """
    day_keys = [*by, "block", "day"]
    household_keys = [*by, "block", "lclid"]
    return (
        readings.selectExpr("*", f"{BLOCK_EXPR} AS block")
        .groupingSets([day_keys, household_keys], *day_keys, "lclid")
        .agg(
            *aliased_exprs(
                is_total="grouping(lclid) = 1",
                day_bits=_DAY_BITMAP_EXPR,
                readings="count(*)",
                kwh="coalesce(sum(energy_sum), 0D)",
            )
        )
        .filter("is_total OR lclid IS NOT NULL")
        .selectExpr(
            *household_keys,
            "day_bits",
            "IF(is_total, readings, 0) AS readings",
            "IF(is_total, kwh, 0) AS kwh",
        )
    )


def merge_activity(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial activity summaries into a single summary."""
    # Daily total rows (null lclid) also group by their day bit, so different days are not merged.
    grouped = activity.groupBy(
        *by, "block", "lclid", *aliased_exprs(day="nvl2(lclid, 0, day_bits)")
    )
    agg_exprs = aliased_exprs(
        day_bits="bit_or(day_bits)", readings="sum(readings)", kwh="sum(kwh)"
    )
    return grouped.agg(*agg_exprs).drop("day")


def compute_daily_totals(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily reading counts, kWh and active households from :func:`summarize_activity`."""
    return (
        activity.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(day_bits, bit) = 1")
        .groupBy(*aliased_exprs(day="date_from_unix_date(block * 64 + bit)"), *by)
        .agg(
            *aliased_exprs(
                readings="sum(readings)",
                total_kwh_per_day="sum(kwh)",
                num_active_households="count(lclid)",
            )
        )
    )


def describe_households(readings: DataFrame) -> DataFrame:
    """Compute each household's active days, date range and kWh summary statistics in one pass.

    Per-block squared deviations are pooled around the household mean for numerical stability.
    """
    block_stats = readings.groupBy("lclid", *aliased_exprs(block=BLOCK_EXPR)).agg(
        *aliased_exprs(
            day_bits=_DAY_BITMAP_EXPR,
            first_day="min(day)",
            last_day="max(day)",
            readings="count(energy_sum)",
            kwh="sum(energy_sum)",
            variance="var_pop(energy_sum)",
            minimum="min(energy_sum)",
            maximum="max(energy_sum)",
        )
    )
    mean_expr = (
        f"try_divide(sum(kwh) {over(['lclid'])}, sum(readings) {over(['lclid'])})"
    )
    centred_df = block_stats.selectExpr(
        "*", f"try_divide(kwh, readings) - {mean_expr} AS shift"
    )
    sum_of_squares = "sum(readings * (variance + shift * shift))"
    return centred_df.groupBy("lclid").agg(
        *aliased_exprs(
            active_days="sum(IF(block IS NULL, 0, bit_count(day_bits)))",
            first_day="min(first_day)",
            last_day="max(last_day)",
            readings="sum(readings)",
            mean="try_divide(sum(kwh), sum(readings))",
            stddev=f"sqrt(try_divide({sum_of_squares}, sum(readings) - 1))",
            minimum="min(minimum)",
            maximum="max(maximum)",
        )
    )
