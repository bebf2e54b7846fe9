"""Prepare readings for modelling: label encoding, splits, scaling and lookback windows."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.domain import CUTOFF_DAY, DEMAND_COLUMN, ENERGY_MEASURES, SEED
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import literal, aliased_exprs
from gridtally.functions.statistics import min_max_unscale, min_max_scale
from gridtally.operators.checks import assert_rows_satisfy
from gridtally.operators.demand import (
    filter_valid_days,
    compute_demand_by_group,
    build_household_series,
)
from gridtally.operators.encoding import build_code_table, encode
from gridtally.operators.enrich import IS_COMPLETE
from gridtally.operators.joins import materialize_if_shuffled, join_lookup
from gridtally.operators.scaling import Standardizer
from gridtally.operators.series import NEXT_DAY, THREE_DAYS_AHEAD, PackedSeries
from gridtally.operators.splits import exact_split
from gridtally.plans.features import build_daily_features
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.scratch import materialize

CODE_COLUMNS = {
    "acorn_grouped": "group_code",
    "stdortou": "tariff_code",
    "season": "season_code",
}

# The features in each time step of a multivariate window. Demand, the target, comes last.
STEP_CHANNELS = (
    "month",
    "day_of_week",
    "temperature_high",
    "temperature_low",
    "humidity",
    "wind_speed",
    "is_holiday",
    "num_active_households",
    DEMAND_COLUMN,
)


def reading_label_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode group, tariff and season for readings with a non-null day, group and tariff.

    The mappings for all three columns are written to ``label_codes``, which
    :func:`gridtally.operators.encoding.decode` uses to restore the labels.
    """
    inputs = Inputs(spark, input_dir)
    joined = join_lookup(
        filter_valid_days(inputs.readings), inputs.households.dropna(), ["lclid"]
    )
    columns = ("lclid", "day", "energy_sum", *CODE_COLUMNS)
    with_season = joined.select("*", *calendar_columns("season")).selectExpr(*columns)
    labelled = materialize_if_shuffled(with_season, inputs.households)
    codes = build_code_table(labelled, list(CODE_COLUMNS))
    stored_codes = Outputs(spark, output_dir).table("label_codes").replace(codes)
    encoded = encode(labelled, stored_codes, CODE_COLUMNS)
    return encoded.selectExpr(*columns, *CODE_COLUMNS.values())


def reading_random_split(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly split all readings into exactly 80% train and 20% test, reproducibly per seed."""
    readings = Inputs(spark, input_dir).readings
    return exact_split(
        readings.selectExpr("lclid", "day", "energy_sum", "received_at"), seed=seed
    )


def reading_standard_scaling(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_share: float = 0.8,
) -> DataFrame:
    """Compute z-scores of the six energy measures for every complete reading.

    The scaler is fitted on the earliest days only (80% by default) to avoid leakage from the
    test period. Its parameters are saved as ``energy_scaling`` for scaling later readings.
    """
    readings = Inputs(spark, input_dir).readings.filter(IS_COMPLETE)
    scaler, last_train_day = Standardizer.fit_on_earliest_days(
        readings, ENERGY_MEASURES, train_share
    )
    Outputs(spark, output_dir).documents("energy_scaling").add(asdict(scaler))
    return readings.selectExpr(
        "lclid",
        "day",
        f"IF(day <= {literal(last_train_day)}, 'train', 'test') AS split",
        *(
            f"{scaler.score(measure)} AS {measure.replace('energy', 'z')}"
            for measure in ENERGY_MEASURES
        ),
    )


def household_minmax_scaling(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale daily kWh per household and write the ranges to ``household_ranges``.

    The job fails if inverting any scaled value with the stored range does not restore the
    original kWh within tolerance.
    """
    series = materialize(build_household_series(Inputs(spark, input_dir).readings))
    ranges = series.groupBy("lclid").agg(
        *aliased_exprs(min_kwh="min(kwh)", max_kwh="max(kwh)")
    )
    stored_ranges = Outputs(spark, output_dir).table("household_ranges").replace(ranges)
    scaled = series.join(stored_ranges, "lclid").selectExpr(
        "*", f"{min_max_scale('kwh', 'min_kwh', 'max_kwh')} AS scaled"
    )
    error = f"nanvl(abs({min_max_unscale('scaled', 'min_kwh', 'max_kwh')} - kwh), 0D)"
    tolerance = "1e-9 * greatest(abs(min_kwh), abs(max_kwh))"
    return assert_rows_satisfy(
        scaled, f"{error} <= {tolerance}", "A stored range doesn't restore its kWh"
    )


def pack_household_series(inputs: Inputs, cutoff: date) -> PackedSeries:
    """Pack each household's daily kWh through ``cutoff`` into a series for windowing."""
    return PackedSeries.pack(
        build_household_series(inputs.readings, cutoff), ["kwh"], by=["lclid"]
    )


def household_lookback_windows(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Build 24-day lookback windows per household, with the next value as the target.

    Each household is split chronologically: the last 20% of its samples are the test set, and
    the last 10% of the remainder are the validation set.
    """
    series = pack_household_series(Inputs(spark, input_dir), cutoff)
    samples = series.samples(NEXT_DAY.with_validation())
    return samples.selectExpr(
        "lclid", "target_day", "inputs", "target AS target_kwh", "split"
    )


def group_horizon_windows(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Build 48-day windows of min-max scaled demand per group, with a three-day horizon."""
    inputs = Inputs(spark, input_dir)
    group_demand = compute_demand_by_group(inputs.readings, inputs.households, cutoff)
    series = PackedSeries.pack(group_demand, [DEMAND_COLUMN], by=["acorn_grouped"])
    return series.scaled().samples(THREE_DAYS_AHEAD)


def multivariate_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 24-day windows of the min-max scaled daily features in ``STEP_CHANNELS``."""
    features = build_daily_features(Inputs(spark, input_dir, strict=True))
    samples = PackedSeries.pack(features, STEP_CHANNELS).scaled().samples(NEXT_DAY)
    num_channels = len(STEP_CHANNELS)
    steps_expr = f"transform(sequence(1, size(inputs), {num_channels}), at -> slice(inputs, at, {num_channels}))"
    return samples.selectExpr(
        "sample_no", "target_day", f"{steps_expr} AS inputs", "target", "split"
    )
