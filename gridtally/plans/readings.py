"""Distributions of individual readings: box plots, outliers and tiers.

A season or group holds a large share of all readings, so nothing here sorts or windows a whole
segment. The exact jobs rank value counts in range buckets; the approximate jobs merge sketches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.domain import ENERGY_MEASURES, ACORN_GROUPS, SEASONS, TARIFFS, TIERS
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import aliased_exprs
from gridtally.functions.labels import index_to_label, label_to_index, tier_level
from gridtally.functions.statistics import HIGH_FENCE, LOW_FENCE, QUARTILES
from gridtally.operators.demand import filter_analysed_groups, filter_valid_readings
from gridtally.operators.enrich import enrich_readings
from gridtally.operators.joins import materialize_if_shuffled, join_lookup
from gridtally.operators.ranks import Distribution, compute_exact_box_stats
from gridtally.operators.sketches import compute_approx_quantiles
from gridtally.sources.inputs import Inputs
from gridtally.sources.scratch import materialize

# Maps each box plot dimension to its column and segment values.
_BOX_DIMENSIONS = {
    "season": ("season", SEASONS),
    "group": ("acorn_grouped", ACORN_GROUPS),
    "tariff": ("stdortou", TARIFFS),
}

_GROUP_AND_SEASON = ["acorn_grouped", "season"]


def reading_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the six energy measures by season, group and tariff.

    Only complete readings are used. All 54 plots share two scans, keyed by an integer plot index.
    """
    inputs = Inputs(spark, input_dir)
    plot_keys, plot_offsets = [], {}
    for dimension, (column, segments) in _BOX_DIMENSIONS.items():
        offset = label_to_index(column, segments) * len(ENERGY_MEASURES) + len(
            plot_keys
        )
        plot_offsets[f"{dimension}_plot"] = offset
        plot_keys += product([dimension], segments, ENERGY_MEASURES)
    with_offsets = enrich_readings(inputs.readings, inputs.households).withColumns(
        plot_offsets
    )
    projected = with_offsets.selectExpr(*plot_offsets, *ENERGY_MEASURES)
    readings = materialize_if_shuffled(projected, inputs.households)
    unpivot_expr = (
        f"posexplode(array({', '.join(ENERGY_MEASURES)})) AS (measure_no, value)"
    )

    def explode_plot_indices(df: DataFrame) -> DataFrame:
        index_exprs = ", ".join(
            f"{offset_column} + measure_no" for offset_column in plot_offsets
        )
        exploded = df.selectExpr("*", f"explode(array({index_exprs})) AS plot_no")
        return exploded.filter("plot_no IS NOT NULL")

    stats = compute_exact_box_stats(
        readings.selectExpr(*plot_offsets, unpivot_expr),
        ["plot_no"],
        explode_plot_indices,
    )
    label_columns = {
        name: index_to_label("plot_no", labels)
        for name, labels in zip(("dimension", "segment", "measure"), zip(*plot_keys))
    }
    labelled = stats.withColumns(label_columns).select(*label_columns, *stats.columns)
    return labelled.drop("plot_no").withColumnRenamed("count", "readings")


def reading_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return complete readings whose kWh value is outside their group's IQR fences."""
    inputs = Inputs(spark, input_dir)
    columns = ("lclid", "day", "acorn_grouped", "energy_sum")
    enriched = filter_analysed_groups(
        enrich_readings(inputs.readings, inputs.households)
    )
    readings = materialize_if_shuffled(enriched.selectExpr(*columns), inputs.households)
    group_keys = ["acorn_grouped"]
    quartiles = Distribution.of(readings, "energy_sum", group_keys).quantiles()
    # Safe to broadcast: one row for each of the three groups.
    fences = F.broadcast(
        quartiles.selectExpr(
            *group_keys, f"{LOW_FENCE} AS low", f"{HIGH_FENCE} AS high"
        )
    )
    return (
        readings.join(fences, group_keys)
        .filter("energy_sum NOT BETWEEN low AND high")
        .selectExpr(
            *columns,
            "IF(energy_sum < low, 'low', 'high') AS side",
            "IF(energy_sum < low, low, high) AS fence",
        )
    )


def _get_readings_with_group(inputs: Inputs) -> DataFrame:
    """Return the analysed groups' readings with a non-null day and kWh, adding group and season."""
    joined = join_lookup(
        filter_valid_readings(inputs.readings),
        filter_analysed_groups(inputs.households),
        ["lclid"],
    )
    projected = joined.select(
        "lclid", "day", "acorn_grouped", *calendar_columns("season"), "energy_sum"
    )
    return materialize_if_shuffled(projected, inputs.households)


def reading_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each reading's exact percentile and Low/Normal/High tier in its group and season.

    Percentiles are computed per distinct value and joined back. Meters have a fixed resolution,
    so the lookup table is usually small enough to broadcast, which avoids shuffling the readings.
    """
    readings = _get_readings_with_group(Inputs(spark, input_dir))
    percentiles = Distribution.of(
        readings, "energy_sum", _GROUP_AND_SEASON
    ).percentiles()
    lookup = materialize(percentiles.withColumnRenamed("value", "energy_sum"))
    return (
        join_lookup(readings, lookup, [*_GROUP_AND_SEASON, "energy_sum"])
        .withColumn("level", tier_level("percentile"))
        .select(
            *readings.columns,
            "percentile",
            index_to_label("level", TIERS).alias("tier"),
        )
    )


def reading_quartiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles of the six energy measures per season in a single pass.

    The rank error is within 0.1%. The count, minimum and maximum are exact.
    """
    inputs = Inputs(spark, input_dir)
    readings = enrich_readings(inputs.readings, inputs.households)
    quartiles = compute_approx_quantiles(
        readings, ENERGY_MEASURES, ["season"], QUARTILES
    )
    return quartiles.withColumnRenamed("count", "readings")


def tier_thresholds_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the Normal and High kWh thresholds per group and season, within 0.1% rank error.

    A second pass computes the exact number of readings in each tier under those thresholds.
    """
    readings = _get_readings_with_group(Inputs(spark, input_dir))
    tertiles = {"low_cut": 1 / 3, "high_cut": 2 / 3}
    quantiles = compute_approx_quantiles(
        readings, ["energy_sum"], _GROUP_AND_SEASON, tertiles
    )
    thresholds = quantiles.selectExpr(*_GROUP_AND_SEASON, *tertiles)
    tier_counts = {
        "low_count": "count_if(energy_sum <= low_cut)",
        "normal_count": "count_if(energy_sum > low_cut AND energy_sum <= high_cut)",
        "high_count": "count_if(energy_sum > high_cut)",
    }
    # Safe to broadcast: at most 12 rows (3 groups x 4 seasons).
    return (
        readings.join(F.broadcast(thresholds), _GROUP_AND_SEASON)
        .groupBy(*thresholds.columns)
        .agg(*aliased_exprs(readings="count(*)", **tier_counts))
        .selectExpr(*_GROUP_AND_SEASON, "readings", "low_cut", "high_cut", *tier_counts)
    )
