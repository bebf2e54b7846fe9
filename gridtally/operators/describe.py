"""Summary statistics, box plots, histograms and correlations.

The exact quartiles here gather each group's values in one task, which suits calendar-sized tables.
For reading-sized tables, see :mod:`gridtally.operators.ranks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtally.functions.expressions import inline_rows, literal, aliased_exprs, over
from gridtally.functions.statistics import (
    HIGH_FENCE,
    LOW_FENCE,
    QUARTILES,
    pearson,
    whisker_aggregates,
)

_QUARTILE_LEVELS = literal(tuple(QUARTILES.values()))
_UNPACK_QUARTILES = [
    f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
]


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's non-null ``count``, mean, sample stddev, min, max and quartiles."""
    summaries = (
        {
            "measure": literal(column),
            "count": f"count({column})",
            "mean": f"avg({column})",
            "stddev": f"stddev_samp({column})",
            "minimum": f"double(min({column}))",
            **{
                name: f"percentile({column}, {literal(level)})"
                for name, level in QUARTILES.items()
            },
            "maximum": f"double(max({column}))",
        }
        for column in measures
    )
    return df.agg(inline_rows(summaries))


def box_stats(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    outlier_label: str | None = None,
) -> DataFrame:
    """Compute the ``count``, ``mean``, quartiles, whiskers and ``outliers`` per group.

    If ``outlier_label`` is given, ``outlier_labels`` lists the outliers' values in that column,
    sorted.
    """
    quartiles_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr(
            "*", f"percentile({value_col}, {_QUARTILE_LEVELS}) {over(by)} AS quartiles"
        )
        .selectExpr("*", *_UNPACK_QUARTILES)
    )
    agg_exprs = whisker_aggregates(value_col)
    if outlier_label:
        agg_exprs["outlier_labels"] = (
            f"sort_array(collect_list({outlier_label})"
            f" FILTER (WHERE {value_col} NOT BETWEEN {LOW_FENCE} AND {HIGH_FENCE}))"
        )
    return (
        quartiles_df.groupBy(*by, *QUARTILES)
        .agg(*aliased_exprs(count="count(*)", mean=f"avg({value_col})", **agg_exprs))
        .selectExpr(*by, "count", "mean", *QUARTILES, *agg_exprs)
    )


def compute_histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Count values in ``n_bins`` equal-width bins over their range, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. If all values
    are equal, the range is first widened by 0.5 on each side.
    """
    min_expr = f"min(value) {over()}"
    max_expr = f"max(value) {over()}"
    margin = f"IF({min_expr} = {max_expr}, 0.5D, 0D)"

    def edge_expr(index: str) -> str:
        return (
            f"IF({index} = {n_bins}, high, low + ({index}) * ((high - low) / {n_bins}))"
        )

    # Rounding can put a boundary value one bin off, so correct the bin against the computed edges.
    corrected_bin = f"guess - int(value < {edge_expr('guess - 1')}) + int(value >= {edge_expr('guess')})"
    bin_counts = (
        df.selectExpr(f"{value_col} AS value")
        .filter("value IS NOT NULL")
        .selectExpr(
            "value", f"{min_expr} - {margin} AS low", f"{max_expr} + {margin} AS high"
        )
        .selectExpr("*", f"int(width_bucket(value, low, high, {n_bins})) AS guess")
        .groupBy(
            "low", "high", *aliased_exprs(bin_no=f"least({corrected_bin}, {n_bins})")
        )
        .count()
    )
    return (
        bin_counts.groupBy("low", "high")
        .agg(
            *aliased_exprs(
                counts="map_from_entries(collect_list(struct(bin_no, count)))"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin_no")
        .selectExpr(
            "bin_no",
            f"{edge_expr('bin_no - 1')} AS lower_edge",
            f"{edge_expr('bin_no')} AS upper_edge",
            "coalesce(counts[bin_no], 0) AS count",
        )
    )


def compute_correlations(
    df: DataFrame, value_col: str, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r between ``value_col`` and each measure.

    Only rows where both are non-null are used, and ``days`` counts them. This is a single
    aggregation with a small, fixed state per group, so it scales to any table size.
    """
    unpivot_expr = f"posexplode(array({', '.join(measures)})) AS (measure_no, x)"
    return (
        df.selectExpr(*by, f"{value_col} AS y", unpivot_expr)
        .groupBy(*by, "measure_no")
        .agg(*aliased_exprs(days="regr_count(y, x)", correlation=pearson("x", "y")))
        .selectExpr(
            *by, f"{literal(measures)}[measure_no] AS measure", "days", "correlation"
        )
    )


def fill_missing_cells(
    df: DataFrame, grid: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Left-join a constant ``grid`` to ``df``. Missing ``counts`` become 0; the rest stay null."""
    join_keys = [column for column in grid.columns if column in df.columns]
    return grid.join(df, join_keys, "left").fillna(0, list(counts))


def get_head_and_tail(daily_df: DataFrame, n: int) -> DataFrame:
    """Return the first and last ``n`` rows by day, with ``series_end`` and a 1-based ``place``."""
    numbered_df = daily_df.selectExpr(
        "*",
        f"row_number() {over(order='day')} AS row_no",
        f"int(count(*) {over()}) AS row_count",
    )
    positions_expr = inline_rows(
        [
            {"series_end": "'first'", "place": "row_no"},
            {"series_end": "'last'", "place": f"row_no - greatest(row_count - {n}, 0)"},
        ]
    )
    ranked_df = numbered_df.select(positions_expr, *daily_df.columns)
    return ranked_df.filter(f"place BETWEEN 1 AND {n}")
