"""Exact ranks and quantiles for groups that are far too large for one task.

A window partitioned by group would sort, for example, all winter readings in a single task.
Instead, rows are first counted per distinct value, so map-side aggregation absorbs any skew. The
values are then bucketed into narrow ranges (the ``slice`` column). Cumulative slice counts give
each slice's row offset, so sorting is only needed within a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridtally.functions.expressions import inline_rows, literal, aliased_exprs, over
from gridtally.functions.labels import tier_level
from gridtally.functions.statistics import QUARTILES, iqr_fences, whisker_aggregates
from gridtally.operators.joins import join_lookup
from gridtally.sources.scratch import materialize

# Initial order-preserving bucketing. Each slice spans about 0.4% of its values' magnitude.
_INITIAL_SLICE_EXPR = (
    "int(floor(signum(value) * log1p(least(abs(value), 1e300) * 1000) * 256))"
)
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Maximum number of values sorted together.
MAX_SORT_SIZE = 100_000


@dataclass(frozen=True)
class Distribution:
    """The exact per-group distribution of a column, backed by two scratch tables.

    Attributes:
        counts: Each non-null ``value`` with its frequency (``copies``) and ``slice``.
        slices: Each slice's row offset (``before``), size (``within``) and group size (``total``).
    """

    counts: DataFrame
    slices: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        by: Sequence[str],
        weight: str = "1",
        max_sorted: int = MAX_SORT_SIZE,
    ) -> Distribution:
        """Count values in one pass over ``df``, then split oversized slices until none remain."""
        frequencies_df = df.groupBy(*by, *aliased_exprs(value=value_col)).agg(
            *aliased_exprs(copies=f"sum({weight})")
        )
        counts_df = materialize(_with_slice(frequencies_df))
        sizes_df = _compute_slice_sizes(counts_df, by)
        while not sizes_df.filter(f"values > {max_sorted}").isEmpty():
            counts_df = materialize(
                _split_oversized_slices(counts_df, sizes_df, by, max_sorted)
            )
            sizes_df = _compute_slice_sizes(counts_df, by)
        slices_df = _with_slice_offsets(sizes_df, by).selectExpr(
            *by, "slice", "before", "within", "total"
        )
        return cls(counts_df, slices_df, tuple(by))

    def percentiles(self) -> DataFrame:
        """Return each ``value`` and its ``percentile``: rank (ties averaged) over group size."""
        percentile = "(below + (copies + 1) / 2) / total AS percentile"
        return self._ranked(self.slices).selectExpr(*self.by, "value", percentile)

    def quantiles(self, levels: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return one column per level p, linearly interpolated at sorted position (n - 1) * p.

        Only the few slices that contain a requested position are sorted.
        """
        positions = {
            name: f"((total - 1) * {literal(level)})" for name, level in levels.items()
        }
        contains_position = " OR ".join(
            f"before <= ceil({position}) AND floor({position}) < before + within"
            for position in positions.values()
        )

        def interpolate(position: str) -> str:
            lower = f"max(IF(below <= floor({position}), value, NULL))"
            upper = f"max(IF(below <= ceil({position}), value, NULL))"
            return _interpolate_expr(lower, upper, f"max({position})")

        grouped = self._ranked(self.slices.filter(contains_position)).groupBy(*self.by)
        return grouped.agg(
            *aliased_exprs(
                **{name: interpolate(pos) for name, pos in positions.items()}
            )
        )

    def box_stats(self) -> DataFrame:
        """Return each group's ``count``, quartiles, whiskers and number of ``outliers``."""
        whisker_aggs = whisker_aggregates("value", weight="copies")
        return (
            join_lookup(self.counts, materialize(self.quantiles()), self.by)
            .groupBy(*self.by, *QUARTILES)
            .agg(*aliased_exprs(count="sum(copies)", **whisker_aggs))
            .selectExpr(*self.by, "count", *QUARTILES, *whisker_aggs)
        )

    def _ranked(self, slices_df: DataFrame) -> DataFrame:
        """Return each value in the given slices with the count of its group's rows ``below`` it."""
        keys = [*self.by, "slice"]
        below = f"before + sum(copies) {over(keys, 'value', _CUMULATIVE_FRAME)} - copies AS below"
        joined_df = self.counts.join(slices_df, keys)
        return joined_df.selectExpr(*self.by, "value", "copies", "total", below)


def _compute_slice_sizes(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    aggs = aliased_exprs(
        within="sum(copies)", values="count(*)", low="min(value)", high="max(value)"
    )
    return materialize(counts_df.groupBy(*by, "slice").agg(*aggs))


def _with_slice_offsets(sizes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    offset_expr = (
        f"sum(within) {over(by, 'slice', _CUMULATIVE_FRAME)} - within AS before"
    )
    return sizes_df.selectExpr("*", offset_expr, f"sum(within) {over(by)} AS total")


def _split_oversized_slices(
    counts_df: DataFrame, sizes_df: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Split slices of over ``limit`` values into equal widths; key every slice by lower bound."""
    width = f"((high - low) / ceil(4 * values / {limit}))"
    lower_bound = f"least(low + floor((value - low) / {width}) * {width}, high)"
    return join_lookup(counts_df, sizes_df, [*by, "slice"]).selectExpr(
        *by, "value", "copies", f"IF(values > {limit}, {lower_bound}, low) AS slice"
    )


def _with_slice(df: DataFrame) -> DataFrame:
    return df.filter("value IS NOT NULL").selectExpr(
        "*", f"{_INITIAL_SLICE_EXPR} AS slice"
    )


def compute_exact_box_stats(
    df: DataFrame,
    by: Sequence[str],
    assign_groups: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute :meth:`Distribution.box_stats` for ``value``, shuffling only a small subset of rows.

    The first pass counts rows per slice, which bounds the quartiles and hence the IQR fences. The
    second keeps values only for slices that overlap those bounds. The gaps in between contain no
    quartile or fence, so each can be represented by its two weighted endpoints.

    Args:
        df: A ``value`` column and low-cardinality key columns.
        assign_groups: Derives the ``by`` columns from those keys. May map a row to several groups.
    """
    keys, values_df = [*by, "slice"], _with_slice(df)
    slice_aggs = aliased_exprs(within="count(*)", low="min(value)", high="max(value)")
    sizes_df = values_df.groupBy(*values_df.drop("value").columns).agg(*slice_aggs)
    intervals_df = materialize(
        _build_box_intervals(_merge_slice_sizes(assign_groups(sizes_df), keys), by)
    )
    candidates_df = join_lookup(
        assign_groups(values_df),
        intervals_df.selectExpr(*keys).dropna(subset="slice"),
        keys,
    )
    endpoints = [
        {"value": "low", "copies": "1L"},
        {"value": "high", "copies": "within - 1"},
    ]
    endpoints_df = (
        intervals_df.filter("slice IS NULL")
        .select(*by, inline_rows(endpoints))
        .filter("copies > 0")
    )
    weighted_df = candidates_df.selectExpr(*by, "value", "1L AS copies").unionByName(
        endpoints_df
    )
    return Distribution.of(weighted_df, "value", by, weight="copies").box_stats()


def _build_box_intervals(sizes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return slices that may hold a quartile or fence, plus the gaps (with a null ``slice``)."""

    def get_quantile_bounds(level: float) -> tuple[str, str]:
        position = f"(total - 1) * {literal(level)}"
        lower = f"max(IF(before <= floor({position}), low, NULL)) {over(by)}"
        return lower, f"max(IF(before <= ceil({position}), high, NULL)) {over(by)}"

    q1, median, q3 = map(get_quantile_bounds, QUARTILES.values())
    widest = iqr_fences(q1[0], q3[1])
    narrowest = iqr_fences(q1[1], q3[0])
    bounds = [q1, median, q3, (widest[0], narrowest[0]), (narrowest[1], widest[1])]
    num_reached = " + ".join(f"int(high >= {lower})" for lower, _ in bounds)
    num_passed = " + ".join(f"int(low > {upper})" for _, upper in bounds)
    classified_df = _with_slice_offsets(sizes_df, by).selectExpr(
        "* EXCEPT (slice)",
        f"{num_passed} AS passed",
        f"IF({num_reached} > {num_passed}, slice, NULL) AS slice",
    )
    return _merge_slice_sizes(classified_df, [*by, "passed", "slice"])


def _merge_slice_sizes(sizes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sizes_df.groupBy(*keys).agg(
        *aliased_exprs(within="sum(within)", low="min(low)", high="max(high)")
    )


def compute_quartiles_per_key(
    df: DataFrame, value_col: str, sizes_df: DataFrame, max_sorted: int = MAX_SORT_SIZE
) -> DataFrame:
    """Compute exact quartiles for a high-cardinality, possibly skewed key.

    ``sizes_df`` has two columns: the key and its value count. Keys with up to ``max_sorted``
    values are sorted in memory; larger ones use :class:`Distribution`.
    """
    key, size_col = sizes_df.columns
    values_df = df.selectExpr(key, value_col).dropna()
    hot_keys_df = materialize(sizes_df.filter(f"{size_col} > {max_sorted}").select(key))
    if hot_keys_df.isEmpty():
        return _compute_quartiles_by_sorting(values_df, value_col, key)
    hot_dist = Distribution.of(
        values_df.join(hot_keys_df, key, "left_semi"), value_col, [key]
    )
    non_hot_df = _compute_quartiles_by_sorting(
        values_df.join(hot_keys_df, key, "left_anti"), value_col, key
    )
    return non_hot_df.unionByName(hot_dist.quantiles())


def _compute_quartiles_by_sorting(df: DataFrame, value_col: str, key: str) -> DataFrame:
    """Compute quartiles of small groups via sorted arrays, which is cheaper than ``percentile``."""

    def interpolate(level: float) -> str:
        position = f"((size(sorted) - 1) * {literal(level)})"
        return _interpolate_expr(
            f"sorted[floor({position})]", f"sorted[ceil({position})]", position
        )

    grouped = df.repartition(key).groupBy(key)
    arrays_df = grouped.agg(
        *aliased_exprs(sorted=f"sort_array(collect_list({value_col}))")
    )
    return arrays_df.select(
        key, *aliased_exprs(**{name: interpolate(p) for name, p in QUARTILES.items()})
    )


def _interpolate_expr(lower: str, upper: str, position: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({position} % 1)"


def with_tiers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ``percentile`` within its group (ties averaged) and tier ``level`` (0 to 2).

    This uses a window function, so each group must be small, such as one household's daily rows.
    """
    min_rank = f"rank() {over(by, value_col)}"
    max_rank = f"count(*) {over(by, value_col)}"
    full_window = over(
        by, value_col, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        "*", f"({min_rank} + {max_rank}) / 2 / count(*) {full_window} AS percentile"
    )
    return ranked_df.withColumn("level", tier_level("percentile"))
