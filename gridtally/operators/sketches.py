"""Approximate quantiles of large tables using mergeable KLL sketches (Karnin et al., 2016)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridtally.functions.expressions import (
    inline_rows,
    literal,
    aliased_exprs,
    struct_of,
)

# At this size, the rank error is below 0.04% with 99% confidence, which puts an error of 0.1% at
# about seven standard deviations.
_SKETCH_SIZE = 8192


def compute_approx_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    levels: Mapping[str, float],
) -> DataFrame:
    """Estimate the quantile at each of ``levels`` for every group and ``measure``.

    The result also includes the exact ``count``, ``minimum`` and ``maximum``. There are few groups,
    so sketches are merged in two stages. Otherwise a single task would have to merge a sketch from
    every scan task.
    """
    num_shards = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    partial_aggs = {
        x: struct_of(
            count=f"count({x})",
            low=f"min({x})",
            high=f"max({x})",
            sketch=f"kll_sketch_agg_double({x}, {_SKETCH_SIZE})",
        )
        for x in measures
    }
    merged_sketch = f"kll_merge_agg_double(part.sketch, {_SKETCH_SIZE})"
    quantiles = {
        name: f"kll_sketch_get_quantile_double({merged_sketch}, {literal(level)})"
        for name, level in levels.items()
    }
    final_aggs = aliased_exprs(
        count="sum(part.count)",
        minimum="min(part.low)",
        **quantiles,
        maximum="max(part.high)",
    )
    return (
        df.selectExpr(*by, *measures, f"spark_partition_id() % {num_shards} AS shard")
        .groupBy(*by, "shard")
        .agg(*aliased_exprs(**partial_aggs))
        .select(*by, inline_rows({"measure": literal(x), "part": x} for x in measures))
        .filter("part.count > 0")
        .groupBy(*by, "measure")
        .agg(*final_aggs)
    )
