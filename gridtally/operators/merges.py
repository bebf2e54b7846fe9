"""Unions, deduplication, upserts and versioned merges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridtally.domain import SEED
from gridtally.functions.expressions import (
    all_not_null,
    is_in,
    literal,
    aliased_exprs,
    over,
)
from gridtally.operators.joins import has_hot_key, salt_hot_keys
from gridtally.operators.tasks import TASK_ROWS, task_count
from gridtally.sources.scratch import materialize
from gridtally.sources.tables import PartitionSpec

# A merge samples one row in this many to plan its tasks. The sample doesn't affect the result.
_ROWS_PER_SIGHTING = 500

# Row roles in a merge. The last two only propagate a hot key's latest versions to each salt.
_STORED, _CHANGE, _NEWEST_STORED, _NEWEST_CHANGE = range(4)

_MAX_INT = 2**31 - 1


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames that have the same columns, recording each one's name in ``tag_col``."""
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS {tag_col}", "*") for name, df in dfs.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order``. Partial aggregation reduces hot keys map-side."""
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = f"max_by(struct({value_cols}), struct({', '.join(order)}))"
    return (
        df.groupBy(*keys)
        .agg(*aliased_exprs(latest=latest))
        .selectExpr(*keys, "latest.*")
    )


def upsert_by_key(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``stored_df`` by key. Null keys never match."""
    unchanged_df = stored_df.join(changes_df, list(keys), "left_anti")
    return unchanged_df.unionByName(changes_df).selectExpr(*stored_df.columns)


def merge_latest_versions(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_spec: PartitionSpec | None = None,
) -> DataFrame:
    """Merge changes into the stored rows, keeping all rows of each key's latest version.

    A stored row with a null version is older than any change, and a change with an equal version
    is a no-op. The merge is therefore idempotent, and batches can be applied in any order.

    Stored rows and changes are shuffled once, into balanced range partitions of bounded size. Only
    hot keys, which are salted across tasks, have their latest versions precomputed. If given,
    ``partition_spec`` must be derivable from the keys; the result then includes the partition
    column and is clustered by it, so writing needs no second shuffle. A single sample of the keys
    determines the number of ranges, their bounds and the hot keys.
    """
    keys, version = list(keys), f"struct({', '.join(version_cols)})"
    changes_df = changes_df.filter(all_not_null(keys)).selectExpr(
        *stored_df.columns, f"{_CHANGE} AS role"
    )
    combined_df = stored_df.selectExpr("*", f"{_STORED} AS role").union(changes_df)
    is_change = is_in("role", [_CHANGE, _NEWEST_CHANGE])
    has_stored_version = f"NOT {is_change} AND {all_not_null(version_cols)}"

    def sample_keys(df: DataFrame) -> DataFrame:
        return df.select(*keys, "salt").sample(1 / _ROWS_PER_SIGHTING, SEED)

    # Salt every key for sampling: any key may be hot and need range bounds between its salts.
    all_salted_df, _ = salt_hot_keys(combined_df, changes_df, keys, is_hot="true")
    observation = Observation()
    key_sample_df = materialize(
        sample_keys(all_salted_df).observe(
            observation, *aliased_exprs(sightings="count(*)")
        )
    )
    sample_count = observation.get["sightings"]
    num_tasks = task_count(combined_df.sparkSession, sample_count * _ROWS_PER_SIGHTING)
    is_hot = has_hot_key(key_sample_df, keys)
    latest_df = (
        combined_df.filter(f"{is_hot} AND ({is_change} OR {has_stored_version})")
        .groupBy(
            *keys,
            *aliased_exprs(role=f"IF({is_change}, {_NEWEST_CHANGE}, {_NEWEST_STORED})"),
        )
        .agg(*aliased_exprs(newest=f"max({version})"))
        .select(*keys, "role", "newest.*")
    )
    # Collect once for both the bounds and the merge. Hot keys are few, with at most two rows each.
    latest_df = combined_df.sparkSession.createDataFrame(
        latest_df.toArrow(), latest_df.schema
    )
    salted_df, latest_per_salt_df = salt_hot_keys(combined_df, latest_df, keys, is_hot)
    sample_df = key_sample_df.union(sample_keys(latest_per_salt_df))

    partition_exprs = (
        {partition_spec.name: partition_spec.formula} if partition_spec else {}
    )
    ranged_df = _assign_range_partitions(
        salted_df.unionByName(latest_per_salt_df, allowMissingColumns=True),
        sample_df.sample(TASK_ROWS / max(sample_count, TASK_ROWS), SEED + 1),
        order=[*partition_exprs.values(), *keys, "salt"],
        ranges=num_tasks,
    )
    # `lane` encodes (range, salt). It is taken modulo the task count, so each task gets one range.
    lane_expr = f"range_no + {num_tasks} * (salt % {_MAX_INT // num_tasks}) AS lane"
    window_keys = [*partition_exprs, *keys, "lane"]
    max_versions = aliased_exprs(
        offered=f"max(IF({is_change}, {version}, NULL)) {over(window_keys)}",
        held=f"max(IF({has_stored_version}, {version}, NULL)) {over(window_keys)}",
    )
    keep_stored = f"role = {_STORED} AND (offered IS NULL OR {version} >= offered)"
    keep_change = (
        f"role = {_CHANGE} AND {version} = offered AND (held IS NULL OR offered > held)"
    )
    return (
        ranged_df.selectExpr(*combined_df.columns, lane_expr)
        .repartitionById(num_tasks, "lane")
        .select("*", *aliased_exprs(**partition_exprs))
        # Sort explicitly: the window's implicit sort would also have to hold its arguments.
        .sortWithinPartitions(*window_keys)
        .select("*", *max_versions)
        .filter(f"({keep_stored}) OR ({keep_change})")
        .selectExpr(*stored_df.columns, *partition_exprs)
    )


def _assign_range_partitions(
    df: DataFrame, sample_df: DataFrame, order: Sequence[str], ranges: int
) -> DataFrame:
    """Add a zero-based ``range_no``, using equal-frequency bounds from a sample that fits one task.

    ``repartitionByRange`` doesn't accept explicit bounds and recomputes its input to sample it.
    """
    sort_key = f"struct({', '.join(order)}) AS position"
    tile_expr = f"ntile({ranges}) {over(order=', '.join(order))} AS tile"
    tiles_df = sample_df.selectExpr(sort_key, tile_expr).filter(f"tile < {ranges}")
    bounds_df = tiles_df.groupBy("tile").agg(*aliased_exprs(bound="max(position)"))
    bounds_json = bounds_df.selectExpr(
        "to_json(sort_array(collect_list(bound)))"
    ).first()[0]
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(bounds_df.schema["bound"].dataType)
    )

    # Binary search for the number of bounds below each row's sort key.
    df = df.selectExpr("*", sort_key, "0 AS range_no")
    for power in reversed(range((ranges - 1).bit_length())):
        candidate = F.col("range_no") + 2**power
        is_above = F.col("position") > F.get(bounds, candidate - 1)
        df = df.withColumn(
            "range_no", F.when(is_above, candidate).otherwise(F.col("range_no"))
        )
    return df.drop("position")
