"""Persisted aggregates, updated incrementally by both micro-batches and batch loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridtally.functions.expressions import aliased_exprs
from gridtally.operators.activity import (
    ACTIVITY_SCHEMA,
    merge_activity,
    summarize_activity,
)
from gridtally.sources.outputs import Outputs
from gridtally.sources.scratch import materialize
from gridtally.sources.tables import KeyedTable, PartitionSpec


class ActivityStore:
    """Tracks the days on which each household has reported, partitioned by block of days.

    ``by`` lists string attributes of a household, such as its group, to store with its activity.
    """

    def __init__(self, outputs: Outputs, name: str, by: Sequence[str] = ()) -> None:
        self._by = by
        schema = {**dict.fromkeys(by, "string"), **ACTIVITY_SCHEMA}
        self.table = outputs.table(name, schema, PartitionSpec("days", "block"))

    def record(self, readings_df: DataFrame, load_id: str) -> DataFrame:
        """Append and return a load's activity, deduplicated against stored household days.

        The result's daily totals are therefore exactly the load's increments. Only blocks present
        in the load are read, and only entries for its households are shuffled. The table is
        periodically compacted to one entry per household and block.
        """
        if not self.table.has(load_id):
            if self.table.needs_compaction():
                self.table.replace(merge_activity(self.table.read(), self._by))
            activity_df = summarize_activity(readings_df, self._by)
            self.table.append(
                self._unseen(activity_df) if self.table.exists() else activity_df,
                load_id,
            )
        return self.table.read_load(load_id)

    def _unseen(self, activity_df: DataFrame) -> DataFrame:
        activity_df = materialize(activity_df)
        keys = ["lclid", "block"]
        stored_df = self.table.read_parts_of(activity_df).join(
            activity_df, keys, "left_semi"
        )
        seen_df = stored_df.groupBy(*keys).agg(*aliased_exprs(seen="bit_or(day_bits)"))
        unseen_df = activity_df.join(seen_df, keys, "left").selectExpr(
            "* EXCEPT (day_bits)", "day_bits & ~coalesce(seen, 0) AS day_bits"
        )
        return unseen_df.filter("day_bits <> 0").selectExpr(*activity_df.columns)


def add_to_totals(
    totals: KeyedTable,
    increments_df: DataFrame,
    load_id: str,
    merges: Mapping[str, str] | None = None,
) -> None:
    """Add a load's increments to a keyed table, upserting only the keys present in the load.

    Columns are summed unless ``merges`` maps them to another aggregate function, such as ``max``.
    """
    if totals.exists():
        value_cols = [
            column for column in increments_df.columns if column not in totals.keys
        ]
        aggs = {
            column: f"{(merges or {}).get(column, 'sum')}({column})"
            for column in value_cols
        }
        increments_df = (
            increments_df.selectExpr("*", "true AS touched")
            .unionByName(totals.read().selectExpr("*", "false AS touched"))
            .groupBy(*totals.keys)
            .agg(*aliased_exprs(**aggs, touched="bool_or(touched)"))
            .filter("touched")
            .drop("touched")
        )
    totals.upsert(increments_df, load_id)
