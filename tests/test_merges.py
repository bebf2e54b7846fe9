"""Tests for the versioned upsert: scan count, range partitioning and edge cases."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement, product

import pytest

from gridtally.operators import merges
from gridtally.operators.merges import merge_latest_versions
from gridtally.sources.outputs import MONTH_PARTITIONS
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "key int, sent int, file int, source string"
VERSION_COLUMNS = ["sent", "file"]


@pytest.mark.parametrize(("version", "passes"), [("NULL", 2), ("1", 3)])
def test_merge_sizes_tasks_and_detects_hot_keys_in_one_scan(spark, version, passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ids_df = spark.range(0, 20_000, numPartitions=4).mapInArrow(count_rows, "id bigint")
    stored_df = ids_df.selectExpr("id", f"int({version}) AS version")
    changes_df = spark.range(19_000, 21_000, numPartitions=1).selectExpr(
        "id", "2 AS version"
    )
    merged = merge_latest_versions(stored_df, changes_df, ["id"], ["version"]).toArrow()
    assert rows_read.value <= passes * 20_000
    assert_same_rows(merged, stored_df.where("id < 19000").union(changes_df))


@pytest.mark.parametrize("is_hot", ["false", "true", "key % 2 = 0"])
def test_merge_handles_null_and_duplicate_versions_for_any_hot_keys(
    spark, monkeypatch, is_hot
):
    def sort_key(version):
        return tuple(part or 0 for part in version)

    versions = [(None, None), (None, 2), (1, 1), (1, 2), (2, None), (2, 1)]
    version_sets = [
        x for size in range(3) for x in combinations_with_replacement(versions, size)
    ]
    stored = [(None, *version, "stored") for version in versions]
    changes = [(None, 3, 3, "change")]
    expected = list(stored)
    for key, (old, new) in enumerate(product(version_sets, version_sets)):
        stored += [(key, *x, "stored") for x in old]
        changes += [(key, *x, "change") for x in new]
        max_incoming = max(map(sort_key, new), default=())
        max_stored = max((sort_key(x) for x in old if None not in x), default=())
        expected += [(key, *x, "stored") for x in old if sort_key(x) >= max_incoming]
        expected += [
            (key, *x, "change") for x in new if sort_key(x) == max_incoming > max_stored
        ]

    monkeypatch.setattr(merges, "has_hot_key", lambda df, keys: is_hot)
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (stored, changes))
    merged_df = merge_latest_versions(*dfs, ["key"], VERSION_COLUMNS)
    assert_same_rows(merged_df, spark.createDataFrame(expected, SCHEMA))


@pytest.mark.parametrize(("stored", "changes"), [(0, 0), (2, 0), (0, 2)])
def test_merge_handles_empty_inputs(spark, stored, changes):
    row = (1, 1, 1, "")
    dfs = (
        spark.createDataFrame([row] * num_rows, SCHEMA)
        for num_rows in (stored, changes)
    )
    assert collect_sorted_rows(
        merge_latest_versions(*dfs, ["key"], VERSION_COLUMNS)
    ) == [row] * (stored + changes)


@pytest.mark.parametrize("sorted_sightings", [2_000, 1_000_000])
def test_range_partitions_are_balanced_under_skew_and_clustered_by_month(
    spark, monkeypatch, sorted_sightings
):
    monkeypatch.setattr(merges, "_ROWS_PER_SIGHTING", 10)
    monkeypatch.setattr(merges, "TASK_ROWS", sorted_sightings)
    monkeypatch.setattr(merges, "task_count", lambda spark, size: 13)
    # Skewed input: one household has 40% of the rows, half of them on a single day.
    stored_df = spark.range(0, 52_000, numPartitions=64).selectExpr(
        "string(IF(id % 5 < 2, 0, id % 997)) AS lclid",
        "DATE '2013-01-01' + int(IF(id % 5 = 0, 40, id % 89)) AS day",
        "int(NULL) AS version",
    )
    merged_df = merge_latest_versions(
        stored_df, stored_df.limit(0), ["lclid", "day"], ["version"], MONTH_PARTITIONS
    )
    assignments = merged_df.selectExpr(
        "month", "spark_partition_id() AS task"
    ).toPandas()
    assert len(assignments) == 52_000
    assert assignments.task.value_counts().max() < 1.4 * 52_000 / 13
    assert len(assignments.drop_duplicates()) < 13 + assignments.month.nunique()


def test_range_partitions_account_for_versions_replicated_per_salt(spark, monkeypatch):
    monkeypatch.setattr(merges, "_ROWS_PER_SIGHTING", 1)
    monkeypatch.setattr(merges, "task_count", lambda spark, size: 8)
    monkeypatch.setattr(merges, "has_hot_key", lambda df, keys: "id < 100")
    stored_df = spark.range(1_000).selectExpr("id", "int(NULL) AS version")
    changes_df = spark.range(100).selectExpr("id", "1 AS version")
    merged_df = merge_latest_versions(stored_df, changes_df, ["id"], ["version"])
    assignments = merged_df.selectExpr(
        "version", "spark_partition_id() AS task"
    ).toPandas()
    assert assignments.task[assignments.version == 1].nunique() >= 6


@pytest.mark.parametrize("ranges", [1, 7, 100])
def test_merge_handles_edge_case_keys_for_any_partition_count(
    spark, monkeypatch, ranges
):
    monkeypatch.setattr(merges, "_ROWS_PER_SIGHTING", 1)
    monkeypatch.setattr(merges, "task_count", lambda spark, size: ranges)
    # These malformed IDs are synthetic test data.
    ids = [None, "", " a", "a", 'it\'s "a"\\\n', "\uff21\U0001f600", "x" * 2000]
    keys = list(
        product(ids, [None, date(1900, 1, 1), date(2013, 1, 31), date(9999, 12, 31)])
    )
    updated_keys = [key for key in keys[::3] if None not in key]
    stored_df, changes_df, expected_df = (
        spark.createDataFrame(rows * 2, "lclid string, day date, version int")
        for rows in (
            [(*key, None) for key in keys],
            [(*key, version) for key in keys[::3] for version in (1, 2)],
            [(*key, 2 if key in updated_keys else None) for key in keys],
        )
    )
    merged_df = merge_latest_versions(
        stored_df, changes_df, ["lclid", "day"], ["version"], MONTH_PARTITIONS
    )
    assert_same_rows(merged_df.drop("month"), expected_df)
