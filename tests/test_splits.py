"""Tests that the exact train/test split scans its random draws once and matches a global sort."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import DataFrame

from gridtally.operators import splits
from gridtally.operators.splits import (
    MAX_TASK_ROWS,
    TEST_SHARE,
    exact_split,
    ranked_split,
)
from gridtally.plans.preparation import reading_random_split
from tests.support import assert_same_rows


def make_edge_case_df(spark, num_rows: int) -> DataFrame:
    """Build rows with nulls and empty strings. A fifth are identical; the rest are duplicate pairs."""
    return spark.range(num_rows).selectExpr(
        "CASE id div 2 % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id div 2) END AS a",
        "IF(id div 2 % 5 = 0, NULL, id div 2 / 8) AS b",
    )


def split_by_sorting(df: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    counts_df = df.groupBy(*df.columns).count()
    numbered_df = counts_df.selectExpr(
        *df.columns, "explode(sequence(1L, count)) AS copy_no"
    )
    return ranked_split(numbered_df, numbered_df.columns, test_share).drop("copy_no")


def test_materialized_draws_are_scanned_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_materialize = splits.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        splits,
        "materialize",
        lambda df: original_materialize(df).mapInArrow(count_rows, df.schema),
    )
    assert (
        exact_split(make_edge_case_df(spark, 20_000)).toArrow().num_rows
        == rows_read.value
        == 20_000
    )


@pytest.mark.parametrize("max_task_rows", [1, 300, MAX_TASK_ROWS])
@pytest.mark.parametrize("size", [0, 1, 7, 5_001])
def test_exact_split_matches_global_sort_on_edge_cases(spark, size, max_task_rows):
    df = make_edge_case_df(spark, size)
    assert_same_rows(exact_split(df, max_task_rows=max_task_rows), split_by_sorting(df))


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 2), Fraction(1)])
def test_exact_split_matches_global_sort_for_any_share(spark, share):
    df = make_edge_case_df(spark, 20_001)
    assert_same_rows(exact_split(df, share), split_by_sorting(df, share))


def test_empty_readings_produce_empty_split(spark, empty_dir):
    assert reading_random_split(spark, empty_dir).collect() == []


def test_boundary_ties_are_broken_by_row_values(spark, monkeypatch):
    original_draw = splits.draw
    monkeypatch.setattr(
        splits, "draw", lambda *args: f"({original_draw(*args)} >> 58 << 58)"
    )
    df = make_edge_case_df(spark, 5_001)
    assert_same_rows(exact_split(df), split_by_sorting(df))


def test_boundary_candidate_count_is_bounded(spark):
    draws_df = spark.range(1_000_000).selectExpr(f"{splits.draw(['id'])} AS draw")
    boundary_stats = draws_df.agg(
        *splits._build_boundary_aggregates(TEST_SHARE, 1_000_000, max_rows=1_000)
    ).first()
    assert len(boundary_stats.near) < 1_200
