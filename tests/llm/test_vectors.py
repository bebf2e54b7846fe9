"""Tests for tiling against a brute-force cross join of the stored and probe rows in each cell."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from gridtally.llm.vectors import group_into_tiles

# Cells 0 and 1 mix stored, probe and dual-role rows; cell 2 has no probe and cell 3 has only a probe.
ROWS = [(number, number % 2, number % 3 > 0, number % 3 < 2) for number in range(90)]
ROWS += [(90, 2, True, False), (91, 3, False, True)]


def collect_tile_members(spark, stored_rows: int, probe_rows: int) -> list[list]:
    df = spark.createDataFrame(
        ROWS, "id long, cell int, is_stored boolean, is_probe boolean"
    )
    members = F.collect_list(F.struct("id", "is_stored", "is_probe")).alias("members")
    return [
        tile.members
        for tile in group_into_tiles(df, stored_rows, probe_rows).agg(members).collect()
    ]


@pytest.mark.parametrize(
    ("stored_rows", "probe_rows"), [(99, 99), (7, 99), (99, 7), (7, 11)]
)
def test_each_probe_is_paired_once_with_each_stored_row_in_its_cell(
    spark, stored_rows, probe_rows
):
    pair_counts = Counter(
        (stored.id, probe.id)
        for members in collect_tile_members(spark, stored_rows, probe_rows)
        for stored, probe in product(members, members)
        if stored.is_stored and probe.is_probe
    )
    assert pair_counts == Counter(
        (stored, probe)
        for (stored, stored_cell, is_stored, _), (
            probe,
            probe_cell,
            _,
            is_probe,
        ) in product(ROWS, ROWS)
        if is_stored and is_probe and stored_cell == probe_cell
    )


def test_row_that_is_both_stored_and_probe_is_shuffled_once(spark):
    member_ids = [
        row.id for members in collect_tile_members(spark, 99, 99) for row in members
    ]
    assert sorted(member_ids) == list(range(90))
