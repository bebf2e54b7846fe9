"""Deterministic random train/test splits.

Rows are assigned by a seeded hash of their content (the ``draw``), never by ``rand()`` or position.
The split is therefore independent of file layout and reproducible across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation

from gridtally.domain import SEED
from gridtally.functions.expressions import is_in, aliased_exprs, over
from gridtally.operators.tasks import repartition_by_size, task_count
from gridtally.sources.scratch import materialize

TEST_SHARE = Fraction(1, 5)

# Maximum number of rows that a single task numbers or sorts.
MAX_TASK_ROWS = 250_000

_LOWEST_DRAW = -(2**63)
_HISTOGRAM_BITS = 12

# Expected sample count for a row whose duplicates just exceed the per-task limit.
_SIGHTINGS = 100

_ROW_HASH = "hash(*) AS row_hash"

# Initial search margin around the expected split boundary, in standard deviations.
_DEVIATIONS = 5


class _DuplicateEstimate(NamedTuple):
    size: int
    hot_hashes: list[int]


def draw(columns: Sequence[str], seed: int = SEED) -> str:
    """Build SQL for a uniform 64-bit hash. Null flags are added as ``xxhash64`` skips nulls."""
    return (
        f"xxhash64({seed}, {', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def _get_draw_threshold(share: Fraction) -> int:
    """Return the threshold below which ``share`` of all draws are expected to fall."""
    return _LOWEST_DRAW + math.floor(share * (2**64 - 1))


def _split_expr(is_test: str) -> str:
    return f"IF({is_test}, 'test', 'train') AS split"


def hash_split(
    rows: DataFrame,
    identity: Sequence[str],
    share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` without a shuffle. ``share`` is approximate; duplicates get the same split."""
    return rows.selectExpr(
        "*", _split_expr(f"{draw(identity, seed)} < {_get_draw_threshold(share)}")
    )


def bernoulli_split(
    rows: DataFrame, share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` using an independent draw for every row, including duplicates.

    ``share`` is approximate, but heavily duplicated rows can't skew it, and a row's assignment
    doesn't depend on which other rows are present.
    """
    numbered_df = _number_duplicates(rows, MAX_TASK_ROWS)
    return hash_split(numbered_df, numbered_df.columns, share, seed).drop("copy_no")


def ranked_split(
    rows: DataFrame,
    identity: Sequence[str],
    share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` to a table that fits one task. Exactly ``share`` (rounded up) goes to test."""
    order = ", ".join([draw(identity, seed), *identity, *rows.columns])
    row_index = f"bigint(row_number() {over(order=order)}) - 1"
    is_test = (
        f"({row_index}) * {share.denominator} < count(*) {over()} * {share.numerator}"
    )
    return rows.selectExpr("*", _split_expr(is_test))


def exact_split(
    rows: DataFrame,
    share: Fraction = TEST_SHARE,
    seed: int = SEED,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``split`` to a table of any size. Exactly ``share`` (rounded up) goes to test.

    The rows with the lowest draws form the test set and are found without a global sort. The draws
    near the expected boundary, observed during materialization, almost always determine the cutoff.
    Otherwise, histograms of the draws locate a narrow band containing the last test row, and only
    that band is ranked. Duplicate rows get independent draws.
    """
    columns = rows.columns
    estimate = _estimate_duplicates(rows, max_task_rows)
    numbered_df = _number_duplicates(rows, max_task_rows, estimate)
    hashed_df = numbered_df.selectExpr(
        *columns, f"{draw([*columns, 'copy_no'], seed)} AS draw"
    )
    observation = Observation()
    draws_df = materialize(
        hashed_df.observe(
            observation,
            *_build_boundary_aggregates(share, estimate.size, max_task_rows),
        )
    )
    low, high, num_test = _find_boundary_band(
        draws_df, share, max_task_rows, observation.get
    )
    if not num_test:
        return draws_df.selectExpr(*columns, _split_expr(f"draw < {low}"))
    in_band = f"draw BETWEEN {low} AND {high}"
    rank = f"row_number() {over(order=', '.join(['draw', *columns]))}"
    outside_df = draws_df.filter(f"NOT {in_band}").selectExpr(
        *columns, _split_expr(f"draw < {low}")
    )
    band_df = draws_df.filter(in_band).selectExpr(
        *columns, _split_expr(f"{rank} <= {num_test}")
    )
    return outside_df.unionByName(band_df)


def _estimate_duplicates(rows: DataFrame, chunk_size: int) -> _DuplicateEstimate:
    """Estimate from a sample the row count and which rows occur over ``chunk_size`` times."""
    fraction = min(_SIGHTINGS / chunk_size, 1.0)
    hashed_df = rows.selectExpr("*", _ROW_HASH)
    counts_df = (
        hashed_df.sample(fraction, SEED)
        .groupBy("row_hash")
        .agg(*aliased_exprs(copies=f"count(*) / {fraction}D"))
    )
    size, hot_hashes = counts_df.selectExpr(
        "bigint(coalesce(sum(copies), 0))",
        f"collect_list(IF(copies > {chunk_size}, row_hash, NULL))",
    ).first()
    return _DuplicateEstimate(size, hot_hashes)


def _number_duplicates(
    rows: DataFrame, chunk_size: int, estimate: _DuplicateEstimate | None = None
) -> DataFrame:
    """Number duplicate rows with ``copy_no``, avoiding task skew from heavily duplicated rows.

    A sample estimates the row count and which rows occur over ``chunk_size`` times. Only those use
    map-side aggregation; the rest are numbered in partitions of bounded size. Both paths produce
    the same numbering, so the sample doesn't affect the result.
    """
    size, hot_hashes = estimate or _estimate_duplicates(rows, chunk_size)
    columns = rows.columns
    hashed_df = rows.selectExpr("*", _ROW_HASH)
    is_hot = is_in("row_hash", hot_hashes)
    copy_no = f"bigint(row_number() {over(hashed_df.columns, 'true')}) AS copy_no"
    non_hot_df = repartition_by_size(
        hashed_df.filter(f"NOT {is_hot}"), size, "row_hash"
    ).selectExpr(*columns, copy_no)
    hot_df = (
        hashed_df.filter(is_hot)
        .groupBy(*columns)
        .agg(*aliased_exprs(copies="count(*)"))
        .selectExpr("*", f"explode(sequence(1L, copies, {chunk_size})) AS start")
        .repartition(task_count(rows.sparkSession, size), *columns, "start")
        .selectExpr(
            *columns,
            f"explode(sequence(start, least(start + {chunk_size - 1}, copies))) AS copy_no",
        )
    )
    return non_hot_df.unionByName(hot_df)


def _build_boundary_aggregates(
    share: Fraction, size: int, max_rows: int
) -> list[Column]:
    """Build aggregates for draws ``near`` the expected boundary and the ``below``/``total`` counts.

    Draws are uniform, so the boundary's standard deviation grows only with the square root of
    ``size``. At most about ``max_rows`` draws are collected, regardless of table size.
    """
    margin = min(_DEVIATIONS * math.sqrt(size * share * (1 - share)) + 1, max_rows / 2)
    bounds = (share + sign * Fraction(margin) / max(size, 1) for sign in (-1, 1))
    low, high = (_get_draw_threshold(min(max(bound, 0), 1)) for bound in bounds)
    return aliased_exprs(
        total="count(*)",
        below=f"count_if(draw < {low})",
        near=f"collect_list(IF(draw BETWEEN {low} AND {high}, draw, NULL))",
    )


def _find_boundary_band(
    draws_df: DataFrame, share: Fraction, max_rows: int, metrics: Mapping[str, Any]
) -> tuple[int, int, int]:
    """Return the boundary band's lowest and highest draw, and the number of test rows in it.

    If ``metrics`` from :func:`_build_boundary_aggregates` include the first train row's draw, the
    band is that draw. Otherwise, each histogram pass reads only the draws and collects at most
    4,096 counts.
    """
    num_test = math.ceil(share * metrics["total"])
    near_draws = sorted(metrics["near"])
    if 0 <= (index := num_test - metrics["below"]) < len(near_draws):
        return (
            near_draws[index],
            near_draws[index],
            index - near_draws.index(near_draws[index]),
        )
    low, bits = _LOWEST_DRAW, 64
    while bits:
        band_df = draws_df.filter(f"draw BETWEEN {low} AND {low + 2**bits - 1}")
        bits = max(bits - _HISTOGRAM_BITS, 0)
        histogram = (
            band_df.groupBy(*aliased_exprs(part=f"shiftright(draw, {bits})"))
            .count()
            .collect()
        )
        bucket_size = 0
        for bucket, bucket_size in sorted(histogram):
            low = bucket << bits
            if bucket_size >= num_test:
                break
            num_test -= bucket_size
        if bucket_size <= max_rows:
            break
    return low, low + 2**bits - 1, num_test
