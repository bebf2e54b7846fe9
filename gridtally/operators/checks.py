"""Data quality checks, assertions and column profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridtally.errors import CheckFailedError
from gridtally.functions.expressions import (
    inline_rows,
    literal,
    create_literal_df,
    aliased_exprs,
    over,
)
from gridtally.operators.describe import fill_missing_cells


def run_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check: ``check_name``, ``observed``, ``expected`` and ``passed``.

    Each keyword argument is an (observed, expected) pair of SQL aggregates over ``df``.
    """
    check_exprs = (
        {
            "check_name": literal(name),
            "observed": f"coalesce({observed}, 0L)",
            "expected": f"coalesce({expected}, 0L)",
        }
        for name, (observed, expected) in checks.items()
    )
    return df.agg(inline_rows(check_exprs)).selectExpr(
        "*", "observed = expected AS passed"
    )


def assert_checks_passed(results_df: DataFrame) -> None:
    """Raise :class:`CheckFailedError` listing any failed checks from :func:`run_checks`."""
    failures = sorted(
        f"{check.check_name} (observed {check.observed}, expected {check.expected})"
        for check in results_df.filter("NOT passed").collect()
    )
    if failures:
        raise CheckFailedError(f"Failed checks: {', '.join(failures)}")


def assert_rows_satisfy(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Add a lazy assertion that every row satisfies ``condition``. Requires no extra pass."""
    return df.filter(f"assert_true({condition}, {literal(message)}) IS NULL")


def assert_unique_days(daily_df: DataFrame, table_name: str) -> DataFrame:
    """Lazily assert that ``day`` is unique, using :func:`assert_rows_satisfy`."""
    counted_df = daily_df.selectExpr("*", f"count(*) {over(['day'])} AS rows_of_day")
    return assert_rows_satisfy(
        counted_df, "rows_of_day = 1", f"A day is repeated in {table_name}"
    ).drop("rows_of_day")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``null_count`` and ``null_share`` for each ``column_name``."""
    null_stats = (
        {
            "column_name": literal(column),
            "null_count": f"count_if({column} IS NULL)",
            "null_share": f"avg(int({column} IS NULL))",
        }
        for column in df.columns
    )
    return df.agg(inline_rows(null_stats))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``null_share`` and ``distinct_values`` per column.

    A single scan unpivots each value into a narrow row with one column per data type. That shuffles
    far less than a ``count(DISTINCT ...)`` per column, whose rows are as wide as the table.
    """
    value_cols = {dtype: f"slot_{index}" for index, (_, dtype) in enumerate(df.dtypes)}

    def unpivot_column(index: int, name: str, column_dtype: str) -> Mapping[str, str]:
        return {"column_no": str(index)} | {
            value_col: name if dtype == column_dtype else f"CAST(NULL AS {dtype})"
            for dtype, value_col in value_cols.items()
        }

    long_df = df.select(
        inline_rows(unpivot_column(i, *column) for i, column in enumerate(df.dtypes))
    )
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    count_exprs = {
        "row_count": "sum(count)",
        "null_count": f"sum(IF({is_null}, count, 0))",
        "distinct_values": f"count_if(NOT ({is_null}))",
    }
    value_counts = long_df.groupBy("column_no", *value_cols.values()).count()
    columns_df = create_literal_df(
        df.sparkSession,
        {"column_no": "int", "column_name": "string"},
        enumerate(df.columns),
    )
    profile = fill_missing_cells(
        value_counts.groupBy("column_no").agg(*aliased_exprs(**count_exprs)),
        columns_df,
        count_exprs,
    )
    null_share = "try_divide(null_count, row_count) AS null_share"
    return profile.selectExpr(
        "column_name", "row_count", "null_count", null_share, "distinct_values"
    )


def summarize_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of duplicate statistics for ``keys`` (SQL expressions), ignoring null keys."""
    keys_df = df.selectExpr(
        *(f"{key} AS key_{index}" for index, key in enumerate(keys))
    ).dropna()
    return (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .agg(
            *aliased_exprs(
                keyed_rows="coalesce(sum(count), 0)",
                distinct_keys="count(*)",
                repeated_keys="count_if(count > 1)",
                extra_rows="coalesce(sum(count - 1), 0)",
                most_rows="coalesce(max(count), 0)",
            )
        )
    )
