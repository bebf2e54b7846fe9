"""Shared test helpers for querying input tables with DuckDB and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.sources.tables import StoredTable


def _get_reference_query(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


# Reference SQL query by job name, for the jobs that define one.
REFERENCE_QUERIES = {name: sql for name in JOBS if (sql := _get_reference_query(name))}


class Broken:
    """A stub regressor whose ``fit`` always raises."""

    def fit(self, samples):
        raise ArithmeticError("no luck")


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``input_dir`` registered as a view."""
    # Disable spilling so that an oversized query fails instead of filling the disk.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    exact_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pc.round(pc.multiply(column, np.pi), 6)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + rounded_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"sizes of {name} differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rmse(actual: ArrayLike, predicted: ArrayLike) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def assert_early_stopping(
    history: pd.DataFrame, loss_col: str, limit: int, patience: int
) -> None:
    """Assert that epochs are consecutive and stop once ``patience`` or ``limit`` is reached.

    Only the first epoch with the lowest loss may be flagged as the best.
    """
    assert list(history.round_no) == list(range(1, len(history) + 1))
    best_epoch = int(np.argmin(history[loss_col])) + 1
    assert len(history) == min(limit, best_epoch + patience)
    assert list(history.round_no[history.is_best]) == [best_epoch]


@contextmanager
def stop_once(
    monkeypatch: pytest.MonkeyPatch, table: str, after: int = 0
) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then inject a failure and assert the block raises it."""
    original_write = StoredTable._write
    attempts = count()

    def write_or_fail(self: StoredTable, *args: object) -> None:
        if self.folder.path.endswith(f"/{table}") and next(attempts) >= after:
            raise RuntimeError("stopped by the test")
        original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_or_fail)
        yield
