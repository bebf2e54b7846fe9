"""Helpers for building SQL expression strings, which are passed to Spark in a single call."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def aliased_exprs(**exprs: str) -> list[Column]:
    """Build one column per keyword: ``aliased_exprs(days="count(*)")`` is ``count(*) AS days``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def literal(value: object) -> str:
    """Render a value as a SQL literal. Floats keep full precision and sequences become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def is_in(column: str, values: Iterable[object]) -> str:
    """Build a predicate that checks whether ``column`` is one of ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that checks whether all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def over(partition_by: Sequence[str] = (), order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause.

    Omit ``partition_by`` only for tables whose size is bounded by the date range.
    """
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def struct_of(**fields: str) -> str:
    """Build a SQL struct expression with one field per keyword."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that emits one row per mapping of column names to SQL expressions.

    Inside ``agg``, the expressions can be aggregates.
    """
    return F.expr(f"inline(array({', '.join(struct_of(**row) for row in rows)}))")


def create_literal_df(
    spark: SparkSession,
    schema: Mapping[str, str],
    rows: Iterable[Sequence[object]] = (),
) -> DataFrame:
    """Create a small DataFrame from literal rows. ``schema`` maps column names to SQL types."""
    tuples = [f"({', '.join(map(literal, row))})" for row in rows]
    placeholder = f"({', '.join(['NULL'] * len(schema))})"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {', '.join(tuples) or placeholder}"
        f" AS constants({', '.join(schema)}) WHERE {bool(tuples)}"
    )
