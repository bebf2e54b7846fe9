"""Alphabetical label encoding for string columns, reversible through a lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridtally.functions.expressions import literal, over
from gridtally.operators.joins import join_lookup


def build_code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``label`` and a 0-based ``code`` assigned in code point order."""
    distinct_df = df.selectExpr(*columns).distinct()
    labels_df = (
        distinct_df.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .distinct()
    )
    return labels_df.selectExpr(
        "*", f"row_number() {over(['column_name'], 'label')} - 1 AS code"
    )


def encode(
    df: DataFrame, code_table: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add code columns. ``columns`` maps each label column to the name of its code column."""
    for label_col, code_col in columns.items():
        df = join_lookup(
            df, _get_column_codes(code_table, label_col, code_col), [label_col], "left"
        )
    return df


def decode(
    df: DataFrame, code_table: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Restore the label columns on a DataFrame that holds only the codes."""
    for label_col, code_col in columns.items():
        df = join_lookup(
            df, _get_column_codes(code_table, label_col, code_col), [code_col], "left"
        )
    return df


def _get_column_codes(
    code_table: DataFrame, label_col: str, code_col: str
) -> DataFrame:
    column_codes = code_table.filter(f"column_name = {literal(label_col)}")
    return column_codes.selectExpr(f"label AS {label_col}", f"code AS {code_col}")
