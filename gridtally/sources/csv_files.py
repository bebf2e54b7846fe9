"""CSV reader that resolves columns by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.schemas import TableSpec

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same layout, into the declared schema.

    Spark applies a supplied schema by position, so fields are read as strings, then selected by
    header name and cast. Values that can't be cast become null.

    Args:
        strict: Fail on the first date or timestamp that can't be parsed.
        multiline: Allow line breaks in quoted fields of any table. Spark can't split such
            files between tasks, so by default only tables with free text are read that way.
    """
    raw_df = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, multiLine=multiline or spec.free_text
    ).csv(path)
    headers = set(raw_df.columns)
    cast_exprs = []
    for column, dtype in spec.schema.items():
        header = spec.headers.get(column, column)
        source_column = next(
            (name for name in (header, column) if name in headers), None
        )
        if source_column is None:
            if column in spec.optional:
                continue
            raise ValueError(f"{path} has no column {header!r}")
        value_expr = field = f"`{source_column}`"
        if dtype in ("date", "timestamp_ntz"):
            value_expr = f"try_cast({field} AS timestamp_ntz)"
            if strict:
                error_expr = f"raise_error(concat('Unreadable {column} in {spec.name}: ', {field}))"
                value_expr = (
                    f"coalesce({value_expr}, IF({field} IS NULL, NULL, {error_expr}))"
                )
                # Apply the check as a filter so it runs even if the job never selects the column.
                raw_df = raw_df.filter(f"{field} IS NULL OR {value_expr} IS NOT NULL")
        cast_exprs.append(f"try_cast({value_expr} AS {dtype}) AS {column}")
    return raw_df.selectExpr(*cast_exprs)
