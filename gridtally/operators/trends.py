"""Rolling means over observed days, and pivoting to wide format for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs, over


def rolling_mean(
    series: DataFrame, value_col: str, by: Sequence[str], span: int
) -> DataFrame:
    """Add ``rolling_mean`` over the current and previous ``span - 1`` values of ``day_no``.

    The mean is null unless every day in the window has a value. Expects one row per series and day.
    """
    window = over(by, "day_no", f"RANGE BETWEEN {span - 1} PRECEDING AND CURRENT ROW")
    mean = f"IF(count({value_col}) {window} = {span}, sum({value_col}) {window} / {span}, NULL)"
    return series.selectExpr("*", f"{mean} AS rolling_mean")


def with_day_numbers(series: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Add ``day_no``, the day's 1-based index among the distinct days of ``observed_df``."""
    days = observed_df.select("day").distinct()
    day_numbers = days.selectExpr("day", f"row_number() {over(order='day')} AS day_no")
    # Safe to broadcast: at most one row per date, regardless of the number of readings.
    return series.join(F.broadcast(day_numbers), "day")


def fill_observed_days(
    df: DataFrame, value_col: str, scope: str, series: str
) -> DataFrame:
    """Fill gaps so that each series has a row for every day observed in its scope.

    Intended for small daily aggregates. Added rows have a null value, and ``day_no`` indexes the
    days within each scope.
    """
    value_map = f"map_from_entries(collect_list(struct(day, {value_col})))"
    series_values = df.groupBy(scope, series).agg(*aliased_exprs(values=value_map))
    scope_days = df.groupBy(scope).agg(
        *aliased_exprs(days="sort_array(collect_set(day))")
    )
    return (
        series_values.join(scope_days, scope)
        .selectExpr(scope, series, "values", "posexplode(days) AS (day_no, day)")
        .selectExpr(scope, series, "day", "day_no", f"values[day] AS {value_col}")
    )


def pivot_by_day(df: DataFrame, series: str, value_col: str) -> DataFrame:
    """Pivot to one row per day and one column per series, with columns sorted by label.

    Column names are case-insensitive but labels are not, so colliding names get a suffix: ``TOU``
    and ``ToU`` become ``TOU`` and ``ToU_2``. ``spark.sql.pivotMaxValues`` limits the label count.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(row[0] for row in df.select(series).distinct().take(limit + 1))
    if len(labels) > limit:
        raise ValueError(
            f"{series} has more than {limit} values, too many for a column each"
        )
    columns, used_names = [], {"day", ""}
    for label in labels:
        name, suffix = label, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{label}_{suffix}"
        used_names.add(name.lower())
        columns.append(
            F.max(F.when(F.col(series) == label, F.col(value_col))).alias(name)
        )
    return df.groupBy("day").agg(*columns) if columns else df.select("day").distinct()
