"""Z-score standardization using the training data's mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from gridtally.functions.expressions import literal, aliased_exprs, over


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and standard deviation. A constant column uses deviation 1 and scores 0.

    Used instead of MLlib's scaler, which uses the sample deviation and doesn't support weights.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str = "1"
    ) -> Standardizer:
        """Fit on ``df``, using ``weight`` as each row's frequency weight."""
        aggs = {}
        for x in columns:
            mean = f"try_divide(sum({weight} * double({x})), sum({weight}))"
            mean_square = f"try_divide(sum({weight} * pow({x}, 2)), sum({weight}))"
            aggs[x] = _scaling_stats_expr(
                mean, f"{mean_square} - pow({mean}, 2)", f"min({x})", f"max({x})"
            )
        return cls._from_row(df.agg(*aliased_exprs(**aggs)).first(), columns)

    @classmethod
    def fit_on_earliest_days(
        cls, df: DataFrame, columns: Sequence[str], share: float
    ) -> tuple[Standardizer, date | None]:
        """Fit on the earliest ``share`` of distinct days, and also return the last training day.

        One pass computes daily moments, which are then filtered to the training days and pooled.
        """
        moments = {
            x: f"struct(avg({x}) AS mean, var_pop({x}) AS var, min({x}) AS low, max({x}) AS high)"
            for x in columns
        }
        daily_df = df.groupBy("day").agg(*aliased_exprs(n="count(*)", **moments))
        is_train = f"row_number() {over(order='day')} <= floor(count(*) {over()} * {literal(share)})"
        means = (
            f"sum(n * {x}.mean) {over()} / sum(n) {over()} AS {x}_centre"
            for x in columns
        )
        train_df = (
            daily_df.selectExpr("*", f"{is_train} AS early")
            .filter("early")
            .selectExpr("*", *means)
        )
        aggs = {
            x: _scaling_stats_expr(
                f"max({x}_centre)",
                f"sum(n * ({x}.var + pow({x}.mean - {x}_centre, 2))) / sum(n)",
                f"min({x}.low)",
                f"max({x}.high)",
            )
            for x in columns
        }
        pooled_stats = train_df.agg(*aliased_exprs(last_day="max(day)", **aggs)).first()
        return cls._from_row(pooled_stats, columns), pooled_stats.last_day

    @classmethod
    def _from_row(cls, row: Row, columns: Sequence[str]) -> Standardizer:
        return cls(
            {x: row[x].mean for x in columns},
            {x: row[x].deviation or 1.0 for x in columns},
        )

    def score(self, column: str) -> str:
        """Build SQL for the column's z-score, which is null if the training data was empty."""
        return f"(({column} - {literal(self.means[column])}) / {literal(self.deviations[column])})"

    def vector(self, columns: Sequence[str]) -> str:
        """Build SQL for an array of the columns' z-scores."""
        return f"array({', '.join(map(self.score, columns))})"


def _scaling_stats_expr(mean: str, variance: str, low: str, high: str) -> str:
    """Build SQL for the mean and deviation, avoiding rounding error for constant columns."""
    return (
        f"struct(IF({low} < {high}, {mean}, {low}) AS mean,"
        f" IF({low} < {high}, sqrt(greatest({variance}, 0D)), 0D) AS deviation)"
    )
