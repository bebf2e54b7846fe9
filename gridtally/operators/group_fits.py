"""Per-group least-squares regression, solved in closed form from each group's covariances."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from gridtally.functions.expressions import aliased_exprs

# Features are treated as collinear when their correlation matrix's determinant is below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares_per_group(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Return ``samples``, ``intercept``, each ``<feature>_coef`` and ``rmse`` for every group.

    A feature that is constant within a group gets coefficient 0. If the remaining features are
    collinear, the group's intercept, coefficients and RMSE are null. The fit takes one aggregation
    plus Cramer's rule as column expressions, which suits millions of groups with few features.
    """
    variables = [*features, label]

    def cov_col(a: str, b: str) -> str:
        i, j = sorted((variables.index(a), variables.index(b)))
        return f"cov_{i}_{j}"

    moments = {f"{x}_mean": f"avg({x})" for x in variables}
    for a, b in combinations_with_replacement(variables, 2):
        # Use an identity matrix row for a constant feature so that its coefficient solves to 0.
        is_constant = f"min({a}) = max({a}) OR min({b}) = max({b})"
        moments[cov_col(a, b)] = (
            f"IF({is_constant}, {int(a == b != label)}, covar_pop({a}, {b}))"
        )

    def det_expr(solve_for: str | None = None) -> str:
        columns = [label if feature == solve_for else feature for feature in features]
        return _determinant_expr(
            [[cov_col(row, column) for column in columns] for row in features]
        )

    scale = " * ".join(cov_col(x, x) for x in features)
    det_or_null = (
        f"IF({det_expr()} > {_COLLINEARITY_TOLERANCE} * {scale}, {det_expr()}, NULL)"
    )
    mean_effect = " + ".join(f"{x}_coef * {x}_mean" for x in features)
    explained_variance = " + ".join(f"{x}_coef * {cov_col(x, label)}" for x in features)
    return (
        df.groupBy(*by)
        .agg(*aliased_exprs(samples="count(*)", **moments))
        .selectExpr("*", f"{det_or_null} AS determinant")
        .selectExpr(
            "*", *(f"{det_expr(x)} / determinant AS {x}_coef" for x in features)
        )
        .selectExpr(
            "*", f"{cov_col(label, label)} - ({explained_variance}) AS unexplained"
        )
        .selectExpr(
            *by,
            "samples",
            f"{label}_mean - ({mean_effect}) AS intercept",
            *(f"{x}_coef" for x in features),
            "sqrt(IF(unexplained < 0, 0, unexplained)) AS rmse",
        )
    )


def _determinant_expr(matrix: list[list[str]]) -> str:
    """Build SQL for a small matrix's determinant by cofactor expansion along the first row."""
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    terms = (
        f"{'-' if index % 2 else '+'} {entry} * "
        + _determinant_expr([row[:index] + row[index + 1 :] for row in other_rows])
        for index, entry in enumerate(first_row)
    )
    return f"({' '.join(terms)})"
