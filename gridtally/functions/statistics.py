"""Statistical SQL expressions that handle edge cases the built-in functions don't cover."""

from __future__ import annotations

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def iqr_fences(q1: str = "q1", q3: str = "q3") -> tuple[str, str]:
    """Return the lower and upper Tukey fences, 1.5 * IQR below ``q1`` and above ``q3``."""
    margin = f"1.5D * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


LOW_FENCE, HIGH_FENCE = iqr_fences()


def pearson(x: str, y: str) -> str:
    """Build an aggregate for Pearson's r over non-null pairs; null if either column is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode. Constant columns are detected
    by comparing min and max, because floating-point error can make a variance merged across
    partitions slightly non-zero.
    """
    both_vary = " AND ".join(
        f"min(nvl2({other}, {column}, NULL)) < max(nvl2({other}, {column}, NULL))"
        for column, other in ((x, y), (y, x))
    )
    corr = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return f"CASE WHEN {both_vary} THEN greatest(-1D, least(1D, {corr})) END"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Scale a value from [low, high] to [0, 1], returning 0 if the bounds are equal."""
    return f"CASE WHEN {high} = {low} THEN 0D ELSE ({value} - {low}) / ({high} - {low}) END"


def min_max_unscale(scaled: str, low: str, high: str) -> str:
    """Invert :func:`min_max_scale`."""
    return f"(({scaled}) * ({high} - {low}) + {low})"


def whisker_aggregates(value: str, weight: str = "1") -> dict[str, str]:
    """Build aggregates for box plot whiskers and outlier count. Requires q1 and q3 columns."""
    is_inlier = f"{value} BETWEEN {LOW_FENCE} AND {HIGH_FENCE}"
    return {
        "whisker_low": f"min(IF({is_inlier}, {value}, NULL))",
        "whisker_high": f"max(IF({is_inlier}, {value}, NULL))",
        "outliers": f"sum(IF({is_inlier}, 0, {weight}))",
    }
