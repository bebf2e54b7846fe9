"""Model-agnostic evaluation metrics, each computed in a single aggregation over the predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from gridtally.domain import TIERS
from gridtally.functions.expressions import inline_rows, literal, aliased_exprs, over


def compute_regression_metrics(
    rows: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of ``samples``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group.

    ``r2`` is null for a single sample. For constant actual values it is 1 if the predictions are
    perfect, and 0 otherwise.
    """
    error = f"({actual} - {predicted})"
    mse = f"avg({error} * {error})"
    r2 = f"""CASE WHEN count(*) < 2 THEN NULL
                  WHEN min({actual}) = max({actual}) THEN double({mse} = 0)
                  ELSE 1 - try_divide({mse}, var_pop({actual})) END"""
    return rows.groupBy(*by).agg(
        *aliased_exprs(
            samples="count(*)",
            mse=mse,
            rmse=f"sqrt({mse})",
            mae=f"avg(abs({error}))",
            r2=r2,
        )
    )


def compute_test_metrics(
    rows: DataFrame, actual: str, predicted: str
) -> dict[str, float | None]:
    """Return :func:`compute_regression_metrics` for the test split as a dict."""
    return (
        compute_regression_metrics(rows.filter("split = 'test'"), actual, predicted)
        .first()
        .asDict()
    )


def with_residuals(forecasts: DataFrame) -> DataFrame:
    """Add ``residual`` and each split's value range to calendar-sized forecasts.

    ``range_low`` and ``range_high`` span all actual and predicted values in the split, giving the
    axis limits for an actual-versus-predicted plot.
    """
    return forecasts.selectExpr(
        "*",
        "actual_kwh - predicted_kwh AS residual",
        f"min(least(actual_kwh, predicted_kwh)) {over(['split'])} AS range_low",
        f"max(greatest(actual_kwh, predicted_kwh)) {over(['split'])} AS range_high",
    )


def _compute_confusion_counts(
    rows: DataFrame, actual: str, predicted: str, n_classes: int
) -> DataFrame:
    """Return one row in which ``n_a_p`` counts the rows of class ``a`` predicted as ``p``."""
    count_exprs = {
        f"n_{a}_{p}": f"count_if({actual} = {a} AND {predicted} = {p})"
        for a, p in product(range(n_classes), repeat=2)
    }
    return rows.agg(*aliased_exprs(**count_exprs))


def confusion_matrix(
    rows: DataFrame, actual: str, predicted: str, labels: Sequence[str] = TIERS
) -> DataFrame:
    """Count rows per ``actual_tier`` and ``predicted_tier``. Inputs are 0-based class indices."""
    cells = (
        {
            "actual_tier": literal(true_label),
            "predicted_tier": literal(pred_label),
            "count": f"n_{a}_{p}",
        }
        for (a, true_label), (p, pred_label) in product(enumerate(labels), repeat=2)
    )
    return _compute_confusion_counts(rows, actual, predicted, len(labels)).select(
        inline_rows(cells)
    )


def classification_report(
    rows: DataFrame, actual: str, predicted: str, labels: Sequence[str] = TIERS
) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus macro and weighted averages.

    Every row also includes the overall ``accuracy``. Division by zero yields 0.
    """
    classes = range(len(labels))
    class_counts = inline_rows(
        {
            "name": literal(label),
            "hits": f"n_{i}_{i}",
            "support": " + ".join(f"n_{i}_{j}" for j in classes),
            "claimed": " + ".join(f"n_{j}_{i}" for j in classes),
        }
        for i, label in enumerate(labels)
    )
    # Each report row is a weighted average over either a single label or all labels.
    report_rows = inline_rows(
        [
            {"label": "name", "weight": "1L"},
            {"label": "'macro avg'", "weight": "1L"},
            {"label": "'weighted avg'", "weight": "support"},
        ]
    )
    metrics = {
        "precision": _safe_divide_expr("hits", "claimed"),
        "recall": _safe_divide_expr("hits", "support"),
        "f1": _safe_divide_expr("2 * hits", "claimed + support"),
    }
    mean_exprs = {
        name: _safe_divide_expr(f"sum({expr} * weight)", "sum(weight)")
        for name, expr in metrics.items()
    }
    accuracy = _safe_divide_expr(f"sum(hits) {over()}", f"sum(support) {over()}")
    return (
        _compute_confusion_counts(rows, actual, predicted, len(labels))
        .select(class_counts)
        .select("*", *aliased_exprs(accuracy=accuracy))
        .select("*", report_rows)
        .groupBy("label")
        .agg(
            *aliased_exprs(
                **mean_exprs, support="sum(support)", accuracy="max(accuracy)"
            )
        )
    )


def _safe_divide_expr(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
