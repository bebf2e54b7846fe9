"""Least squares, ridge and lasso on standardised features, solved from sample moments.

Spark aggregates the moments once, and the resulting small matrix can be reused for any penalty.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridtally.errors import NoTrainingDataError
from gridtally.functions.expressions import literal
from gridtally.models.moments import Moments, cell_moments
from gridtally.models.samples import Samples


@dataclass(frozen=True)
class LinearModel:
    """Fitted intercept and coefficients for standardised features, with the scaling parameters."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.features, self.coefficients)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using column arithmetic, which works on batch and streaming input."""
        feature_params = zip(
            self.features, self.means, self.deviations, self.coefficients
        )
        term_exprs = (
            f"({feature} - {literal(mean)}) * {literal(coefficient / stddev)}"
            for feature, mean, stddev, coefficient in feature_params
        )
        prediction_expr = " + ".join([literal(self.intercept), *term_exprs])
        return df.selectExpr("*", f"{prediction_expr} AS prediction")


class LinearRegressor(ABC):
    """Base linear regressor. The intercept is not penalised; constant features get coefficient 0."""

    def fit(self, samples: Samples) -> LinearModel:
        features = samples.features
        scales = [samples.scaler.deviations[feature] for feature in features]
        return self.solve(cell_moments(samples.train_cells, features), features, scales)

    def solve(
        self,
        moments: Moments | None,
        features: Sequence[str],
        scales: Sequence[float] = (),
    ) -> LinearModel:
        """Fit from moments, dividing features by ``scales`` (default: their standard deviations)."""
        if moments is None:
            raise NoTrainingDataError("There are no samples to fit a linear model to.")
        variances = np.diag(moments.covariance)[:-1]
        active_indices = np.flatnonzero(variances > 0)
        stddevs = (
            np.array(scales)
            if scales
            else np.sqrt(np.where(variances > 0, variances, 1.0))
        )
        active_scales = stddevs[active_indices]
        coefficients = np.zeros(len(features))
        coefficients[active_indices] = self._minimize(
            moments.covariance[np.ix_(active_indices, active_indices)]
            / np.outer(active_scales, active_scales),
            moments.covariance[active_indices, -1] / active_scales,
            moments.count,
        )
        *means, intercept = moments.mean.tolist()
        return LinearModel(
            list(features), means, stddevs.tolist(), coefficients.tolist(), intercept
        )

    @abstractmethod
    def _minimize(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_samples: float
    ) -> np.ndarray:
        """Solve for the coefficients from the scaled feature and feature-label covariances."""


@dataclass(frozen=True)
class Ridge(LinearRegressor):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 1.0

    def _minimize(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_samples: float
    ) -> np.ndarray:
        penalised_cov = cov_xx + np.eye(len(cov_xy)) * self.alpha / n_samples
        return np.linalg.lstsq(penalised_cov, cov_xy, rcond=1e-11)[0]


@dataclass(frozen=True)
class LeastSquares(Ridge):
    """Ordinary least squares. Returns the minimum-norm solution if the fit is not unique."""

    alpha: float = 0.0


@dataclass(frozen=True)
class Lasso(LinearRegressor):
    """Minimises half the mean squared error plus ``alpha`` times the coefficients' L1 norm.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010), which
    sets the coefficients of dropped features to exactly 0.
    """

    alpha: float = 1.0
    max_sweeps: int = 100_000

    def _minimize(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_samples: float
    ) -> np.ndarray:
        coefficients = np.zeros(len(cov_xy))
        for _ in range(self.max_sweeps):
            previous = coefficients.copy()
            for index, row in enumerate(cov_xx):
                residual_cov = (
                    cov_xy[index]
                    - row @ coefficients
                    + row[index] * coefficients[index]
                )
                coefficients[index] = (
                    residual_cov - np.clip(residual_cov, -self.alpha, self.alpha)
                ) / row[index]
            if np.allclose(coefficients, previous, rtol=1e-13, atol=1e-14):
                break
        return coefficients
