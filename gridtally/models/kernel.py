"""RBF kernel regression using random Fourier features (Rahimi and Recht, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.domain import SEED
from gridtally.functions.expressions import aliased_exprs
from gridtally.models.moments import Moments, as_matrix, sum_by_key, upper_gram
from gridtally.models.samples import Samples
from gridtally.operators.tasks import bounded_scans


def fourier_features(inputs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Compute features whose inner products approximate the kernel sampled by ``frequencies``."""
    angles = inputs @ frequencies
    return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(frequencies.shape[1])


@dataclass(frozen=True)
class KernelModel:
    """Linear model on the Fourier features of the standardised ``vector``."""

    vector: str
    frequencies: np.ndarray
    weights: np.ndarray
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        frequencies = self.frequencies
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                fourier_features(as_matrix(vectors), frequencies) @ weights + intercept
            )

        return df.withColumn("prediction", predict(F.expr(self.vector)))


@dataclass(frozen=True)
class KernelRidge:
    """Ridge regression with the kernel ``exp(-gamma * squared distance)``, without a kernel matrix.

    Fits the median label of each distinct feature vector rather than the mean. Like support vector
    regression, it therefore targets a low absolute error and is robust to outliers.

    Attributes:
        gamma: Kernel coefficient. Defaults to ``1 / n_features``.
        frequencies: Number of random frequencies. Higher values improve the kernel approximation.
    """

    gamma: float | None = None
    alpha: float = 1.0
    frequencies: int = 128
    seed: int = SEED

    def fit(self, samples: Samples) -> KernelModel:
        n_features = len(samples.features)
        stddev = np.sqrt(2 * (self.gamma or 1 / n_features))
        frequencies = np.random.default_rng(self.seed).normal(
            0, stddev, (n_features, self.frequencies)
        )
        vector_expr = samples.scaler.vector(samples.features)
        median_expr = f"percentile_approx(double({samples.label}), 0.5, 1000)"
        medians_df = (
            samples.train_rows.groupBy(*samples.features)
            .agg(*aliased_exprs(weight="count(*)", target=median_expr))
            .selectExpr(f"{vector_expr} AS inputs", "target", "weight")
        )

        def compute_partial_grams(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[str, np.ndarray]]:
            features = fourier_features(as_matrix(batch["inputs"]), frequencies)
            sample_matrix = np.column_stack([features, batch["target"].to_numpy()])
            yield "train", upper_gram(sample_matrix, batch["weight"].to_numpy())

        # Limit scan size: approximating medians for many groups makes each task sort all its rows.
        with bounded_scans(medians_df.sparkSession, samples.n_train + samples.n_test):
            moments = Moments.from_upper_gram(
                sum_by_key(medians_df, compute_partial_grams)["train"]
            )
        penalty = np.eye(2 * self.frequencies) * self.alpha / moments.count
        covariance = moments.covariance
        weights = np.linalg.solve(covariance[:-1, :-1] + penalty, covariance[:-1, -1])
        return KernelModel(
            vector_expr, frequencies, weights, moments.intercept(weights)
        )
