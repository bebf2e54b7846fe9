"""Means and covariances: the sufficient statistics for least-squares models."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.functions.expressions import aliased_exprs


@dataclass(frozen=True)
class Moments:
    """Sample count, means and population covariance, with features first and the target last."""

    count: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_gram(cls, gram: np.ndarray) -> Moments:
        """Build from a Gram matrix: the sum of ``z z'`` over samples z = (1, features, target)."""
        count = gram[0, 0]
        mean = gram[0, 1:] / count
        return cls(float(count), mean, gram[1:, 1:] / count - np.outer(mean, mean))

    @classmethod
    def from_upper_gram(cls, upper_triangle: np.ndarray) -> Moments:
        """Build from the sum of all partial :func:`upper_gram` results."""
        size = math.isqrt(2 * len(upper_triangle))
        gram = np.zeros((size, size))
        gram[_upper_triangle_mask(size)] = upper_triangle
        return cls.from_gram(gram + np.triu(gram, 1).T)

    def intercept(self, weights: np.ndarray) -> float:
        """Return the least-squares intercept for the given feature weights."""
        return float(self.mean[-1] - self.mean[:-1] @ weights)

    def mse(self, weights: np.ndarray, intercept: float) -> float:
        """Compute the exact mean squared error of a linear model over the samples."""
        residual_weights = np.append(-weights, 1.0)
        residual_variance = max(
            float(residual_weights @ self.covariance @ residual_weights), 0.0
        )
        return residual_variance + (self.intercept(weights) - intercept) ** 2


def cell_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    """Compute moments of a few features and ``target``, weighted by ``weight``; None if empty."""
    terms = ["1D", *features, "target"]
    gram_sql = ", ".join(
        f"sum(double(weight) * {a} * {b})" for a in terms for b in terms
    )
    non_constant_sql = ", ".join(f"min({x}) < max({x})" for x in terms[1:])
    totals = df.agg(
        *aliased_exprs(gram=f"array({gram_sql})", varies=f"array({non_constant_sql})")
    ).first()
    if not totals.gram[0]:
        return None
    moments = Moments.from_gram(np.reshape(totals.gram, (len(terms), -1)))
    # Zero out constant columns, whose computed variance is only floating-point error.
    covariance = moments.covariance * np.outer(totals.varies, totals.varies)
    return Moments(moments.count, moments.mean, covariance)


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def upper_gram(
    samples: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the flattened upper triangle of the weighted Gram matrix of (1, features, target)."""
    augmented = np.column_stack([np.ones(len(samples)), samples])
    gram = (augmented.T * sample_weight) @ augmented
    return gram[_upper_triangle_mask(len(gram))]


def _upper_triangle_mask(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool).T


def sum_by_key(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
) -> dict[str, np.ndarray]:
    """Apply ``map_batch`` to each Arrow batch and sum the resulting vectors by key.

    Intended for low-cardinality keys. Each task pre-aggregates its batches and Spark sums the partial
    results element-wise, so the collected size is independent of the row and task counts.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for key, vector in map_batch(batch):
                sums[key] += vector
        if sums:
            yield pa.record_batch({"key": list(sums), "sums": list(sums.values())})

    totals_df = (
        df.mapInArrow(sum_partition, "key string, sums array<double>")
        .selectExpr("key", "posexplode(sums) AS (entry, part)")
        .groupBy("key", "entry")
        .agg(*aliased_exprs(total="sum(part)"))
        .groupBy("key")
        .agg(
            *aliased_exprs(
                totals="sort_array(collect_list(struct(entry, total))).total"
            )
        )
    )
    return {row.key: np.array(row.totals) for row in totals_df.collect()}
