"""FTRL-proximal logistic regression on binary features (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from gridtally.llm.descent import sigmoid


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    A feature's weight stays exactly 0 until its accumulated gradient exceeds ``l1`` in magnitude.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0

    def fit(
        self, examples: Iterable[tuple[np.ndarray, int, float]], width: int
    ) -> np.ndarray:
        """Fit and return weights in one pass over (unique feature indices, label, sample weight)."""
        z, grad_sq_sum = np.zeros(width), np.zeros(width)
        for indices, label, sample_weight in examples:
            active_z = z[indices]
            active_sq_sum = grad_sq_sum[indices]
            weights = self._weights(active_z, active_sq_sum)
            gradient = sample_weight * (sigmoid(weights.sum()) - label)
            sigma = (
                np.sqrt(active_sq_sum + gradient**2) - np.sqrt(active_sq_sum)
            ) / self.alpha
            z[indices] = active_z + gradient - sigma * weights
            grad_sq_sum[indices] = active_sq_sum + gradient**2
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )
