"""Gradient descent utilities for fitting small linear models on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def gradient_descent(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run full-batch gradient descent with momentum."""
    weights = initial_weights
    velocity = np.zeros_like(initial_weights)
    for _ in range(steps):
        velocity = 0.9 * velocity - learning_rate * grad_fn(weights)
        weights = weights + velocity
    return weights
