"""A document quality classifier trained by positive-unlabelled (PU) learning.

Trusted documents are the positives, and unlabelled text is a mixture of positives and negatives.
The class prior comes from best bin estimation with an initial classifier (Garg et al., 2021).
Given that prior, the risk on negatives is the risk on all text minus the risk on positives. The
non-negative estimator of Kiryo et al. (2017) keeps training from driving that difference below
zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.descent import gradient_descent, sigmoid, add_intercept
from gridtally.llm.frames import bounded_sample
from gridtally.llm.text_shape import MEASURES, text_shape_measures
from gridtally.llm.vectors import as_matrix
from gridtally.sources.scratch import materialize

_STEPS = 600
_WEIGHT_DECAY = 1e-4
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over text shape measures, with the estimated positive class prior."""

    weights: list[float]
    intercept: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or blank."""
        terms = F.zip_with(
            text_shape_measures(text), F.lit(self.weights), lambda x, weight: x * weight
        )
        margin = F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        return F.when(text.rlike(r"\S"), 0.5 + 0.5 * F.tanh(margin / 2)).otherwise(0.0)


def fit_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_sample: int = 50_000, seed: int = 42
) -> QualityModel:
    """Train a quality model on ``docs``, using those listed in ``trusted_ids`` as positives.

    The trusted documents should be representative of all high-quality ones. The model is fitted on
    seeded samples of at most ``max_sample`` trusted and ``max_sample`` unlabelled documents.
    Documents are not deduplicated. Trusted ids that are null, duplicated or missing from ``docs``
    have no effect, and other columns are ignored. With no trusted documents, every non-blank text
    scores 0.5.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    positive_ids = materialize(
        docs.select("doc_id").join(trusted_ids, "doc_id", "left_semi")
    )
    sampled_ids = F.broadcast(
        bounded_sample(positive_ids, sample_key, max_sample, positive_ids.count())
    )
    positives = _sample_measures(
        docs.join(sampled_ids, "doc_id", "left_semi"), max_sample, seed
    )
    unlabelled = _sample_measures(docs, max_sample, seed)
    if not len(positives) or not len(unlabelled):
        return QualityModel([0.0] * len(MEASURES), 0.0, 0.5)
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.01
    positives, unlabelled = (
        add_intercept((x - mean) / scale) for x in (positives, unlabelled)
    )
    prior = estimate_prior(positives, unlabelled)
    *weights, intercept = minimise_risk(positives, unlabelled, prior)
    coefficients = np.array(weights) / scale
    return QualityModel(
        coefficients.tolist(), float(intercept - coefficients @ mean), prior
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, unchanged. Identical texts get the same result."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data.

    Above a score that only positives reach, the fraction of unlabelled rows equals the prior times
    the fraction of positive rows. The threshold with the lowest upper confidence bound on that
    ratio is used. Scores come from a positive-vs-unlabelled classifier with two-fold cross-fitting.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    ranks = []
    for fold in (0, 1):
        weights = _fit_logistic_regression(positives[fold::2], unlabelled[fold::2])
        positive_scores = np.sort(positives[1 - fold :: 2] @ weights)
        scores = (positive_scores, unlabelled[1 - fold :: 2] @ weights)
        ranks.append(
            [
                np.searchsorted(positive_scores, x, side="right") / len(positive_scores)
                for x in scores
            ]
        )
    thresholds, unlabelled_ranks = (
        np.sort(np.concatenate(fold_ranks)) for fold_ranks in zip(*ranks)
    )
    positives_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_above = 1 - np.searchsorted(unlabelled_ranks, thresholds) / len(
        unlabelled_ranks
    )
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * len(x)))
        for x in (thresholds, unlabelled_ranks)
    )
    best_idx = np.argmin((unlabelled_above + error_bound) / positives_above)
    return float(
        np.clip(
            unlabelled_above[best_idx] / positives_above[best_idx],
            1 - _MAX_PRIOR,
            _MAX_PRIOR,
        )
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss.

    When the estimated risk on negatives is below zero, the gradient step increases it instead.
    """
    positive_mean = positives.mean(axis=0)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        positive_correction = (
            prior * sigmoid(positive_logits) @ positives / len(positives)
        )
        negative_grad = (
            sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
            - positive_correction
        )
        if negative_risk < 0:
            return -negative_grad
        positive_grad = positive_correction - prior * positive_mean
        return positive_grad + negative_grad + _WEIGHT_DECAY * weights

    return gradient_descent(gradient, np.zeros(unlabelled.shape[1]), _STEPS, 0.3)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-vs-unlabelled classifier, with a stronger L2 penalty for fewer positives."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-(positives @ weights)) @ positives / len(positives)
        unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return unlabelled_term - positive_term + weights / len(positives)

    return gradient_descent(gradient, np.zeros(unlabelled.shape[1]), _STEPS // 4, 0.3)


def _sample_measures(docs: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Sample text measures. Most texts are filtered out first, and only measures are shuffled."""
    keyed_df = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "text"
    )
    measures_df = keyed_df.select(
        "draw", text_shape_measures(F.col("text")).alias("measures")
    )
    sample_df = bounded_sample(measures_df, F.col("draw"), sample_size, docs.count())
    return as_matrix(sample_df.toArrow()["measures"], len(MEASURES))
