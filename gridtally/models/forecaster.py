"""Linear autoregressive forecaster with one weight per value in the lookback window.

A single Spark pass aggregates the moments of the train and validation samples. These give the exact
MSE of any linear model, so epochs need no further pass over the data. Weights are initialised to an
exponentially weighted mean of past targets, and each epoch is one conjugate-gradient step. Early
stopping prevents overfitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gridtally.errors import NoTrainingDataError, NotTrainedError, InvalidModelError
from gridtally.functions.expressions import literal
from gridtally.models.moments import Moments, sum_by_key, upper_gram
from gridtally.models.stopping import EarlyStopping, best_epoch
from gridtally.operators.evaluation import compute_test_metrics
from gridtally.operators.series import LookbackConfig, PackedSeries
from gridtally.sources.outputs import Documents

MAX_EPOCHS = 50
STOPPING = EarlyStopping(MAX_EPOCHS, patience=10)

_INITIAL_DECAY = 0.6


@dataclass(frozen=True)
class Forecaster:
    """Linear model with built-in min-max scaling. Inputs and forecasts are in original units.

    Attributes:
        ranges: Minimum and maximum of each channel, used to scale it to [0, 1].
        weights: One weight per scaled input, oldest time step first; None until trained.
    """

    lookback: LookbackConfig
    channels: Sequence[str]
    ranges: Sequence[Sequence[float]]
    weights: Sequence[float] | None = None
    intercept: float = 0.0

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Forecaster:
        return cls(**{**document, "lookback": LookbackConfig(**document["lookback"])})

    @classmethod
    def load(cls, store: Documents) -> Forecaster:
        """Load the latest saved model, raising an error if it is incomplete or untrained."""
        try:
            model = cls.from_document(store.latest())
            model.unscaled()
        except (KeyError, TypeError, ValueError, IndexError) as error:
            raise InvalidModelError(
                f"The saved files hold no whole forecaster: {error!r}"
            ) from error
        return model

    def save(self, store: Documents) -> None:
        self._require_trained()
        store.add(asdict(self))

    def predict(
        self, samples_df: DataFrame, output_col: str = "predicted_kwh"
    ) -> DataFrame:
        """Add a forecast column computed from ``inputs`` with native Spark SQL expressions."""
        weights, intercept = self.unscaled()
        terms = [
            f"inputs[{index}] * {literal(weight)}"
            for index, weight in enumerate(weights)
        ]
        return samples_df.selectExpr(
            "*", f"{_balanced_sum([literal(intercept), *terms])} AS {output_col}"
        )

    def evaluate(self, samples_df: DataFrame) -> dict[str, float | None]:
        """Compute MSE, RMSE, MAE and R-squared on the test samples, in the target's units."""
        return compute_test_metrics(
            self.predict(samples_df, "forecast"), "target", "forecast"
        )

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the min-max offsets and scales of all inputs, followed by the target's."""
        channel_ranges = np.array(self.ranges, dtype=float)
        mins, maxs = np.vstack(
            [np.tile(channel_ranges, (self.lookback.length, 1)), channel_ranges[-1]]
        ).T
        return mins, np.where(maxs > mins, maxs - mins, 1.0)

    def unscaled(self) -> tuple[np.ndarray, float]:
        """Return the weights and intercept that map unscaled inputs to an unscaled forecast."""
        self._require_trained()
        mins, scales = self.scaling()
        weights = np.array(self.weights) * scales[-1] / scales[:-1]
        return weights, float(
            mins[-1] + scales[-1] * self.intercept - weights @ mins[:-1]
        )

    def _require_trained(self) -> None:
        if self.weights is None:
            raise NotTrainedError("The forecaster has not been trained.")


@dataclass(frozen=True)
class EpochResult:
    """Model, unscaled MSEs and conjugate-gradient search direction of a completed epoch."""

    model: Forecaster
    train_mse: float
    validation_mse: float
    direction: Sequence[float]

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> EpochResult:
        return cls(**{**document, "model": Forecaster.from_document(document["model"])})


def best_model(epochs: Sequence[EpochResult]) -> Forecaster:
    return epochs[best_epoch([epoch.validation_mse for epoch in epochs])].model


def train_forecaster(
    series: PackedSeries,
    lookback: LookbackConfig,
    stopping: EarlyStopping = STOPPING,
    finished: Sequence[EpochResult] = (),
    after_epoch: Callable[[Sequence[EpochResult]], None] | None = None,
) -> list[EpochResult]:
    """Train a single model on the samples of all series and return every epoch's result.

    Test samples are excluded. If the train or validation split is empty, the other is used for both.

    Args:
        finished: Completed epochs of an interrupted run to resume from.
        after_epoch: Callback invoked after each new epoch with all results so far.
    """
    epochs = list(finished)

    def should_stop() -> bool:
        return stopping.is_due([epoch.validation_mse for epoch in epochs])

    if should_stop():
        return epochs
    model = (
        epochs[-1].model
        if epochs
        else Forecaster(lookback, series.channels, series.ranges())
    )
    mins, scales = model.scaling()
    grams = _sum_over_samples(
        series, lookback, lambda samples: upper_gram((samples - mins) / scales)
    )
    train = Moments.from_upper_gram(grams.get("train", grams.get("validation")))
    validation = Moments.from_upper_gram(grams.get("validation", grams.get("train")))

    weights = np.array(model.weights) if epochs else _initial_weights(model)
    direction = np.array(epochs[-1].direction) if epochs else np.zeros_like(weights)
    while not should_stop():
        weights, direction = _conjugate_gradient_step(train, weights, direction)
        model = replace(
            model, weights=weights.tolist(), intercept=train.intercept(weights)
        )
        scaled_mses = np.array(
            [moments.mse(weights, model.intercept) for moments in (train, validation)]
        )
        train_mse, validation_mse = (scaled_mses * scales[-1] ** 2).tolist()
        epochs.append(EpochResult(model, train_mse, validation_mse, direction.tolist()))
        if after_epoch:
            after_epoch(epochs)
    return epochs


def train_quarterly_forecasters(
    series: PackedSeries, lookback: LookbackConfig
) -> dict[date, tuple[int, Forecaster]]:
    """For each quarter with a target, return the count of earlier samples and a model fit on them.

    A single pass aggregates moments by quarter, and each model is solved from the cumulative moments
    of the preceding quarters. The least-squares fit is regularised towards the default initial
    weights, with a prior strength of one sample per weight. Scaling and early stopping are omitted
    because they could leak future data.
    """
    n_channels = len(series.channels)
    target_offset = lookback.reach
    window_size = (target_offset + 1) * n_channels
    column_indices = [*range(lookback.length * n_channels), window_size - 1]

    def compute_partial_grams(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, np.ndarray]]:
        for days, values in zip(batch["days"], batch["values"]):
            months = days.values.to_numpy(False)[target_offset:].astype("datetime64[M]")
            quarters, start_indices = np.unique(
                months - months.astype(int) % 3, return_index=True
            )
            windows = sliding_window_view(values.values.to_numpy(), window_size)[
                ::n_channels, column_indices
            ]
            for quarter, samples in zip(quarters, np.split(windows, start_indices[1:])):
                yield f"{quarter}-01", upper_gram(samples)

    eligible_df = series.packed.filter(f"size(days) > {lookback.reach}").select(
        "days", "values"
    )
    quarterly_grams = sorted(sum_by_key(eligible_df, compute_partial_grams).items())
    base_model = Forecaster(lookback, series.channels, [(0, 1)] * n_channels)
    prior, models = _initial_weights(base_model), {}
    for (quarter, _), gram in zip(
        quarterly_grams[1:], accumulate(gram for _, gram in quarterly_grams)
    ):
        moments = Moments.from_upper_gram(gram)
        cov_xx = moments.covariance[:-1, :-1]
        cov_xy = moments.covariance[:-1, -1]
        penalty = (np.trace(cov_xx) / moments.count + 1e-9) * np.eye(len(prior))
        weights = prior + np.linalg.solve(cov_xx + penalty, cov_xy - cov_xx @ prior)
        model = replace(
            base_model, weights=weights.tolist(), intercept=moments.intercept(weights)
        )
        models[date.fromisoformat(quarter)] = int(moments.count), model
    return models


def linear_forecast_expr(n_inputs: int) -> str:
    """Build a SQL forecast expression from each row's ``inputs``, ``weights`` and ``intercept``."""
    return _balanced_sum(
        ["intercept", *(f"inputs[{i}] * weights[{i}]" for i in range(n_inputs))]
    )


def mean_absolute_errors(
    series: PackedSeries, models: Sequence[Forecaster]
) -> dict[str, tuple[int, list[float]]]:
    """Return the sample count and each model's MAE for the train and validation splits."""
    weights, intercepts = map(np.array, zip(*(model.unscaled() for model in models)))

    def sum_absolute_errors(samples: np.ndarray) -> np.ndarray:
        errors = samples[:, :-1] @ weights.T + intercepts - samples[:, -1:]
        return np.append(len(samples), np.abs(errors).sum(axis=0))

    return {
        split: (int(sums[0]), (sums[1:] / sums[0]).tolist())
        for split, sums in _sum_over_samples(
            series, models[0].lookback, sum_absolute_errors
        ).items()
    }


def _sum_over_samples(
    series: PackedSeries,
    lookback: LookbackConfig,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
) -> dict[str, np.ndarray]:
    """Sum ``aggregate_fn`` over sample matrices, separately for the train and validation splits.

    Each matrix row holds the inputs followed by the target. Sliding windows are built inside the
    Python workers, so each value is transferred only once.
    """
    n_channels = len(series.channels)
    window_size = (lookback.reach + 1) * n_channels
    column_indices = [*range(lookback.length * n_channels), window_size - 1]

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for split, segment in zip(batch["split"].to_pylist(), batch["values"]):
            windows = sliding_window_view(segment.values.to_numpy(), window_size)[
                ::n_channels
            ]
            yield split, aggregate_fn(windows[:, column_indices])

    sums = sum_by_key(
        series.stretches(lookback).filter("split <> 'test'"), compute_partial_sums
    )
    if not sums:
        raise NoTrainingDataError(f"No series is long enough to train with {lookback}.")
    return sums


def _initial_weights(model: Forecaster) -> np.ndarray:
    weights = np.zeros((model.lookback.length, len(model.channels)))
    weights[::-1, -1] = _INITIAL_DECAY ** np.arange(model.lookback.length)
    return weights.ravel() / weights.sum()


def _conjugate_gradient_step(
    moments: Moments, weights: np.ndarray, previous_direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the MSE along the next conjugate direction; take no step if curvature is near zero."""
    cov_xx = moments.covariance[:-1, :-1]
    residual = moments.covariance[:-1, -1] - cov_xx @ weights

    def compute_coefficient(search_direction: np.ndarray, vector: np.ndarray) -> float:
        curvature = search_direction @ cov_xx @ search_direction
        return search_direction @ vector / curvature if curvature > 1e-28 else 0.0

    direction = (
        residual
        - compute_coefficient(previous_direction, cov_xx @ residual)
        * previous_direction
    )
    return weights + compute_coefficient(direction, residual) * direction, direction


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree; Spark is slow to analyse long chains of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
