"""Small ReLU networks, trained in parallel by parameter averaging (McMahan et al., 2017).

MLlib's multilayer perceptron only supports classification and lacks ReLU, dropout and sample weights.
Here each epoch is one Spark job over cached shards: every task evaluates the current network on its
partition and trains a local copy with mini-batch Adam. The copies are averaged for the next epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.domain import SEED
from gridtally.errors import NoTrainingDataError
from gridtally.functions.expressions import aliased_exprs
from gridtally.functions.labels import argmax
from gridtally.models.moments import as_matrix
from gridtally.models.samples import Samples
from gridtally.models.stopping import EarlyStopping, best_epoch
from gridtally.operators.scaling import Standardizer
from gridtally.operators.splits import draw


@dataclass(frozen=True)
class Network:
    """MLP with layer ``sizes`` from input to output: a regressor if one output, else a softmax classifier."""

    sizes: Sequence[int]

    @property
    def classifies(self) -> bool:
        return self.sizes[-1] > 1

    def initial_parameters(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        layers = (
            np.append(
                rng.normal(0, np.sqrt(2 / (fan_in + fan_out)), fan_in * fan_out),
                np.zeros(fan_out),
            )
            for fan_in, fan_out in pairwise(self.sizes)
        )
        return np.concatenate(list(layers))

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split flat parameters into per-layer views: one weight row per input, then a bias row."""
        end_offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes)]
        )
        flat_layers = np.split(parameters, end_offsets[:-1])
        return [
            layer.reshape(-1, fan_out)
            for layer, fan_out in zip(flat_layers, self.sizes[1:])
        ]

    def activations(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Run a forward pass with optional dropout; return inputs, hidden activations and outputs."""
        *hidden_layers, output_layer = self.layers(parameters)
        activations = [inputs]
        for index, layer in enumerate(hidden_layers):
            relu_output = np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0)
            activations.append(relu_output * masks[index] if masks else relu_output)
        outputs = activations[-1] @ output_layer[:-1] + output_layer[-1]
        if self.classifies:
            outputs = np.exp(outputs - outputs.max(axis=1, keepdims=True))
            outputs /= outputs.sum(axis=1, keepdims=True)
        return [*activations, outputs]

    def scores(
        self, parameters: np.ndarray, inputs: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return (1, loss, is_correct_class) per row; the loss is cross-entropy or squared error."""
        outputs = self.activations(parameters, inputs)[-1]
        if self.classifies:
            loss = -np.log(
                np.maximum(outputs[np.arange(len(target)), target.astype(int)], 1e-300)
            )
        else:
            loss = (outputs[:, 0] - target) ** 2
        return np.column_stack(
            [np.ones(len(target)), loss, outputs.argmax(axis=1) == target]
        )

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        target: np.ndarray,
        sample_weight: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        """Compute the gradient of the weighted mean loss by backpropagation."""
        *activations, outputs = self.activations(parameters, inputs, masks)
        if self.classifies:
            error = outputs - np.eye(self.sizes[-1])[target.astype(int)]
        else:
            error = 2 * (outputs - target[:, None])
        error *= (sample_weight / sample_weight.sum())[:, None]
        gradient = np.empty_like(parameters)
        layers = self.layers(parameters)
        layer_grads = self.layers(gradient)
        for index in reversed(range(len(layers))):
            layer_grads[index][:-1], layer_grads[index][-1] = activations[
                index
            ].T @ error, error.sum(axis=0)
            if index:
                error = error @ layers[index][:-1].T * (activations[index] > 0)
                error = error * masks[index - 1] if masks else error
        return gradient


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        passes: Number of local passes over each shard between parameter averaging steps.
        shards: Number of model replicas trained in parallel. It is fixed so that a seed gives the
            same training procedure regardless of data volume or cluster.
    """

    stopping: EarlyStopping
    learning_rate: float
    batch_size: int = 64
    passes: int = 1
    dropout: float = 0.0
    shards: int = 4
    seed: int = SEED

    def mini_batches(
        self, row_indices: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield row indices in batches of nearly equal size, reshuffling for each pass."""
        n_batches = math.ceil(len(row_indices) / self.batch_size)
        for _ in range(self.passes):
            shuffled = rng.permutation(row_indices)
            yield from (shuffled[offset::n_batches] for offset in range(n_batches))

    def dropout_masks(
        self, n_rows: int, hidden_sizes: Sequence[int], rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Generate an inverted dropout mask for each hidden layer, if dropout is enabled."""
        keep_prob = 1 - self.dropout
        return [
            (rng.random((n_rows, units)) < keep_prob) / keep_prob
            for units in hidden_sizes
            if self.dropout
        ]


class _Adam:
    """Adam optimiser. Packs parameters, both moments and step count into one vector for averaging."""

    def __init__(self, state: np.ndarray) -> None:
        self.state = state.copy()
        self.parameters, self._drift, self._spread = self.state[:-1].reshape(3, -1)

    @staticmethod
    def initial_state(parameters: np.ndarray) -> np.ndarray:
        return np.append(parameters, np.zeros(2 * len(parameters) + 1))

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._drift += 0.1 * (gradient - self._drift)
        self._spread += 0.001 * (gradient**2 - self._spread)
        self.state[-1] += 1
        bias_correction = np.sqrt(1 - 0.999 ** self.state[-1]) / (
            1 - 0.9 ** self.state[-1]
        )
        self.parameters -= (
            learning_rate
            * bias_correction
            * self._drift
            / (np.sqrt(self._spread) + 1e-8)
        )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    network: Network,
    training: TrainingConfig,
    state: np.ndarray,
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    """Evaluate the parameters in ``state`` and train a local copy on one partition."""
    shard_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([training.seed, epoch, shard_id])
    adam = _Adam(state)
    eval_parameters = adam.parameters.copy()
    totals = np.zeros((2, 3))
    for batch in batches:
        inputs = as_matrix(batch["inputs"])
        target = batch["target"].to_numpy()
        weight = batch["weight"].to_numpy()
        is_validation = batch["validates"].to_numpy(zero_copy_only=False)
        totals += [weight * ~is_validation, weight * is_validation] @ network.scores(
            eval_parameters, inputs, target
        )
        for row_indices in training.mini_batches(np.flatnonzero(~is_validation), rng):
            masks = training.dropout_masks(len(row_indices), network.sizes[1:-1], rng)
            mini_batch = inputs[row_indices], target[row_indices], weight[row_indices]
            adam.step(
                network.gradient(adam.parameters, *mini_batch, masks),
                training.learning_rate,
            )
    result = {
        "shard": shard_id,
        "totals": totals.ravel(),
        "state": adam.state.tobytes(),
    }
    yield pa.RecordBatch.from_pylist([result])


def train_network(
    df: DataFrame, network: Network, training: TrainingConfig
) -> tuple[np.ndarray, list[dict[str, float]]]:
    """Train the network and return the best epoch's parameters and the loss and accuracy history.

    ``df`` must have ``inputs``, ``target``, ``weight``, a ``validates`` flag and a deterministic random
    ``draw`` used as the partition key. Without validation rows, early stopping uses the train loss.
    """
    sharded_df = (
        df.repartition(training.shards, "draw")
        .sortWithinPartitions("draw", "validates", "target")
        .selectExpr(
            "inputs",
            "double(target) AS target",
            "double(weight) AS weight",
            "validates",
        )
        .persist()
    )
    best_parameters = network.initial_parameters(training.seed)
    state = _Adam.initial_state(best_parameters)
    history, losses = [], []
    try:
        _, state = _run_epoch(sharded_df, network, training, state, epoch=0)
        while not training.stopping.is_due(losses):
            parameters = _Adam(state).parameters
            metrics, state = _run_epoch(
                sharded_df, network, training, state, epoch=len(losses) + 1
            )
            history.append(metrics)
            losses.append(metrics["validation_loss"])
            if best_epoch(losses) == len(losses) - 1:
                best_parameters = parameters
    finally:
        sharded_df.unpersist()
    return best_parameters, history


def _run_epoch(
    sharded_df: DataFrame,
    network: Network,
    training: TrainingConfig,
    state: np.ndarray,
    epoch: int,
) -> tuple[dict[str, float], np.ndarray]:
    """Run one epoch and return the metrics of the incoming ``state`` along with the updated state."""
    train_fn = partial(
        _train_shard, network=network, training=training, state=state, epoch=epoch
    )
    results = sharded_df.mapInArrow(
        train_fn, "shard long, totals array<double>, state binary"
    ).collect()
    results.sort(key=lambda result: result.shard)
    totals = np.array([result.totals for result in results])
    states = [np.frombuffer(result.state) for result in results]
    train, validation = (
        totals.sum(axis=0).reshape(2, 3) if results else np.zeros((2, 3))
    )
    if not train[0]:
        raise NoTrainingDataError("There are no train samples for the network.")
    metrics = {"n_train": int(train[0]), "n_validation": int(validation[0])}
    totals_by_split = {
        "train": train,
        "validation": validation if validation[0] else train,
    }
    for split, (weight, loss, n_correct) in totals_by_split.items():
        metrics[f"{split}_loss"] = float(loss / weight)
        metrics[f"{split}_accuracy"] = float(n_correct / weight)
    return metrics, np.average(states, axis=0, weights=totals[:, 0])


@dataclass(frozen=True)
class NetworkModel:
    """A trained network with the scaler for its features and, for regression, its ``target``."""

    features: Sequence[str]
    scaler: Standardizer
    sizes: Sequence[int]
    parameters: Sequence[float]

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> NetworkModel:
        return cls(**{**document, "scaler": Standardizer(**document["scaler"])})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (a value or the most likely class) and, for classifiers, ``probabilities``."""
        network = Network(self.sizes)
        parameters = np.array(self.parameters)

        @F.arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            outputs = network.activations(parameters, as_matrix(vectors))[-1]
            offsets = np.arange(0, outputs.size + 1, outputs.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, outputs.ravel())

        outputs = predict(F.expr(self.scaler.vector(self.features)))
        if network.classifies:
            probabilities_df = df.withColumn("probabilities", outputs)
            return probabilities_df.withColumn("prediction", argmax("probabilities"))
        unscaled_prediction = (
            outputs[0] * self.scaler.deviations["target"] + self.scaler.means["target"]
        )
        return df.withColumn("prediction", unscaled_prediction)


@dataclass(frozen=True)
class NetworkRegressor:
    """MLP regressor that holds out a random 10% of the training rows for early stopping.

    Defaults to at most 500 passes over the data: 50 epochs of 10 passes each.
    """

    hidden: Sequence[int] = (100, 50)
    training: TrainingConfig = TrainingConfig(
        EarlyStopping(50, patience=3), learning_rate=0.003, passes=10
    )

    def fit(self, samples: Samples) -> NetworkModel:
        features = samples.features
        scaler = samples.scaler
        validation_expr = (
            f"pmod({draw(samples.rows.columns, self.training.seed)}, 10) = 0"
        )
        grouped = samples.train_rows.groupBy(
            *features, *aliased_exprs(validates=validation_expr)
        )
        aggregated_df = grouped.agg(
            *aliased_exprs(target=f"avg({samples.label})", weight="count(*)")
        ).selectExpr(
            f"{scaler.vector(features)} AS inputs",
            f"{scaler.score('target')} AS target",
            "weight",
            "validates",
            f"{draw(features, self.training.seed)} AS draw",
        )
        network = Network((len(features), *self.hidden, 1))
        parameters, _ = train_network(aggregated_df, network, self.training)
        return NetworkModel(features, scaler, network.sizes, parameters.tolist())
