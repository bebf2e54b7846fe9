"""Learned space partitions (Dong et al., 2020), fitted on a bounded sample of vectors.

The sample's k-NN graph is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict which partitions contain a vector's neighbours, which extends
the partitioning from the sample to the whole space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridtally.llm.descent import gradient_descent, softmax, add_intercept
from gridtally.llm.vectors import l2_normalise

_GRAPH_BLOCK = 256
_SMOOTHING_PASSES = 20
_SWAP_PASSES = 10


class Router(NamedTuple):
    """Ranks the partitions for a vector by its direction."""

    centre: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_partitions: int, degree: int, seed: int
    ) -> Router:
        if num_partitions == 1:
            return cls(np.zeros(sample.shape[1]), np.zeros((sample.shape[1] + 1, 1)))
        graph = build_knn_graph(sample, degree)
        partition_ids = partition_graph(
            graph, num_partitions, np.random.default_rng(seed)
        )
        neighbourhood_partitions = np.column_stack(
            [partition_ids, partition_ids[graph]]
        )
        targets = (
            _part_counts(neighbourhood_partitions, num_partitions)
            / neighbourhood_partitions.shape[1]
        ).astype(np.float32)

        points = l2_normalise(sample)
        centre = points.mean(axis=0)
        # Scale to unit variance along the principal axis so one learning rate suits any table.
        scale = max(np.linalg.norm(points - centre, 2) / np.sqrt(len(points)), 1e-6)
        inputs = add_intercept((points - centre) / scale).astype(np.float32)

        def gradient(weights: np.ndarray) -> np.ndarray:
            return inputs.T @ (softmax(inputs @ weights) - targets) / len(inputs)

        weights = gradient_descent(
            gradient, np.zeros((inputs.shape[1], num_partitions), np.float32), 60, 2.0
        )
        return cls(centre, np.vstack([weights[:-1] / scale, weights[-1]]))

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return add_intercept(l2_normalise(vectors) - self.centre) @ self.weights

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def build_knn_graph(sample: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, excluding itself."""
    degree, blocks = min(degree, len(sample) - 1), []
    for start in range(0, len(sample), _GRAPH_BLOCK):
        scores = l2_normalise(sample[start : start + _GRAPH_BLOCK]) @ sample.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        blocks.append(np.argpartition(scores, -degree, axis=1)[:, -degree:].copy())
    return np.vstack(blocks)


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign partition ids by recursive spectral bisection, refined by size-preserving swaps."""
    partition_ids = np.empty(len(graph), int)
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    symmetric_edges = np.hstack([edges, edges[::-1]])
    for partition_id, members in enumerate(
        _bisect(np.arange(len(graph)), symmetric_edges, num_partitions, rng)
    ):
        partition_ids[members] = partition_id
    for _ in range(_SWAP_PASSES):
        _refine_by_swaps(graph, partition_ids, num_partitions, rng)
    return partition_ids


def _bisect(
    nodes: np.ndarray, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split ``nodes`` into ``num_partitions`` partitions; ``edges`` holds indices into ``nodes``.

    Repeatedly averaging random values over neighbours approximates the graph's Fiedler vector.
    """
    if num_partitions == 1:
        return [nodes]
    fiedler_vector = rng.standard_normal(len(nodes))
    degrees = np.bincount(edges[0], minlength=len(nodes)) + 1
    for _ in range(_SMOOTHING_PASSES):
        fiedler_vector = (
            fiedler_vector + np.bincount(edges[0], fiedler_vector[edges[1]], len(nodes))
        ) / degrees
    is_left = np.zeros(len(nodes), bool)
    is_left[
        np.argsort(fiedler_vector)[
            : len(nodes) * (num_partitions // 2) // num_partitions
        ]
    ] = True
    partitions = []
    for mask, num_subpartitions in (
        (is_left, num_partitions // 2),
        (~is_left, num_partitions - num_partitions // 2),
    ):
        subgraph_edges = edges[:, mask[edges].all(axis=0)]
        partitions += _bisect(
            nodes[mask], (np.cumsum(mask) - 1)[subgraph_edges], num_subpartitions, rng
        )
    return partitions


def _refine_by_swaps(
    graph: np.ndarray,
    partition_ids: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> None:
    """Greedily move a random half of the nodes to their neighbours' partitions, keeping sizes."""
    candidates = rng.permutation(len(graph))[: len(graph) // 2]
    affinity = _part_counts(partition_ids[graph[candidates]], num_partitions).astype(
        float
    )
    affinity[np.arange(len(candidates)), partition_ids[candidates]] += 0.5
    capacity = np.bincount(partition_ids[candidates], minlength=num_partitions)
    for idx in np.argsort(-affinity.max(axis=1), kind="stable"):
        best_partition = np.where(capacity > 0, affinity[idx], -1).argmax()
        partition_ids[candidates[idx]] = best_partition
        capacity[best_partition] -= 1


def _part_counts(partition_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    """Count the occurrences of each partition id in each row."""
    flat_indices = (
        np.arange(len(partition_ids))[:, None] * num_partitions + partition_ids
    )
    return np.bincount(
        flat_indices.ravel(), minlength=len(partition_ids) * num_partitions
    ).reshape(-1, num_partitions)
