"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Each node partitions fingerprints by their Hamming distance to a vantage point. By the triangle
inequality, two fingerprints within ``r`` bits of each other lie at distances that differ by at
most ``r``. Extending the inner branch ``r`` bits past the boundary therefore puts every such pair
in a common branch, and the two branches never need to be compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gridtally.llm.components import compute_star_edges

LEAF_SIZE = 256

_TRIAL_POINTS = 4
_TRIAL_ROWS = 512
_MAX_BRANCH_FRACTION = 0.75
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


class HammingMetric(NamedTuple):
    """Hamming distance on the bits in ``mask``. Matching pairs are at most ``reach`` bits apart."""

    mask: np.uint64
    reach: int


class Boundary(NamedTuple):
    """A Hamming sphere of ``radius`` bits around a vantage point."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split fingerprints into inner and outer branches. Those just outside go to both."""
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.metric.mask)
        return (
            fingerprints[distances <= self.radius + self.metric.reach],
            fingerprints[distances > self.radius],
        )


class Node(NamedTuple):
    """An internal node of a tree whose leaves are shard ids."""

    boundary: Boundary
    inner: Node | int
    outer: Node | int


def forest_metrics(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return the metrics, in order of preference, for two trees that together find every pair.

    A matching pair has at most half of its differing bits in one of the two 32-bit halves. Each
    tree covers one half, so its branches overlap much less than those of a tree on all 64 bits. It
    falls back to all bits only where the fingerprints barely differ in its half.
    """
    full_metric = HammingMetric(_LOW_HALF | _HIGH_HALF, max_distance)
    return [
        (HammingMetric(mask, max_distance // 2), full_metric)
        for mask in (_LOW_HALF, _HIGH_HALF)
    ]


def build_vp_tree(
    sample: np.ndarray,
    metrics: Sequence[HammingMetric],
    leaf_size: int,
    shard_ids: Iterator[int],
    rng: np.random.Generator,
) -> Node | int:
    """Build a tree's upper levels, down to shards of about ``leaf_size`` sampled fingerprints."""
    boundary = _best_boundary(sample, metrics, rng) if len(sample) > leaf_size else None
    if boundary is None:
        return next(shard_ids)
    branches = boundary.branches(sample)
    return Node(
        boundary,
        *(
            build_vp_tree(branch, metrics, leaf_size, shard_ids, rng)
            for branch in branches
        ),
    )


def route_to_shards(
    tree: Node | int, fingerprints: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard with the fingerprints routed to it."""
    if isinstance(tree, int):
        yield tree, fingerprints
        return
    for subtree, branch in zip(
        (tree.inner, tree.outer), tree.boundary.branches(fingerprints)
    ):
        if len(branch):
            yield from route_to_shards(subtree, branch)


def find_shard_edges(
    fingerprints: np.ndarray,
    metrics: Sequence[HammingMetric],
    max_distance: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split a shard and yield edges that preserve its matches' connected components."""
    boundary = (
        _best_boundary(fingerprints, metrics, rng)
        if len(fingerprints) > LEAF_SIZE
        else None
    )
    if boundary is not None:
        for branch in boundary.branches(fingerprints):
            yield from find_shard_edges(branch, metrics, max_distance, rng)
        return
    for start in range(0, len(fingerprints), LEAF_SIZE):
        block = fingerprints[start : start + LEAF_SIZE]
        candidates = fingerprints[start:]
        matches = np.flatnonzero(
            np.bitwise_count(block[:, None] ^ candidates) <= max_distance
        )
        if len(matches) > len(block):
            yield compute_star_edges(
                block[matches // len(candidates)], candidates[matches % len(candidates)]
            )


def _best_boundary(
    fingerprints: np.ndarray, metrics: Sequence[HammingMetric], rng: np.random.Generator
) -> Boundary | None:
    """Try a few vantage points and return the boundary that minimises the larger branch.

    Returns ``None`` if nearly all fingerprints are within a few bits of each other. Because they
    are distinct, such a set is small regardless of corpus size.
    """
    sample = (
        fingerprints
        if len(fingerprints) <= _TRIAL_ROWS
        else rng.choice(fingerprints, _TRIAL_ROWS)
    )
    random_points = rng.integers(0, 2**64, _TRIAL_POINTS, np.uint64)
    vantage_points = np.concatenate([rng.choice(sample, _TRIAL_POINTS), random_points])
    for metric in metrics:
        distances = np.bitwise_count((vantage_points[:, None] ^ sample) & metric.mask)
        histograms = [
            np.bincount(row, minlength=65 + metric.reach) for row in distances
        ]
        cdf = np.cumsum(histograms, axis=1) / len(sample)
        larger_fraction = np.maximum(cdf[:, metric.reach :], 1 - cdf[:, :65])
        point_index, radius = np.unravel_index(
            larger_fraction.argmin(), larger_fraction.shape
        )
        if larger_fraction[point_index, radius] <= _MAX_BRANCH_FRACTION:
            return Boundary(metric, vantage_points[point_index], int(radius))
    return None
