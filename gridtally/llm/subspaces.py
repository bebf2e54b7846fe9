"""Geometry for the subspace pigeonhole join: rotation, blocks, distance budgets and k-d cells.

Unit vectors with cosine similarity of at least ``c`` are within squared distance ``2 - 2c``. That
distance is the sum of the squared distances over disjoint coordinate blocks, so at least one block
stays within its proportional budget. A range join on every block therefore misses no pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Rotated coordinates are scaled by GRID_SCALE and rounded to integers. Their squared distances are
# then exact in single precision, so all tasks agree on which blocks a pair matches in.
GRID_SCALE = 1024


class BoundingBox(NamedTuple):
    low: np.ndarray
    high: np.ndarray

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        deltas = points - np.clip(points, self.low, self.high)
        return np.einsum("ij,ij->i", deltas, deltas)


class Block(NamedTuple):
    """A slice of coordinates and the maximum squared distance on it for a candidate pair."""

    axes: slice
    budget: int


def random_rotation(length: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix, used to spread differences evenly across blocks."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length))).Q


def quantise_to_grid(unit_vectors: np.ndarray, rotated_axes: np.ndarray) -> np.ndarray:
    """Rotate vectors and round them to the grid. Each row's result is independent of its batch."""
    return np.rint(
        GRID_SCALE * np.einsum("ij,kj->ik", unit_vectors, rotated_axes)
    ).astype(np.float32)


def split_distance_budget(
    length: int, block_size: int, min_cosine: float
) -> list[Block]:
    """Return blocks of at most ``block_size`` coordinates, padding budgets for rounding error."""
    num_blocks = math.ceil(length / block_size)
    axis_tolerance = GRID_SCALE * math.sqrt((2 - 2 * min_cosine) / length) + 1
    offsets = [length * i // num_blocks for i in range(num_blocks + 1)]
    return [
        Block(slice(a, b), math.ceil((b - a) * axis_tolerance**2))
        for a, b in pairwise(offsets)
    ]


def kd_cells(
    points: np.ndarray, leaf_size: int
) -> Iterator[tuple[BoundingBox, np.ndarray]]:
    """Partition the grid into k-d cells, yielding each cell's bounding box and point indices.

    A cell is split at the median of its highest-variance axis until it holds at most ``leaf_size``
    points or all its points are identical.
    """
    extent = np.full(points.shape[1], GRID_SCALE, np.float32)
    stack = [(BoundingBox(-extent, extent), np.arange(len(points)))]
    while stack:
        box, indices = stack.pop()
        cell_points = points[indices]
        if len(indices) <= leaf_size or (cell_points == cell_points[0]).all():
            yield box, indices
            continue
        axis = cell_points.var(axis=0, dtype=float).argmax()
        values = cell_points[:, axis]
        split_value = min(np.floor(np.median(values)), values.max() - 1)
        axis_mask = np.arange(len(extent)) == axis
        upper = BoundingBox(np.where(axis_mask, split_value + 1, box.low), box.high)
        lower = BoundingBox(box.low, np.where(axis_mask, split_value, box.high))
        stack += [
            (upper, indices[values > split_value]),
            (lower, indices[values <= split_value]),
        ]


def within_budget(left: np.ndarray, right: np.ndarray, budget: int) -> np.ndarray:
    """Return a pairwise mask of ``left`` and ``right`` rows within squared distance ``budget``."""
    products = left @ right.T
    products -= np.einsum("ij,ij->i", right, right) / 2
    return products >= (np.einsum("ij,ij->i", left, left)[:, None] - budget) / 2
