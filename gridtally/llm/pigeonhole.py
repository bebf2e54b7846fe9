"""Executor-side logic for the subspace pigeonhole join: vector routing and per-tile search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridtally.llm.components import compute_star_edges
from gridtally.llm.subspaces import (
    Block,
    BoundingBox,
    quantise_to_grid,
    kd_cells,
    within_budget,
)
from gridtally.llm.texts import group_into_lists
from gridtally.llm.vectors import (
    as_matrix,
    l2_normalise,
    paired_dot_products,
    rescale_rows,
)

_LEAF_ROWS = 256
_PROBE_BATCH_SIZE = 2048
# If more than this fraction of pairs are candidates, a dense matrix product verifies them faster.
_DENSE_SHARE = 0.05


@dataclass(frozen=True)
class PigeonholeJoin:
    """The rotated ``axes``, their blocks, and each block's cells.

    Cell ``c`` of block ``b`` has the id ``c * len(blocks) + b``.
    """

    min_cosine: float
    axes: np.ndarray
    blocks: list[Block]
    cells: list[list[BoundingBox]]

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return the cells containing each vector, and the later cells to probe for candidates."""
        points = quantise_to_grid(
            l2_normalise(as_matrix(vectors, len(self.axes))), self.axes
        )
        num_blocks = len(self.blocks)
        home_mask, probe_mask = np.zeros(
            (2, len(points), num_blocks * max(map(len, self.cells))), bool
        )
        for block_idx, (block, boxes) in enumerate(zip(self.blocks, self.cells)):
            block_points = points[:, block.axes]
            is_assigned = np.zeros(len(points), bool)
            for box_idx, box in enumerate(boxes):
                distances = box.squared_distances(block_points)
                cell = box_idx * num_blocks + block_idx
                home_mask[:, cell] = distances == 0
                probe_mask[:, cell] = is_assigned & (distances <= block.budget)
                is_assigned |= distances == 0
        assignments = (mask.nonzero() for mask in (home_mask, probe_mask))
        cell_lists = [
            group_into_lists(cells.astype(np.int32), rows, len(points))
            for rows, cells in assignments
        ]
        return pa.StructArray.from_arrays(cell_lists, ["homes", "visits"])

    def search(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its in-tile ``links`` count and component ``root``."""
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in self._linked_pairs(tile):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            if (roots_differ := roots[left] != roots[right]).any():
                old_roots, new_roots = compute_star_edges(
                    roots[left[roots_differ]], roots[right[roots_differ]]
                )
                roots[old_roots] = new_roots
                roots = roots[roots]
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": ids[is_linked],
                "root": ids[roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )

    def _linked_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield linked pairs as row indices. Probes skip leaves beyond the distance budget."""
        block_idx = tile["cell"][0].as_py() % len(self.blocks)
        block = self.blocks[block_idx]
        earlier_blocks = self.blocks[:block_idx]
        vectors = rescale_rows(as_matrix(tile["vector"], len(self.axes)))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        points = quantise_to_grid(l2_normalise(vectors), self.axes[: block.axes.stop])
        block_points = np.ascontiguousarray(points[:, block.axes])
        ids = tile["id"].to_numpy()
        in_home_cell = tile["at_home"].to_numpy()
        stored, probes = (
            np.flatnonzero(tile[flag]) for flag in ("is_stored", "is_probe")
        )
        probe_points = block_points[probes]
        for _, members in kd_cells(block_points[stored], _LEAF_ROWS):
            for leaf in _chunks(stored[members], _LEAF_ROWS):
                box = BoundingBox(
                    block_points[leaf].min(axis=0), block_points[leaf].max(axis=0)
                )
                nearby_probes = probes[
                    box.squared_distances(probe_points) <= block.budget
                ]
                for probe_batch in _chunks(nearby_probes, _PROBE_BATCH_SIZE):
                    candidate_mask = within_budget(
                        block_points[leaf], block_points[probe_batch], block.budget
                    )
                    rows, columns, cosines = _candidate_cosines(
                        candidate_mask, leaf, probe_batch, vectors, squared_norms
                    )
                    matches = np.stack([rows, columns])[:, cosines >= self.min_cosine]
                    left, right = _drop_earlier_block_pairs(
                        *matches, leaf, probe_batch, points, earlier_blocks
                    )
                    # Vectors in the same cell probe each other; only the larger id emits the pair.
                    should_emit = ~in_home_cell[right] | (ids[left] < ids[right])
                    yield left[should_emit], right[should_emit]


def _candidate_cosines(
    candidate_mask: np.ndarray,
    leaf: np.ndarray,
    probes: np.ndarray,
    vectors: np.ndarray,
    squared_norms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and full-vector cosine similarity of each candidate pair."""
    candidates = np.flatnonzero(candidate_mask)
    rows, columns = np.divmod(candidates, len(probes))
    if len(candidates) > _DENSE_SHARE * candidate_mask.size:
        dot_products = (vectors[leaf] @ vectors[probes].T).ravel()[candidates]
    else:
        dot_products = paired_dot_products(
            vectors, vectors, leaf[rows], probes[columns]
        )
    return (
        rows,
        columns,
        dot_products
        / np.sqrt(squared_norms[leaf][rows] * squared_norms[probes][columns]),
    )


def _drop_earlier_block_pairs(
    rows: np.ndarray,
    columns: np.ndarray,
    leaf: np.ndarray,
    probes: np.ndarray,
    points: np.ndarray,
    earlier_blocks: list[Block],
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs between ``leaf`` and ``probes`` that are also candidates in an earlier block."""
    for axes, budget in earlier_blocks:
        if not len(rows):
            break
        is_used = np.bincount(columns, minlength=len(probes)) > 0
        earlier_candidates = within_budget(
            points[leaf, axes], points[probes[is_used], axes], budget
        )
        is_new = ~earlier_candidates[rows, (np.cumsum(is_used) - 1)[columns]]
        rows, columns = rows[is_new], columns[is_new]
    return leaf[rows], probes[columns]


def _chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
