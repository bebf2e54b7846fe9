"""Helpers for validating embedding vectors and comparing them in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.frames import skew_safe_lookup_join
from gridtally.sources.scratch import materialize

# A 128-bit digest: equal vectors always match, and collisions are negligible in practice.
VECTOR_DIGEST = "struct(xxhash64(vector), xxhash64(1, reverse(vector)))"

_IS_FINITE_NONZERO = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_PAIR_BATCH_SIZE = 4096


def most_common_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of finite, non-zero ``vector`` values and its row count."""
    dimension_counts = (
        df.filter(_IS_FINITE_NONZERO).groupBy(F.size("vector").alias("length")).count()
    )
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("length")).first() or (1, 0)
    )


def is_valid_vector(length: int) -> Column:
    """Check that ``vector`` has the given length, is non-zero and contains only finite values."""
    return F.expr(f"(size(vector) = {length} AND {_IS_FINITE_NONZERO}) IS TRUE")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert valid vectors to a double-precision matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, length)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring can't overflow."""
    return matrix / np.ldexp(
        0.5, np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of the given row pairs. Equal vectors give bit-identical results."""
    products = np.empty(len(left_indices), left.dtype)
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return products


def group_into_tiles(
    df: DataFrame, stored_per_tile: int, probes_per_tile: int
) -> GroupedData:
    """Group rows so that each probe is paired with each stored row in its ``cell`` exactly once.

    Each row has an ``id`` and is flagged ``is_stored``, ``is_probe`` or both. Regardless of its
    size, each cell is hash-partitioned by id into a grid of tiles holding at most about
    ``stored_per_tile`` stored rows and ``probes_per_tile`` probes. A stored row is replicated
    across one grid row (``band``) and a probe across one grid column (``lane``). A row with both
    flags is sent only once to the tile where the two intersect.
    """
    grid_sizes = df.groupBy("cell").agg(
        *aliased_exprs(
            height=f"ceil(count_if(is_stored) / {stored_per_tile})",
            width=f"ceil(count_if(is_probe) / {probes_per_tile})",
        )
    )
    assigned_df = skew_safe_lookup_join(
        df, materialize(grid_sizes.filter("height * width > 0")), "cell"
    ).select(
        "*",
        *aliased_exprs(
            band="pmod(xxhash64(id), height)", lane="pmod(xxhash64(id), width)"
        ),
    )
    stored_tiles = (
        "IF(is_stored, sequence(band * width, (band + 1) * width - 1), array())"
    )
    probe_tiles = "IF(is_probe, sequence(lane, height * width - 1, width), array())"
    tiled_df = assigned_df.selectExpr(
        "*", f"explode(array_union({stored_tiles}, {probe_tiles})) AS tile"
    ).withColumns(
        {
            "is_stored": F.expr("is_stored AND tile DIV width = band"),
            "is_probe": F.expr("is_probe AND tile % width = lane"),
        }
    )
    return tiled_df.select(*df.columns, "tile").groupBy("cell", "tile")
