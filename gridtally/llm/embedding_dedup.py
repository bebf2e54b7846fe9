"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Each block of rotated coordinates is partitioned into k-d cells. A vector is stored in one cell per
block, and probes that cell and every later cell within its distance budget. Candidate pairs are
verified locally, and each task returns only edge counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.components import assign_component_leaders
from gridtally.llm.frames import bounded_sample, skew_safe_lookup_join
from gridtally.llm.pigeonhole import PigeonholeJoin
from gridtally.llm.subspaces import (
    Block,
    BoundingBox,
    quantise_to_grid,
    kd_cells,
    random_rotation,
    split_distance_budget,
)
from gridtally.llm.vectors import (
    VECTOR_DIGEST,
    as_matrix,
    most_common_dimension,
    l2_normalise,
    is_valid_vector,
    group_into_tiles,
)
from gridtally.sources.scratch import materialize

_SAMPLES_PER_CELL = 128


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_size: int = 8,
    cell_rows: int = 8192,
    max_sample: int = 16384,
    seed: int = 42,
) -> DataFrame:
    """Cluster embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``; there are no false negatives. ``component_id`` is the smallest id in the
    connected component, and rows with that id are marked ``kept``. Cells of about ``cell_rows``
    vectors are built from a sample of at most ``max_sample`` vectors. These two settings,
    ``block_size`` and ``seed`` affect only performance.

    A vector never matches if it is null, is zero, differs from the most common dimension, or
    contains a null or non-finite value. Duplicate rows match each other. A row with a null id
    matches normally but is never kept. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    df = vectors.selectExpr("vec_id", "embedding AS vector")
    dim, _ = most_common_dimension(df)
    df = df.withColumn("digest", F.when(is_valid_vector(dim), F.expr(VECTOR_DIGEST)))
    by_digest = df.filter("digest IS NOT NULL").groupBy("digest")
    distinct_df = by_digest.agg(
        *aliased_exprs(vector="first(vector)", copies="count(*)", leader="min(vec_id)")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    rotation = random_rotation(dim, seed)
    blocks = split_distance_budget(dim, block_size, min_cosine)
    cells = _build_kd_cells(distinct_df, rotation, blocks, cell_rows, max_sample)
    join = PigeonholeJoin(min_cosine, rotation, blocks, cells)
    weighted_df = distinct_df.selectExpr("node AS id", "vector", "copies")
    matches_df = materialize(_range_join(weighted_df, join, cell_rows))
    degrees_df = matches_df.groupBy("node").agg(*aliased_exprs(links="sum(links)"))
    nodes_df = distinct_df.drop("vector").join(degrees_df, "node", "left")
    components_df = assign_component_leaders(
        nodes_df, matches_df.filter("node != root").select("node", "root")
    )
    members_df = skew_safe_lookup_join(
        materialize(df.drop("vector")), components_df, "digest", how="left"
    )
    return members_df.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "(vec_id = coalesce(leader, vec_id)) IS TRUE AS kept",
    )


def _build_kd_cells(
    vectors: DataFrame,
    rotation: np.ndarray,
    blocks: list[Block],
    cell_rows: int,
    max_sample: int,
) -> list[list[BoundingBox]]:
    row_count = vectors.count()
    sample_size = min(max_sample, _SAMPLES_PER_CELL * row_count // cell_rows)
    sample_df = bounded_sample(
        vectors, F.xxhash64("digest"), sample_size, row_count
    ).select("vector")
    sample = quantise_to_grid(
        l2_normalise(as_matrix(sample_df.toArrow()["vector"], len(rotation))), rotation
    )
    samples_per_cell = max(
        _SAMPLES_PER_CELL // 4, cell_rows * len(sample) // max(row_count, 1)
    )
    return [
        [box for box, _ in kd_cells(sample[:, block.axes], samples_per_cell)]
        for block in blocks
    ]


def _range_join(df: DataFrame, join: PigeonholeJoin, cell_rows: int) -> DataFrame:
    @F.arrow_udf("homes array<int>, visits array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return join.place(vectors)

    def search_tile(tile: pa.Table) -> pa.Table:
        return join.search(tile)

    assigned_df = materialize(df.withColumn("cells", assign_cells("vector"))).select(
        "*", "cells.*"
    )
    exploded_df = assigned_df.selectExpr(
        "*", "posexplode(concat(homes, visits)) AS (stop, cell)"
    )
    exploded_df = exploded_df.selectExpr(
        *df.columns, "cell", "stop < size(homes) AS at_home"
    )
    flagged_df = exploded_df.selectExpr("*", "at_home AS is_stored", "true AS is_probe")
    tiles = group_into_tiles(flagged_df, 2 * cell_rows, 3 * cell_rows)
    return tiles.applyInArrow(search_tile, "node long, root long, links long")
