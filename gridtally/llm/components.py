"""Distributed connected components over an edge list, without collecting the graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.frames import skew_safe_lookup_join
from gridtally.sources.scratch import materialize

LINK_SCHEMA = "node long, root long"

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_AT_ONCE = 100


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Roots get no row of their own.

    ``links`` holds undirected edges between ``node`` and ``root``. Each iteration runs the
    large-star and small-star steps of Kiveris et al. (2014), with small-star extended to all edges
    in a task. The edge count never increases, and each contraction assigns a node at most one
    root, so row and group sizes don't grow with component size.
    """
    while True:
        sorted_df = links.repartition("node").sortWithinPartitions("node")
        contracted_df = sorted_df.mapInArrow(_contract_edges, LINK_SCHEMA)
        forest_df = materialize(
            contracted_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        edges_df = forest_df.selectExpr(
            "node", "size(roots) > 1 AS forks", "explode(roots) AS root"
        )
        parents_df = forest_df.selectExpr("node AS root", "array_min(roots) AS above")
        joined_df = skew_safe_lookup_join(edges_df, parents_df, "root", how="left")
        if not joined_df.filter("forks OR above IS NOT NULL").count():
            return forest_df.selectExpr("node", "roots[0] AS root")
        links = joined_df.selectExpr("node", "coalesce(above, root) AS root")


def assign_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``leader`` to its minimum within each component. ``nodes`` has one row per ``node``."""
    components_df = nodes.join(connected_components(links), "node", "left")
    components_df = materialize(
        components_df.withColumn("root", F.coalesce("root", "node"))
    )
    leaders_df = components_df.groupBy("root").agg(F.min("leader").alias("leader"))
    return materialize(
        skew_safe_lookup_join(components_df.drop("leader"), leaders_df, "root").drop(
            "root"
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs. The input must be sorted by node.

    The last node in a chunk may have more edges in the next chunk, so its edge is carried over.
    """
    carryover = np.empty((2, 0), np.int64)
    for chunk in batched(filter(len, batches), _BATCHES_AT_ONCE):
        edges = np.hstack(
            [carryover, *([batch["node"], batch["root"]] for batch in chunk)]
        )
        star_edges = np.stack(compute_star_edges(*edges))
        is_last = star_edges[0] == edges[0, -1]
        carryover = star_edges[:, is_last]
        yield pa.record_batch(list(star_edges[:, ~is_last]), names=["node", "root"])
    yield pa.record_batch(list(carryover), names=["node", "root"])
