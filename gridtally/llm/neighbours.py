"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is stored in the partition that the router ranks highest for it. A query probes its
top-ranked partitions, where candidates are scored exactly. The number of probes is calibrated
against a brute-force search over all rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.frames import bounded_sample, skew_safe_lookup_join
from gridtally.llm.router import Router
from gridtally.llm.texts import group_into_lists
from gridtally.llm.vectors import (
    VECTOR_DIGEST,
    as_matrix,
    most_common_dimension,
    is_valid_vector,
    paired_dot_products,
    group_into_tiles,
)
from gridtally.sources.scratch import materialize

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell int"
_MIN_SAMPLE = 8192
_MIN_SAMPLES_PER_PARTITION = 32
_QUERY_BLOCK = 128


class Calibration(NamedTuple):
    """The number of partitions to probe per query, and the recall on the sampled queries."""

    probes: int
    recall: float


@dataclass(frozen=True)
class PartitionIndex:
    """All valid vectors (``id``, ``vector``) with their partition (``cell``), and the router."""

    rows: DataFrame
    length: int
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int | None = None,
        max_sample: int = 32_768,
        graph_degree: int = 15,
        seed: int = 42,
    ) -> PartitionIndex:
        """Fit the router on at most ``max_sample`` vectors, and index every row.

        ``partitions`` defaults to half the square root of the row count. The sample size grows with
        it up to ``max_sample``, which then caps the partition count, so raise both together.
        """
        dimension, row_count = most_common_dimension(_select_vectors_with_id(vectors))
        rows = _select_vectors_with_id(vectors).filter(is_valid_vector(dimension))
        target_partitions = partitions or math.isqrt(row_count) // 2
        sample_size = min(
            max_sample, max(_MIN_SAMPLE, target_partitions * _MIN_SAMPLES_PER_PARTITION)
        )
        sampled_rows = bounded_sample(
            rows, F.xxhash64(F.lit(seed), "id"), sample_size, row_count
        )
        sample = as_matrix(sampled_rows.toArrow()["vector"], dimension)
        partitions = max(
            1, min(target_partitions, len(sample) // _MIN_SAMPLES_PER_PARTITION)
        )
        router = Router.fit(sample, partitions, graph_degree, seed)

        @F.arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                router.logits(as_matrix(batch, dimension)).argmax(axis=1), pa.int32()
            )

        indexed = materialize(
            _deduplicate_by_id(rows).withColumn("cell", assign_cell("vector"))
        )
        counts = dict(indexed.groupBy("cell").count().collect())
        sizes = np.array([counts.get(cell, 0) for cell in range(partitions)])
        return cls(indexed, dimension, router, sizes)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 512
    ) -> Calibration:
        """Find the fewest probes that reach ``recall`` on up to ``max_queries`` sampled queries.

        The ground truth comes from one brute-force pass over all indexed rows.
        """
        dimension = self.length
        valid_queries = self._usable(queries)
        sample = (
            valid_queries.orderBy(F.xxhash64("id"))
            .limit(max_queries)
            .toArrow()
            .sort_by("id")
        )
        ids = sample["id"].to_numpy()
        vectors = as_matrix(sample["vector"], dimension)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _search_top_k(ids, vectors, pa.table(batch), k).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        cell_ranks = np.argsort(self.router.ranking(vectors), axis=1)
        required_probes = (
            cell_ranks[
                np.searchsorted(ids, ground_truth["query_id"]),
                ground_truth["cell"].to_numpy(),
            ]
            + 1
        )
        probes = int(np.quantile(required_probes, recall, method="higher"))
        return Calibration(probes, float(np.mean(required_probes <= probes)))

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 8192
    ) -> DataFrame:
        """Return the top ``k`` rows from each query's ``probes`` most probable partitions.

        A query probes additional partitions if those contain too few rows.
        """
        dimension = self.length
        router = self.router
        sizes = self.sizes

        @F.arrow_udf("array<int>")
        def route(batch: pa.Array) -> pa.Array:
            ranking = router.ranking(as_matrix(batch, dimension))
            rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            return group_into_lists(
                ranking[probe_mask].astype(np.int32),
                probe_mask.nonzero()[0],
                len(batch),
            )

        def rerank(tile: pa.Table) -> pa.Table:
            query_rows = tile.filter(tile["is_probe"])
            candidates = tile.filter(tile["is_stored"])
            vectors = as_matrix(query_rows["vector"], dimension)
            return _search_top_k(query_rows["id"].to_numpy(), vectors, candidates, k)

        routed = materialize(self._usable(queries).withColumn("cells", route("vector")))
        probe_rows = routed.selectExpr(
            "id", "vector", "explode(cells) AS cell", "true AS is_probe"
        )
        combined = probe_rows.unionByName(
            self.contenders(k).withColumn("is_probe", F.lit(False))
        )
        tiles = group_into_tiles(
            combined.withColumn("is_stored", ~F.col("is_probe")), tile_rows, tile_rows
        )
        top_k = _top_k_per_query(tiles.applyInArrow(rerank, _MATCH_SCHEMA), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed rows that can appear in a query's top ``k``.

        Duplicate vectors score the same and ties go to the smaller id, so only the first ``k + 1``
        copies are needed (one may be the query itself). Only digests are sorted to find them, and
        each task shuffles at most that many rows per group.
        """
        group_keys = ("cell", "digest")
        rows = self.rows.withColumn("digest", F.expr(VECTOR_DIGEST))
        copy_no = F.row_number().over(Window.partitionBy(*group_keys).orderBy("id"))
        cutoff_rows = rows.withColumn("copy_no", copy_no).filter(
            F.col("copy_no") == k + 1
        )
        cutoff_ids = materialize(cutoff_rows.selectExpr(*group_keys, "id AS last_id"))
        with_cutoffs = skew_safe_lookup_join(rows, cutoff_ids, *group_keys, how="left")
        return with_cutoffs.filter("last_id IS NULL OR id <= last_id").select(
            self.rows.columns
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _select_vectors_with_id(queries).filter(is_valid_vector(self.length))
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, by largest inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties go
    to the smaller id, and a query never matches its own id.

    Rows are skipped if their id is null, or if their vector is null, zero, not of the most common
    dimension, or contains a null or non-finite value. Rows are deduplicated by id, keeping the
    smallest vector. The result is empty if there are no vectors or no queries.
    """
    index = PartitionIndex.build(vectors)
    probes, measured_recall = index.calibrate(queries, k, recall)
    log.info(
        "Probing %d of %d partitions: recall %.3f",
        probes,
        len(index.sizes),
        measured_recall,
    )
    return index.search(queries, k, probes)


def _select_vectors_with_id(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector").filter(
        "id IS NOT NULL"
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )


def _search_top_k(
    query_ids: np.ndarray, queries: np.ndarray, candidates: pa.Table, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query.

    Rounding in a matrix product varies by position, so it is only used to build a shortlist. Rows
    within rounding error of the top ``k`` are rescored pairwise, which keeps ties exact.
    """
    ids = candidates["id"].to_numpy()
    vectors = as_matrix(candidates["vector"], queries.shape[1])
    shortlist_size = min(k + 1, len(ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(queries), _QUERY_BLOCK):
        block = slice(start, start + _QUERY_BLOCK)
        approx_scores = queries[block] @ vectors.T
        threshold = (
            np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
            - tolerance[block]
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & (query_ids[block, None] != ids)
        )
        scores = paired_dot_products(queries[block], vectors, query_idx, row_idx)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    columns = [
        query_ids[query_idx],
        ids[row_idx],
        scores,
        candidates["cell"].to_numpy()[row_idx],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "cell"])
