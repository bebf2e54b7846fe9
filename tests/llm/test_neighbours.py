"""Tests for learned-partition nearest-neighbour search: balance and recall against brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from gridtally.llm import queries
from gridtally.llm.neighbours import PartitionIndex, nearest_neighbours
from gridtally.llm.router import partition_graph, build_knn_graph
from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(32, 16))[np.arange(count) % 32] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return (
        (points * rng.uniform(0.8, 1.25, (count, 1))).astype(np.float32).astype(float)
    )


def recall(results: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that every 20th vector has ``k`` ranked results with exact scores."""
    hits = 0
    assert sorted(set(results.query_id)) == list(range(0, len(vectors), 20))
    for query_id, top_k in results.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        assert (
            list(top_k["rank"]) == list(range(1, k + 1))
            and top_k.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(top_k.score, scores[top_k.vec_id], rtol=1e-12)
        hits += len(set(top_k.vec_id) & set(np.argsort(-scores)[:k]))
    return hits / len(results)


def test_partitions_are_balanced_and_colocate_neighbours():
    points = make_clustered_vectors(1200)
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 10)
    partition_ids = partition_graph(graph, 12, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {100}
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_search_has_high_recall_on_sample_vectors(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    results = queries.embedding_neighbours(spark, sample_dir).toPandas()
    assert recall(results, np.stack(embeddings_pdf.embedding).astype(float), 20) >= 0.9


def test_clustered_vectors_need_few_probes_and_small_tiles_preserve_recall(unbroadcast):
    vectors = make_clustered_vectors(4000)
    embeddings_df = embeddings(unbroadcast, enumerate(vectors.tolist()))
    query_df = embeddings_df.where("vec_id % 20 = 0")
    index = PartitionIndex.build(embeddings_df, partitions=32, max_sample=1500)
    probes, measured_recall = index.calibrate(query_df, 10, 0.95)
    assert index.sizes.sum() == 4000 and probes <= 8
    results = index.search(query_df, 10, probes, tile_rows=40).toPandas()
    assert (
        recall(results, vectors, 10) == pytest.approx(measured_recall)
        and measured_recall >= 0.95
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = 9 * vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id IN (3, 600)"), k=3
    )
    assert collect_sorted_rows(results, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id, neighbour_ids in ((3, [0, 6, 9]), (600, [0, 3, 6]))
        for rank, vec_id in enumerate(neighbour_ids, 1)
    ]


def test_excess_duplicates_are_pruned_and_results_remain_exact(unbroadcast):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(unbroadcast, enumerate(vectors.tolist()))
    index = PartitionIndex.build(embeddings_df, partitions=4)
    assert index.sizes.sum() == 900
    candidate_ids = {row.id for row in index.contenders(5).collect()}
    assert candidate_ids == {
        vec_id for vec_id in range(900) if vec_id % 3 or vec_id <= 15
    }

    def find_exact_neighbours(query_id: int) -> list[int]:
        order = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        return order[order != query_id][:5].tolist()

    results = index.search(embeddings_df.where("vec_id % 20 = 0"), 5, probes=4)
    assert collect_sorted_rows(results, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 900, 20)
        for rank, vec_id in enumerate(find_exact_neighbours(query_id), 1)
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (1, [-2, 1]),
        (1, [-2, 1]),
        (2, [3, 0]),
        (2, [4, 0]),
        (None, [1, 1]),
    ]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1], [1, 2, 3]]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid, 3)])
    )
    assert collect_sorted_rows(
        nearest_neighbours(embeddings_df, embeddings_df.where("vec_id != 1"))
    ) == [
        (0, 1, 2, 3),
        (0, 2, 1, -2),
        (2, 1, 0, 3),
        (2, 2, 1, -6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert nearest_neighbours(embeddings_df, embeddings_df).isEmpty()
