"""Tests for the subspace pigeonhole similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridtally.llm import queries, queries_sql
from gridtally.llm.embedding_dedup import cluster_embeddings
from tests.llm.brute_force import find_component_min_ids
from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_edge_case_vectors(length: int) -> np.ndarray:
    """Generate chains with cosine similarity just above or below 0.9, a dense cluster and duplicates."""
    rng = np.random.default_rng(length)
    vectors = list(rng.normal(size=(300, length)))
    for i in range(700):
        base = vectors[i] / np.linalg.norm(vectors[i])
        orthogonal = rng.normal(size=length)
        orthogonal -= (orthogonal @ base) * base
        cosine = 0.9 + rng.choice([-1e-3, -1e-6, 1e-6, 1e-3])
        vectors.append(
            cosine * base
            + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
        )
    vectors += [
        *(vectors[0] + 0.3 * rng.normal(size=(450, length))),
        *[vectors[1]] * 50,
    ]
    return np.array(vectors, np.float32).astype(float)


@pytest.mark.parametrize(
    ("length", "block_size", "cell_rows"), [(64, 8, 8192), (21, 4, 120)]
)
def test_every_similar_pair_is_found_and_counted_once(
    unbroadcast, length, block_size, cell_rows
):
    vectors = make_edge_case_vectors(length)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_component_min_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    embeddings_df = embeddings(unbroadcast, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        cluster_embeddings(embeddings_df, 0.9, block_size, cell_rows)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_sample_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EMBEDDING_COMPONENTS, sample_dir)
    assert_same_rows(queries.embedding_components(spark, sample_dir), expected)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_clustered(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [3e38, 1]),
        (None, [1e-40, -0.0]),
        (3, [-1, 0]),
    ]
    invalid = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 0],
        [1, 0, 0],
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid, 4)])
    )
    assert collect_sorted_rows(cluster_embeddings(embeddings_df)) == [
        *[(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 13)),
        (None, 3, 1, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = embeddings(spark, [(1, [3, 1, 0]), (2, [3, 0, 1])])
    assert collect_sorted_rows(cluster_embeddings(embeddings_df, 0.9)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
