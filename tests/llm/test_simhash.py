"""Tests for SimHash fingerprints and clusters against per-bit and all-pairs brute-force references."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import queries, simhash, vantage
from gridtally.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_clustered_fingerprints() -> np.ndarray:
    """Generate isolated fingerprints, chains with Hamming distances of 1-5, and a dense cluster."""
    rng = np.random.default_rng(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(64, num_bits, replace=False)
        )

    fingerprints = rng.integers(0, 2**64, 1000, np.uint64).tolist()
    for i in range(2000):
        fingerprints.append(flip_random_bits(fingerprints[i], i % 5 + 1))
    fingerprints += [flip_random_bits(fingerprints[0], i % 6) for i in range(1500)]
    return np.unique(np.array(fingerprints, np.uint64))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ😀 \t\n\x0b\x1c\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(texts, shingle_size):
    actual = (
        simhash._compute_fingerprints(pa.array(texts, pa.string()), shingle_size)
        .to_numpy()
        .view(np.uint64)
    )
    assert actual.tolist() == [
        brute_force.simhash(text, shingle_size) for text in texts
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_small_shards_preserve_connected_components(unbroadcast, distance):
    fingerprints = make_clustered_fingerprints()
    node_ids = fingerprints.view(np.int64).tolist()
    nodes = unbroadcast.createDataFrame(pa.table({"node": node_ids}))
    roots = dict(
        collect_sorted_rows(
            connected_components(simhash.find_hamming_edges(nodes, distance, 600))
        )
    )
    expected = brute_force.hamming_components(node_ids, fingerprints, distance)
    assert [roots.get(node, node) for node in node_ids] == expected


def test_shard_size_and_overlap_are_bounded():
    fingerprints = make_clustered_fingerprints()
    rng = np.random.default_rng(0)
    for metrics in vantage.forest_metrics(3):
        tree = vantage.build_vp_tree(
            rng.choice(fingerprints, 500, replace=False), metrics, 100, count(), rng
        )
        sizes = [len(shard) for _, shard in vantage.route_to_shards(tree, fingerprints)]
        assert max(sizes) < len(fingerprints) / 3 and sum(sizes) < 2.5 * len(
            fingerprints
        )


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    ids = sorted(sample_texts)
    fingerprints = [brute_force.simhash(sample_texts[doc_id]) for doc_id in ids]
    components = brute_force.hamming_components(ids, fingerprints, 3)
    expected = zip(ids, map("{:016x}".format, fingerprints), components)
    assert collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == list(
        expected
    )


def test_dedup_keeps_exactly_one_row_per_cluster(unbroadcast):
    long_text = generate_text(1, 80_000)
    duplicate_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (11, long_text + " more"),
        (10, long_text.upper()),
        (None, long_text),
    ]
    rows += [
        (12, duplicate_text),
        (12, duplicate_text),
        (12, generate_text(4, 50)),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs = with_conflicting_columns(documents(unbroadcast, rows))
    assert collect_sorted_rows(
        simhash.cluster_by_simhash(docs), "doc_id", "component_id"
    ) == [
        *zip(range(8), [0, 0, 0, 3, 4, 5, 6, 7]),
        *[
            (10, 10),
            (11, 10),
            (12, 12),
            (12, 12),
            (12, 12),
            (None, 10),
            (None, None),
            (None, None),
        ],
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    retained_rows = deduplicated_df.collect()
    assert len(retained_rows) == 10
    assert {row[:2] for row in retained_rows} == {
        rows[0],
        *rows[3:8],
        rows[9],
        *rows[11:],
    }
    assert_conflicting_columns_preserved(retained_rows)


def test_empty_corpus_returns_no_rows_and_preserves_columns(spark):
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, []))
    assert (
        deduplicated_df.columns == ["doc_id", "text", "source"]
        and deduplicated_df.isEmpty()
    )
