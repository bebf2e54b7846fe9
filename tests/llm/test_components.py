"""Test connected components and skew-safe joins against plain Python reference results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import components
from gridtally.llm.components import connected_components, compute_star_edges
from gridtally.llm.frames import bounded_sample, skew_safe_lookup_join
from tests.llm.brute_force import find_component_min_ids
from tests.support import collect_sorted_rows


def expected_star_edges(num_nodes: int, edges) -> list[tuple[int, int]]:
    roots = find_component_min_ids(range(num_nodes), edges)
    return [(node, root) for node, root in enumerate(roots) if node != root]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_star_edges_point_to_min_node_in_component(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(nodes, roots)) == expected_star_edges(30, edges)


def test_contracts_edges_of_same_node_across_batches(monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    batches = [pa.record_batch({"node": [9], "root": [root]}) for root in (1, 2)]
    edges = pa.Table.from_batches(components._contract_edges(iter(batches)))
    assert edges.to_pydict() == {"node": [2, 9], "root": [1, 1]}


def test_connects_long_chain_and_hub_across_partitions(unbroadcast):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 999)),
        (650, 650),
    ]
    result = connected_components(
        unbroadcast.createDataFrame(edges, "node long, root long")
    )
    assert collect_sorted_rows(result) == expected_star_edges(1000, edges)


def test_skew_safe_join_spreads_hot_key_across_partitions(unbroadcast):
    df = unbroadcast.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = unbroadcast.range(59_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_safe_lookup_join(df, lookup_df, "key", how="left")
    result = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert len(result) == 60_000 and result.value.isna().sum() == 500
    assert (result.dropna().value == -result.dropna().key).all()
    assert result.task.value_counts(normalize=True).max() < 0.15


def test_bounded_sample_returns_rows_with_smallest_hashes(spark):
    df, hash_col = spark.range(5000), F.xxhash64("id")
    expected = collect_sorted_rows(df.orderBy(hash_col).limit(50))
    assert (
        collect_sorted_rows(bounded_sample(df.repartition(7), hash_col, 50, 5000))
        == expected
    )
