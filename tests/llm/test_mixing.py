"""Tests for source mixing against brute-force apportionment and iterative budget redistribution."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.brute_force import (
    allocate_by_highest_quotient,
    compute_mix_targets,
    split_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_meets_targets(plan, tolerance: float) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.taken == row["size"] * row.copies and 0 <= row.copies <= 2
        source_sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
    targets = compute_mix_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert sampled_sizes[row.source] == pytest.approx(row.target, rel=tolerance)


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(1)
    cases = [([53, 24, 23], 7), ([5, 5, 5], 4), ([1, 0, 3], 0), ([10**12, 1, 0], 900)]
    cases += [(rng.choices(range(1, 30), k=n), rng.randrange(80)) for n in range(1, 25)]
    rows = [
        (case_id, party, party_votes, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party, party_votes in enumerate(votes)
    ]
    parties = spark.createDataFrame(
        rows, "house int, party int, votes long, total long"
    )
    allocations = collect_sorted_rows(
        allocate_sainte_lague(parties, "votes", "total", "party", ["house"])
    )
    assert [row[-1] for row in allocations] == [
        n for case in cases for n in allocate_by_highest_quotient(*case)
    ]


def test_sample_corpus_mix_meets_targets(spark, sample_dir, sample_texts):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert sorted((row.doc_id, row["size"]) for row in plan) == [
        (doc_id, len(split_words(text)))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert_meets_targets(plan, tolerance=0.1)


def test_skewed_source_is_sharded_and_plan_is_independent_of_partitioning(
    spark, unbroadcast
):
    def build_plan(session, num_partitions):
        source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('é', id % 7) END"
        docs = session.range(0, 9000, numPartitions=num_partitions)
        docs = docs.selectExpr(
            "id AS doc_id", f"{source_expr} AS source", "hash(id) & 511 AS tokens"
        )
        return plan_mix(docs, cyclic_weights([3, 1, 2]), 1.5, 2, size=F.col("tokens"))

    plan = (
        build_plan(unbroadcast, 7).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_meets_targets(plan, tolerance=0.002)
    assert (
        max(Counter(row.task for row in plan if row.source == "hot").values())
        < 3000 / 2
    )
    assert sorted(row[:-1] for row in plan) == collect_sorted_rows(build_plan(spark, 2))


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 60_000)),
        (None, "a b"),
        (21, "c d"),
        (21, "c d"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, [None])).withColumn(
        "Size", F.lit("large")
    )
    plan = plan_mix(
        docs, F.lit(1), budget_share=3, max_copies=2, block_tokens=1
    ).collect()
    assert Counter((row.doc_id, row["size"], row.copies) for row in plan) == Counter(
        (doc_id, len(split_words(text)), 2 * bool(split_words(text)))
        for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(plan)
    mixed = mix_sources(docs, F.lit(1), budget_share=3, max_copies=2, block_tokens=1)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(
        2 * [r for r in docs.collect() if split_words(r.text)]
    )


def test_sources_without_a_weight_are_excluded(spark):
    docs = documents(
        spark, [(n, generate_text(n, 64)) for n in range(60)], ["a", "b's", None]
    )
    mixed = mix_sources(docs, fixed_weights({"b's": 1, None: 2.0}), budget_share=0.25)
    assert collect_sorted_rows(mixed.groupBy("source").count()) == [
        ("b's", 5),
        (None, 10),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_is_sampled_from_corpus_without_words(spark, rows):
    plan = plan_mix(documents(spark, rows), cyclic_weights([3, 1, 2]), 1.5, 2)
    assert collect_sorted_rows(plan, "target", "taken") == [(0, 0)] * len(rows)
