"""Tests for line deduplication against brute-force counts, and for sorted-run index maintenance."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridtally.llm import queries, queries_sql
from gridtally.llm.line_index import LineIndex
from gridtally.llm.lines import dedup_lines, dedup_new_batch, line_occurrences
from gridtally.sources.outputs import Documents
from tests.llm.brute_force import drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

BOILERPLATE_LINE = "All rights are reserved here"


def test_sample_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.LINE_DEDUP_REPORT, sample_dir)
    assert_same_rows(queries.line_dedup_report(spark, sample_dir), expected)


@pytest.mark.parametrize("batches", [1, 6])
def test_dedup_matches_brute_force_for_any_batch_count(unbroadcast, batches):
    rng = random.Random(0)
    pool = [generate_text(n, 8) for n in range(150)] + [
        "",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
    ] * 3
    pool += [
        BOILERPLATE_LINE,
        f"\t {BOILERPLATE_LINE.upper()}\x0b\r",
        f" {BOILERPLATE_LINE}",
    ] * 5
    texts = [*EDGE_CASE_TEXTS, *("\n".join(rng.choices(pool, k=5)) for _ in range(90))]
    texts.insert(40, "\n".join([BOILERPLATE_LINE, "short"] * 30_000))
    cleaned = dedup_lines(
        documents(unbroadcast, enumerate(texts, -20)), batches=batches
    )
    actual = {
        row.doc_id: (row.n_lines, row.n_dropped, row.text or "")
        for row in cleaned.collect()
    }
    assert actual == drop_common_lines(dict(enumerate(texts, -20)))


def test_rows_with_duplicate_ids_count_once_and_are_all_cleaned(spark):
    rare_line = "This line is in only two documents"
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (1, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (1, f"{rare_line}\nown\n{BOILERPLATE_LINE}"),
    ]
    rows += [
        (None, BOILERPLATE_LINE),
        (2, f"{BOILERPLATE_LINE}\n{rare_line}\n{BOILERPLATE_LINE}"),
        (3, None),
    ]
    cleaned = dedup_lines(
        with_conflicting_columns(documents(spark, rows)), batches=2
    ).collect()
    assert Counter(row[:2] for row in cleaned) == Counter(
        [
            (1, rare_line),
            (1, rare_line),
            (1, f"{rare_line}\nown"),
            (None, ""),
            *rows[4:],
        ]
    )
    assert_conflicting_columns_preserved(cleaned)


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_incremental_batches_are_deduplicated_against_compacted_sorted_runs(
    spark, tmp_path
):
    def ingest_batch(batch_id: int) -> int:
        lines = (
            BOILERPLATE_LINE,
            generate_text(batch_id, 9),
            generate_text(batch_id + 10, 9),
        )
        docs = documents(spark, [(batch_id, "\n".join(lines))])
        index = LineIndex(spark, str(tmp_path), buckets=2)
        return dedup_new_batch(docs, index, f"delivery {batch_id}").first().n_dropped

    assert [ingest_batch(batch_id) for batch_id in (0, 1, 2, 3, 4, 4)] == [
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    levels = LineIndex(spark, str(tmp_path)).levels
    assert [len(level) for level in levels] == [1, 0, 1]
    files = [
        file
        for level in levels
        for run in level
        for file in (tmp_path / run).glob("part-*")
    ]
    buckets = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert len(files) <= 4 and all(bucket == sorted(bucket) for bucket in buckets)
    assert sum(map(len, buckets)) == len(set().union(*buckets)) == 11
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_batch_retry_after_partial_failure_is_idempotent(spark, tmp_path, monkeypatch):
    lines = line_occurrences(
        documents(spark, [(1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)]), 20
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Documents, "add", lambda *_: 1 / 0)
        LineIndex(spark, str(tmp_path)).add(lines, "first")
    index = LineIndex(spark, str(tmp_path))
    index.add(lines, "first")
    assert collect_sorted_rows(index.repeats(), "doc_id", "line_no") == [(1, 0)]
