"""Tests that the corpus pipeline applies its stages in order. All texts and toxic words are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridtally import cli
from gridtally.llm import queries
from gridtally.llm.__main__ import JOBS
from gridtally.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "This notice is on a great many pages"
TOXIC_DOC_IDS = set(range(0, 200, 5))


def corpus(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 90)}{' grozz' * (n in TOXIC_DOC_IDS)}\n{BOILERPLATE_LINE}",
        )
        for n in range(200)
    ]
    rows += [
        (300, generate_text(300, 40_000)),
        (301, generate_text(300, 40_000) + " more"),
        rows[1],
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), (None, generate_text(500, 90))]
    docs = documents(spark, rows, ["a", "b", "c", None])
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


def write_input_dir(directory, docs, toxic_predicate: str = "id % 5 = 0") -> str:
    docs.write.parquet(f"{directory}/documents.parquet")
    ids = docs.sparkSession.range(200).selectExpr("id", "id AS doc_id")
    ids.selectExpr("doc_id", f"int({toxic_predicate}) AS toxic").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    docs, results = corpus(spark), []
    input_dir = write_input_dir(tmp_path, docs)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir))
        results.append(docs.collect())
    non_toxic, cleaned, deduplicated, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert Counter(
        row.doc_id for row in corpus(spark).collect()
    ) - non_toxic == Counter(TOXIC_DOC_IDS)
    assert cleaned == non_toxic
    assert [
        row.doc_id for row in results[1] if BOILERPLATE_LINE in (row.text or "")
    ] == [199]
    assert all(
        row.n_chars == len(row.text) for row in results[1] if row.text is not None
    )
    assert cleaned - deduplicated == Counter([1, 301, 401, 402])
    assert set(mixed) < set(deduplicated) and max(mixed.values()) == 2
    assert_conflicting_columns_preserved(results[3])
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path):
    flipped_predicate = f"(id % 5 = 0) != ({queries.IS_HELD_OUT})"
    model = queries.toxicity_model(
        spark, write_input_dir(tmp_path / "true", corpus(spark))
    )
    flipped_model = queries.toxicity_model(
        spark, write_input_dir(tmp_path / "false", corpus(spark), flipped_predicate)
    )
    assert model == flipped_model and model.weights


@pytest.mark.parametrize("kept", ["false", "text IS NULL"])
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, kept):
    assert corpus_pipeline.run(
        spark, write_input_dir(tmp_path, corpus(spark).filter(kept))
    ).isEmpty()


def test_cli_saves_corpus_query_result(spark, tmp_path):
    input_dir = write_input_dir(tmp_path, documents(spark, [(1, "one")]))
    arguments = ["packed_pieces", input_dir, "--save", str(tmp_path / "pieces")]
    assert cli.main(arguments, {job.__name__: job for job in JOBS}) == 0
    assert spark.read.parquet(arguments[-1]).first().length == 2
