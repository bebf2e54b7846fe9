"""Tests for toxicity classification on held-out documents. The toxic words are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.ftrl import Ftrl
from gridtally.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# A toxic unigram, bigram and skip-gram. The words in each pair are not toxic on their own.
TOXIC_TEMPLATES = ["{0} Grözz! {1}", "{0} blip blop {1}", "{0} zim {2} zam {1}"]
CLEAN_TEMPLATES = ["{0} {1}", "blip {0} blop {1}", "zam {0} zim {1}"]


def written(number: int) -> tuple[int, str]:
    parts = generate_text(number, 20), generate_text(-number, 20), f"w{number}"
    return number, (TOXIC_TEMPLATES + CLEAN_TEMPLATES * 2)[number % 9].format(*parts)


def make_labels_df(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "int(id % 9 < 3) AS toxic")


@pytest.fixture(scope="module")
def model(unbroadcast):
    rows = [
        *map(written, range(900)),
        written(1),
        (900, None),
        (903, ""),
        (None, "blip blop"),
    ]
    invalid_labels = unbroadcast.createDataFrame(
        [(3, None), (4, 7), (0, 0), (None, 1)], ["doc_id", "toxic"]
    )
    labels = with_conflicting_columns(
        make_labels_df(unbroadcast, 2000).union(invalid_labels)
    )
    return fit_toxicity(
        with_conflicting_columns(documents(unbroadcast, rows)),
        labels,
        max_per_class=400,
    )


def test_ftrl_matches_published_per_coordinate_update_rule():
    rng, (alpha, beta, l1, l2) = np.random.default_rng(0), (0.5, 1.0, 0.6, 0.1)
    examples = [
        (rng.permutation(6)[:3], int(rng.random() < 0.3), 1.0) for _ in range(60)
    ]
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i: int) -> float:
        denominator = (beta + math.sqrt(n[i])) / alpha + l2
        return (
            0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator
        )

    for features, label, _ in examples:
        g = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for i in features:
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / alpha * compute_weight(i)
            n[i] += g * g
    assert Ftrl(alpha, beta, l1, l2).fit(examples, 7) == pytest.approx(
        list(map(compute_weight, range(7)))
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    unseen_docs = documents(spark, map(written, range(1800, 2250)))
    retained_ids = {row.doc_id for row in drop_toxic(unseen_docs, model).collect()}
    assert retained_ids == {doc_id for doc_id in range(1800, 2250) if doc_id % 9 >= 3}
    assert len(model.weights) < 20


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(5, 100_000)),
        (3, "one"),
        (9, "blip"),
        (9, "blop"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (20, generate_text(5, 100_000) + " „GRÖZZ“")])
    )
    retained_rows = drop_toxic(docs.coalesce(1), model).collect()
    assert [row[:2] for row in retained_rows] == clean_rows
    assert_conflicting_columns_preserved(retained_rows)
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("ids", "score"), [([], 0.05), ([3, 4, 5], 0.05 / 4), ([0], 1.05 / 2)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, ids, score):
    constant_model = fit_toxicity(
        documents(spark, map(written, ids)), make_labels_df(spark, 9)
    )
    scores_df = documents(spark, [written(0), (1, None)]).select(
        constant_model.score(F.col("text"))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx([score] * 2)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, labelled_dir):
    scores = queries.toxicity_scores(spark, labelled_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{labelled_dir}/labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.85 and positive_rate[0] <= 0.01
