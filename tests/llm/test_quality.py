"""Tests for the positive-unlabelled (PU) quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.descent import add_intercept
from gridtally.llm.quality import (
    drop_low_quality,
    estimate_prior,
    fit_quality,
    minimise_risk,
)
from gridtally.llm.text_shape import MEASURES, text_shape_measures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def written(number: int) -> tuple[int, str]:
    """Generate a ``(doc_id, text)`` row. 30% are low quality: all caps, repeated words or a menu."""
    words = generate_text(number, 40 + number % 170).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " ".join(sorted(words[:20] * 8)),
        " | ".join(words),
    ]
    return number, (
        low_quality_texts[number % 10] if number % 10 < 3 else " ".join(words)
    )


def make_gaussian_samples(
    prior: float, count: int, width: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    positives, mixture = np.random.default_rng(0).normal(size=(2, count, width))
    mixture[int(prior * count) :, 0] -= 5
    return add_intercept(positives), add_intercept(mixture)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_class_prior_and_decision_boundary_of_known_mixture(prior):
    positives, mixture = make_gaussian_samples(prior, 4000)
    estimate = estimate_prior(positives, mixture)
    assert estimate == pytest.approx(prior, abs=0.03)
    predicted_positive = mixture @ minimise_risk(positives, mixture, estimate) > 0
    assert (predicted_positive == (np.arange(4000) < prior * 4000)).mean() > 0.97


def test_negative_class_risk_stays_non_negative():
    positives, mixture = make_gaussian_samples(0.5, 60, width=100)
    weights = minimise_risk(positives, mixture, 0.5)
    positive_loss, mixture_loss = (
        np.logaddexp(0, rows @ weights).mean() for rows in (positives, mixture)
    )
    assert mixture_loss - 0.5 * positive_loss > -0.05


def test_text_shape_measures_are_per_document_ratios(spark):
    docs = documents(
        spark, enumerate(["GO GO 42 |\nGO GO 42 |", "| so!", None])
    ).coalesce(1)
    rows = docs.select(text_shape_measures(F.col("text"))).collect()
    actual = [dict(zip(MEASURES, values)) for (values,) in rows]
    assert actual[0] == pytest.approx(
        dict.fromkeys(MEASURES, 0)
        | {
            "capital_letters": 8 / 32,
            "digits": 4 / 32,
            "symbols": 2 / 32,
            "line_breaks": 1 / 32,
        }
        | {
            "words_without_letters": 4 / 18,
            "stuttered_words": 2 / 18,
            "repeated_phrases": 2 / 18,
        }
        | {"repeated_lines": 1 / 12, "brevity": 10 / 31}
    )
    assert actual[1]["stuttered_words"] == 0 and actual[1][
        "exclamations"
    ] == pytest.approx(1 / 16)
    assert actual[2] == dict.fromkeys(MEASURES, 0) | {"brevity": 1}


def test_drops_low_quality_documents_without_negative_labels(unbroadcast):
    rows = [
        *map(written, range(1000)),
        written(5),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    ids = [(n,) for n in [*range(400), 5, 5009] if n % 10 >= 3] + [(None,)]
    trusted_df = with_conflicting_columns(
        unbroadcast.createDataFrame(ids, "doc_id long")
    )
    model = fit_quality(
        with_conflicting_columns(documents(unbroadcast, rows)),
        trusted_df,
        max_sample=800,
    )
    assert model.prior == pytest.approx(0.7, abs=0.06)
    unseen_docs = with_conflicting_columns(
        documents(unbroadcast, map(written, range(2000, 2300)))
    )
    retained_rows = drop_low_quality(unseen_docs, model).collect()
    assert (
        all(row.doc_id % 10 >= 3 for row in retained_rows)
        and len(retained_rows) >= 0.97 * 210
    )
    assert_conflicting_columns_preserved(retained_rows)
    edge_case_docs = documents(
        unbroadcast,
        enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000), "x" * 1_000_000]),
    )
    scores = [
        row[0] for row in edge_case_docs.select(model.score(F.col("text"))).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[:3] == [0, 0, 0]


def test_score_is_neutral_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, empty_df)
    assert (
        documents(spark, [written(1)]).select(model.score(F.col("text"))).first()[0]
        == 0.5
    )
    assert drop_low_quality(empty_df, model).isEmpty()


def test_recall_and_false_positive_rate_on_held_out_documents(spark, labelled_dir):
    scores = queries.quality_scores(spark, labelled_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{labelled_dir}/labels.parquet")
    )
    positive_rate = held_out.groupby("quality").predicted.mean()
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.1
